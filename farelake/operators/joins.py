"""Joining per-group results back onto rows, broadcasting only sides of a checked size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import shared_dir

# Largest number of rows a materialised side may have and still be broadcast.
BROADCAST_ROW_LIMIT = 2_000_000
# Largest estimated size in bytes (rows times the schema's row width) of a broadcast side.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small derived tables that are counted and then reused, so a lost executor
    never forces their recomputation from the full input.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _type_width(dtype: T.DataType) -> int:
    if isinstance(dtype, (T.BooleanType, T.ByteType)):
        return 1
    if isinstance(dtype, (T.ShortType,)):
        return 2
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dtype, T.DecimalType):
        return 8 if dtype.precision <= 18 else 16
    if isinstance(dtype, T.StringType):
        return 20
    if isinstance(dtype, T.StructType):
        return sum(_type_width(f.dataType) for f in dtype.fields)
    return 100


def row_width(df: DataFrame) -> int:
    """Estimated bytes per row from the column types (strings count 20, as Spark assumes)."""
    return sum(_type_width(field.dataType) for field in df.schema.fields) + 8


def fits_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT, byte_limit: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether a materialised ``df`` is small enough to send to every executor."""
    rows = df.count()
    return rows <= row_limit and rows * row_width(df) <= byte_limit


def attach(
    df: DataFrame,
    side: DataFrame,
    keys: list[str],
    how: str = "inner",
    row_limit: int = BROADCAST_ROW_LIMIT,
    null_safe: bool = True,
) -> DataFrame:
    """Join a per-key table onto ``df`` on ``keys``, keeping ``df``'s key columns.

    The side is materialised and broadcast when its row count and estimated bytes are
    within the limits; larger sides are joined by shuffle, with adaptive execution
    splitting skewed keys. Keys match null-safely (NULL equals NULL, as in grouping);
    ``null_safe=False`` uses plain equality for keys known to be non-NULL, which lets a
    shuffle join reuse an existing hash partitioning of ``df`` on the same keys.
    """
    side = materialize(side)
    small = fits_broadcast(side, row_limit)
    renamed = side.select(*[F.col(k).alias(f"__k_{k}") for k in keys], *[c for c in side.columns if c not in keys])
    if small:
        renamed = F.broadcast(renamed)
    if null_safe:
        cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    else:
        cond = reduce(lambda a, b: a & b, [df[k] == renamed[f"__k_{k}"] for k in keys])
    joined = df.join(renamed, cond, how)
    return joined.drop(*[f"__k_{k}" for k in keys])
