"""Row filters and lenient casts shared by the cleaning and stream jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.columns import flag, money, trimmed, whole_number


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no NULL (or NaN) in ``subset`` (all columns by default)."""
    return df.dropna(how="any", subset=subset)


def exclude_sentinel(df: DataFrame, column: str, sentinel: str = "NULL") -> DataFrame:
    """Rows whose ``column`` is neither NULL nor exactly the text ``sentinel``."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != F.lit(sentinel)))


def connecting_only(df: DataFrame, flag_column: str = "isNonStop") -> DataFrame:
    """Itineraries flagged as not non-stop (the flag is a BOOLEAN)."""
    return df.where(~F.col(flag_column))


def lenient(column: str, dtype: T.DataType) -> Column:
    """Text converted to ``dtype``; text that does not convert becomes NULL.

    Integers accept decimal text truncated toward zero ('947.0' is 947), booleans true or
    false in any case, decimals are rounded half-up to their scale.
    """
    if isinstance(dtype, T.IntegerType):
        return whole_number(column)
    if isinstance(dtype, T.BooleanType):
        return flag(column)
    if isinstance(dtype, T.DecimalType) and dtype.scale == 2:
        return money(column).cast(dtype)
    return trimmed(column).try_cast(dtype)


def cast_columns(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """``df`` with the named text columns converted leniently, other columns unchanged."""
    return df.withColumns({name: lenient(name, dtype) for name, dtype in types.items()})


def project_then_keep(
    df: DataFrame, columns: dict[str, Column], keep: Callable[[Column], Column]
) -> DataFrame:
    """``df`` projected to ``columns``, keeping the rows where ``keep(row)`` holds.

    A filter on computed columns is pushed below the projection by the optimizer, which
    then evaluates every expression twice: once in the filter, once in the projection.
    Here the projected row is built once (one projection, sharing common subexpressions)
    and flattened from a zero-or-one element array with ``inline``, so each expression
    runs once per input row. ``keep`` receives the row struct and reads its fields.
    """
    staged = df.select(F.struct(*[expr.alias(name) for name, expr in columns.items()]).alias("__row"))
    row = F.col("__row")
    empty = F.array().cast(T.ArrayType(staged.schema["__row"].dataType))
    return staged.select(F.inline(F.when(keep(row), F.array(row)).otherwise(empty)))


def all_present(names: list[str]) -> Callable[[Column], Column]:
    """A ``keep`` condition for :func:`project_then_keep`: every named field is non-NULL."""

    def keep(row: Column) -> Column:
        return reduce(lambda a, b: a & b, [row.getField(n).isNotNull() for n in names])

    return keep
