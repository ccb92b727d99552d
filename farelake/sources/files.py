"""File sources and sinks: the itinerary export, the raw, transformed and curated zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name``, dealt over more tasks than it has splits if the session asks for that.

    Parsing text costs far more than reading it, so an export of few large splits may gain from
    ``spark.farelake.input.partitions``. Unset, as for any input with many splits, nothing moves.
    """
    table = read_table(spark, data_dir, name)
    partitions = spark.conf.get("spark.farelake.input.partitions", None)
    return table.repartition(int(partitions)) if partitions else table


def read_csv_export(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A header CSV file or folder with every column read as text; nothing is inferred.

    Unparseable lines are kept (PERMISSIVE), missing trailing fields become NULL.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("mode", "PERMISSIVE")
    reader = reader.option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_export(spark: SparkSession, path: str, fmt: str = "csv", schema: StructType | None = None) -> DataFrame:
    """The itinerary export as all-text columns, from a header CSV or a Parquet table."""
    if fmt == "csv":
        return read_csv_export(spark, path, schema)
    df = spark.read.format(fmt).load(path)
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def write_zone(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    replace_partitions_only: bool = False,
) -> None:
    """Replace a zone with ``df``.

    ``fmt`` is any Spark file format but CSV, which can't hold line breaks, empty text and NULL
    alike. With
    ``partition_by`` one folder is written per value; ``replace_partitions_only`` then
    replaces only the folders present in ``df`` and leaves the others untouched. Parquet is written with
    zstd, which takes a third less than Spark's default on ids and fares.
    """
    if fmt == "csv":
        raise ValueError("a CSV zone would change texts; use parquet, orc or json")
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace_partitions_only:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.format(fmt).save(path)


def read_zone(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a zone written by :func:`write_zone`."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)
