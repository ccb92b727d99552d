"""Daily CSV exports of itineraries, loaded into a raw zone that knows which export brought each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.schemas import RAW_ITINERARY_COLUMNS, RAW_ITINERARY_SCHEMA
from farelake.sources.files import read_zone, write_zone

# Quoted fields may hold anything, line breaks and backslashes included; a quote is doubled.
EXPORT_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# The folder level that names an export, in the landing folder and in the zone.
EXPORT = "export"
EXPORT_SCHEMA = T.StructType([*RAW_ITINERARY_SCHEMA.fields, T.StructField(EXPORT, T.StringType(), True)])


def read_exports(spark: SparkSession, landing: str, exports: list[str]) -> DataFrame:
    """The rows of the named exports, every column as text, with the export's name in ``export``.

    Each export lies in ``<landing>/export=<name>`` as one or more header CSV files. Texts are kept as
    they are; only an empty one becomes NULL, which CSV cannot tell from it.
    """
    reader = spark.read.options(**EXPORT_CSV_OPTIONS).option("multiLine", "true").option("basePath", landing)
    rows = reader.schema(EXPORT_SCHEMA).csv([f"{landing}/{EXPORT}={name}" for name in exports])
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RAW_ITINERARY_COLUMNS], EXPORT)


def load_exports(spark: SparkSession, landing: str, exports: list[str], raw_zone: str) -> None:
    """Load exports into the raw zone; one loaded before is replaced, all others stay.

    The zone has one folder for each export, and only the folders of the delivered ones are written.
    An export without rows replaces nothing. Each delivered file belongs to one export, so rows are
    written by the task that read them and no export gets more files than it was delivered in.
    """
    rows = read_exports(spark, landing, exports)
    write_zone(rows, raw_zone, partition_by=[EXPORT], replace_partitions_only=True)


def loaded_exports(spark: SparkSession, raw_zone: str) -> DataFrame:
    """All rows of the raw zone, without the names of their exports."""
    return read_zone(spark, raw_zone, schema=EXPORT_SCHEMA).select(*RAW_ITINERARY_COLUMNS)
