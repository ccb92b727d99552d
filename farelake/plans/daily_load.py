"""The daily load: take in exports as they arrive and keep every zone and report as a full rebuild would leave it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.joins import materialize
from farelake.plans import cleaning, reports
from farelake.plans.pipeline import ReportStore
from farelake.schemas import CLEAN_ITINERARY_COLUMNS, CLEAN_ITINERARY_SCHEMA
from farelake.sources.exports import EXPORT, EXPORT_SCHEMA, load_exports
from farelake.sources.files import read_zone, write_zone
from farelake.sources.zones import fingerprint, folder_exists, folder_names

# One row for each export; ``delivery`` tells the files it was last loaded from.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("searchDate", T.StringType()),
        T.StructField("rows_received", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("delivery", T.StringType()),
        T.StructField(EXPORT, T.StringType()),
    ]
)


def load_log(spark: SparkSession, root: str) -> DataFrame:
    """The log of the exports loaded so far, empty before the first load."""
    log = f"{root}/log"
    return read_zone(spark, log, schema=LOG_SCHEMA) if folder_exists(spark, log) else spark.createDataFrame([], LOG_SCHEMA)


def new_deliveries(spark: SparkSession, landing: str, root: str) -> dict[str, str]:
    """The exports in ``landing`` whose files differ from those last loaded, each with its files' fingerprint.

    Only folder listings and one log row for each export are read.
    """
    loaded = {r[EXPORT]: r["delivery"] for r in load_log(spark, root).select(EXPORT, "delivery").collect()}
    names = [n.removeprefix(f"{EXPORT}=") for n in folder_names(spark, landing) if n.startswith(f"{EXPORT}=")]
    found = {name: fingerprint(spark, f"{landing}/{EXPORT}={name}") for name in names}
    return {name: files for name, files in found.items() if loaded.get(name) != files}


def replace_exports(rows: DataFrame, zone: str, without_rows: list[str]) -> None:
    """Replace in ``zone`` the exports that ``rows`` holds, and empty those named in ``without_rows``.

    The rows come from files of one export each, so they are written where they are.
    """
    write_zone(rows, zone, partition_by=[EXPORT], replace_partitions_only=True)
    for name in without_rows:
        folder = f"{zone}/{EXPORT}={name}"
        if folder_exists(rows.sparkSession, folder):
            write_zone(rows.drop(EXPORT).limit(0), folder)


def daily_load_run(spark: SparkSession, landing: str, root: str, store: ReportStore) -> DataFrame:
    """Load the exports that are new in ``landing`` or were delivered again; returns the load log.

    Under ``root``, ``raw``, ``transformed`` and ``quarantine`` have one folder for each export, and a
    run parses and writes only the delivered ones. The ten reports are then built from the whole
    transformed zone, since most compare each row with all others of its route or airport. The log is
    written last: a run that fails before is made good by the next one, which finds the same exports
    new. An export counts once it has rows.

    The log has one row for each export: its search date as text, the rows received, kept and set
    aside, and the exact fare income of the kept ones.
    """
    delivered = new_deliveries(spark, landing, root)
    if delivered:
        load_exports(spark, landing, list(delivered), f"{root}/raw")
        arrived = read_zone(spark, f"{root}/raw", schema=EXPORT_SCHEMA).where(F.col(EXPORT).isin(list(delivered)))
        checked = materialize(cleaning.checked_itineraries(arrived))
        kept = F.col("clean").isNotNull()
        counts = materialize(
            checked.groupBy(EXPORT).agg(
                F.min("searchDate").alias("searchDate"),
                F.count(F.lit(1)).alias("rows_received"),
                F.count_if(kept).alias("rows_kept"),
                F.count_if(~kept).alias("rows_quarantined"),
                F.coalesce(F.sum("clean.totalFare").cast("double"), F.lit(0.0)).alias("income"),
            )
        )
        # One row for each delivered export.
        sizes = counts.select(EXPORT, "rows_kept", "rows_quarantined").collect()
        replace_exports(
            checked.where(kept).select("clean.*", EXPORT), f"{root}/transformed", [r[EXPORT] for r in sizes if not r.rows_kept]
        )
        replace_exports(
            checked.where(~kept).select("dropped.*", EXPORT),
            f"{root}/quarantine",
            [r[EXPORT] for r in sizes if not r.rows_quarantined],
        )
        clean = read_zone(spark, f"{root}/transformed", schema=CLEAN_ITINERARY_SCHEMA).select(*CLEAN_ITINERARY_COLUMNS)
        for name, build in reports.REPORTS.items():
            store.replace(build(clean), name)
        files = spark.createDataFrame(list(delivered.items()), f"{EXPORT} string, delivery string")
        log = counts.join(F.broadcast(files), EXPORT).select(*LOG_SCHEMA.names)
        write_zone(log.coalesce(1), f"{root}/log", partition_by=[EXPORT], replace_partitions_only=True)
    return load_log(spark, root).drop("delivery", EXPORT)
