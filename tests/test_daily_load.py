"""The daily load leaves every zone and report as a full rebuild from the latest deliveries would."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from farelake import jobs
from farelake.plans import cleaning, daily_load, reports
from farelake.schemas import CLEAN_ITINERARY_COLUMNS, RAW_ITINERARY_COLUMNS, RAW_ITINERARY_SCHEMA
from farelake.sources import exports


def deliver(spark, landing: str, name: str, rows: list[tuple]) -> None:
    writer = spark.createDataFrame(rows, RAW_ITINERARY_SCHEMA).coalesce(1).write.mode("overwrite")
    writer.options(**exports.EXPORT_CSV_OPTIONS, quoteAll="true").csv(f"{landing}/export={name}")


def offer(n: int, day: str | None, fare: str | None) -> tuple:
    """An invented itinerary; without a fare it is set aside."""
    return (
        f"i{n}", f"leg{n}", day, "2026-05-01", "AAA", "BBB" if n % 2 else "CCC", "PT2H5M", "0", "True", "10.00", fare,
        "3", "500", "1777600000", "1777607500",
    )


def rows_of(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_runs_equal_a_full_rebuild(spark, tmp_folder):
    landing, state = f"{tmp_folder}/landing", f"{tmp_folder}/state"
    first = [offer(1, "2026-04-01", "100.10"), offer(1, "2026-04-01", "100.10"), offer(2, "2026-04-01", None)]
    deliver(spark, landing, "a", first)
    deliver(spark, landing, "b", [offer(3, "2026-04-02", "55.55"), offer(4, "2026-04-02", "x")])
    assert rows_of(jobs.daily_load_run(spark, landing, state)) == Counter(
        [("2026-04-01", 3, 2, 1, 200.2), ("2026-04-02", 2, 1, 1, 55.55)]
    )
    # Delivered again, "a" has only good rows and "b" only bad ones.
    latest = {
        "a": [offer(1, "2026-04-01", "70.00"), offer(5, "2026-04-01", "80.01")],
        "b": [offer(3, "2026-04-02", None)],
        "undated": [offer(6, None, "9.99")],
    }
    for name, rows in latest.items():
        deliver(spark, landing, name, rows)
    log = Counter([("2026-04-01", 2, 2, 0, 150.01), ("2026-04-02", 1, 0, 1, 0.0), (None, 1, 1, 0, 9.99)])
    assert rows_of(jobs.daily_load_run(spark, landing, state)) == log
    # Nothing new has arrived.
    assert rows_of(jobs.daily_load_run(spark, landing, state)) == log

    raw = spark.createDataFrame([r for rows in latest.values() for r in rows], RAW_ITINERARY_SCHEMA)
    clean = cleaning.clean_itineraries(raw)
    stored = {name: spark.read.parquet(f"{state}/{name}") for name in ("raw", "transformed", "quarantine")}
    assert rows_of(stored["raw"].select(*RAW_ITINERARY_COLUMNS)) == rows_of(raw)
    assert rows_of(stored["transformed"].select(*CLEAN_ITINERARY_COLUMNS)) == rows_of(clean)
    assert rows_of(stored["quarantine"].drop("export")) == rows_of(cleaning.quarantine_bad_itineraries(raw))
    for name, build in reports.REPORTS.items():
        assert rows_of(spark.read.parquet(f"{state}/reports/{name}")) == rows_of(build(clean)), name


def test_rows_are_written_to_the_zones_without_a_shuffle(spark, tmp_folder, monkeypatch):
    plans = {}

    def noted(rows, path, *args, write=exports.write_zone, **kwargs):
        plans[path.rsplit("/", 1)[1]] = rows._jdf.queryExecution().toString()
        write(rows, path, *args, **kwargs)

    for module in (exports, daily_load):
        monkeypatch.setattr(module, "write_zone", noted)
    deliver(spark, f"{tmp_folder}/landing", "a", [offer(1, "2026-04-01", "100.10"), offer(2, "2026-04-01", None)])
    assert jobs.daily_load_run(spark, f"{tmp_folder}/landing", f"{tmp_folder}/state").count() == 1
    for zone in ("raw", "transformed", "quarantine"):
        assert "Exchange" not in plans[zone] and "Rebalance" not in plans[zone], zone


def test_an_empty_landing_folder_gives_an_empty_log(spark, tmp_folder):
    assert jobs.daily_load_run(spark, f"{tmp_folder}/none", f"{tmp_folder}/state").count() == 0


def test_each_row_is_kept_or_set_aside(spark, odd):
    raw = jobs.raw_itineraries(spark, odd)
    checked = cleaning.checked_itineraries(raw)
    assert rows_of(checked.where(F.col("clean").isNotNull()).select("clean.*")) == rows_of(cleaning.clean_itineraries(raw))
    dropped = checked.where(F.col("dropped").isNotNull()).select("dropped.*")
    assert rows_of(dropped) == rows_of(cleaning.quarantine_bad_itineraries(raw))
