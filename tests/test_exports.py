"""Daily CSV exports in a raw zone: every text survives, and a repeated delivery replaces only itself."""

from __future__ import annotations

from collections import Counter

from farelake.schemas import RAW_ITINERARY_SCHEMA
from farelake.sources import exports

# Invented texts that CSV files tend to lose.
TEXTS = ["a,b", 'say "hi"', "C:\\dir\\", "two\nlines", "two\r\nlines", "\r", " padded\t", "NULL", "\\N", '"', '",\n"', "null", "é 漢", "#", "x" * 200_000]


def deliver(spark, landing: str, name: str, rows: list[tuple]) -> None:
    writer = spark.createDataFrame(rows, RAW_ITINERARY_SCHEMA).coalesce(1).write.mode("overwrite")
    writer.options(**exports.EXPORT_CSV_OPTIONS, quoteAll="true").csv(f"{landing}/export={name}")


def row(n: int, text: str | None) -> tuple:
    return (str(n), text, *[None] * 12, text)


def test_a_repeated_delivery_replaces_only_its_rows(spark, tmp_folder):
    landing, zone = f"{tmp_folder}/landing", f"{tmp_folder}/zone"
    first = [row(i, t) for i, t in enumerate(TEXTS)] * 2
    deliver(spark, landing, "2026-03-01", first)
    deliver(spark, landing, "2026-03-02", [row(100, "old"), row(101, "")])
    exports.load_exports(spark, landing, ["2026-03-01", "2026-03-02"], zone)
    deliver(spark, landing, "2026-03-02", [row(102, "new")])
    deliver(spark, landing, "undated", [row(103, "late")])
    exports.load_exports(spark, landing, ["2026-03-02", "undated"], zone)
    got = Counter(map(tuple, exports.loaded_exports(spark, zone).collect()))
    assert got == Counter(first + [row(102, "new"), row(103, "late")])
