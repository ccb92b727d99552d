"""Helpers for comparing Spark results with DuckDB statements."""

from __future__ import annotations

import datetime
import decimal

import duckdb


def normalise(value, digits: int = 6):
    if isinstance(value, float):
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 6) -> list[tuple]:
    return sorted((tuple(normalise(v, digits) for v in r) for r in records), key=repr)


def duckdb_rows(data_dir: str, sql: str, tables=("itineraries", "trip_segments", "segment_messages")) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return rows_of(con.execute(sql).fetchall())


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows_of(df.collect(), digits)
