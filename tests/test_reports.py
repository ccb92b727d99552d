"""The cleaning job and the ten reports against their reference SQL, on two table sets."""

from __future__ import annotations

import pytest

from farelake import jobs
from farelake.plans.reference_sql import reference_sql
from tests.helpers import duckdb_rows, spark_rows

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    expected = duckdb_rows(sf001, reference_sql()[name])
    assert got == expected


@pytest.mark.parametrize("name", ["clean_itineraries", "airport_running_income", "airport_avg_fare_rank", "fare_vs_route_avg"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = spark_rows(getattr(jobs, name)(spark, odd))
    expected = duckdb_rows(odd, reference_sql()[name])
    assert got == expected
