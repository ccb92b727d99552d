"""Cleaning of the raw itinerary export and the checks that watch each load.

The cleaned table ("C") is what every report reads: the 12 kept columns typed, durations
in minutes, and only rows with a value in every column. All of it is a single narrow
projection and filter over the raw text, so it pipelines with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import (
    duration_minutes,
    flag,
    is_epoch_list,
    iso_date,
    money,
    trimmed,
    whole_number,
)
from farelake.operators.filters import all_present, project_then_keep
from farelake.schemas import RAW_ITINERARY_COLUMNS

# Raw columns compared as exact text, never parsed.
TEXT_COLUMNS = ("id", "legId", "startingAirport", "destinationAirport")

# Raise this with every change of the cleaning rules, so that stored zones are built anew.
RULES_VERSION = 3


def typed_columns(require_hours_and_minutes: bool = False) -> dict[str, Column]:
    """The 12 cleaned columns as expressions over the raw text columns, in output order."""
    return {
        "id": F.col("id"),
        "legId": F.col("legId"),
        "flightDate": iso_date("flightDate"),
        "startingAirport": F.col("startingAirport"),
        "destinationAirport": F.col("destinationAirport"),
        "travelDuration": duration_minutes("travelDuration", require_hours_and_minutes),
        "elapsedDays": whole_number("elapsedDays"),
        "isNonStop": flag("isNonStop"),
        "baseFare": money("baseFare"),
        "totalFare": money("totalFare"),
        "seatsRemaining": whole_number("seatsRemaining"),
        "totalTravelDistance": whole_number("totalTravelDistance"),
    }


def clean_itineraries(raw: DataFrame, require_hours_and_minutes: bool = False) -> DataFrame:
    """The cleaned itineraries: typed, three unused columns dropped, incomplete rows removed.

    Dates must be yyyy-MM-dd, durations ISO ``P[nD][T[nH][nM]]`` turned into minutes,
    counts and miles decimal text truncated toward zero, the flag true/false in any case
    and fares rounded half-up to cents. Text that does not parse becomes NULL, and a row
    with a NULL left in any kept column is dropped. Repeated rows stay. Each parse runs
    once per row (see :func:`farelake.operators.filters.project_then_keep`).
    """
    typed = typed_columns(require_hours_and_minutes)
    extra = {c: F.col(c) for c in raw.columns if c not in RAW_ITINERARY_COLUMNS}
    return project_then_keep(raw, {**typed, **extra}, all_present([*typed, *extra]))


def clean_itineraries_strict(raw: DataFrame) -> DataFrame:
    """Cleaning that also drops durations without both an hours and a minutes part."""
    return clean_itineraries(raw, require_hours_and_minutes=True)


def null_reasons(typed: dict[str, Column]) -> Column:
    """Comma-joined names of the typed columns that are NULL, in column order."""
    return F.concat_ws(",", *[F.when(expr.isNull(), F.lit(name)) for name, expr in typed.items()])


def quarantine_bad_itineraries(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning drops, with its raw columns and the reasons.

    ``reasons`` names the kept columns that are NULL after parsing, in column order.
    Together with the cleaned rows this accounts for every input row exactly once.
    """
    columns = {**{c: F.col(c) for c in raw.columns}, "reasons": null_reasons(typed_columns())}
    return project_then_keep(raw, columns, lambda row: row.getField("reasons") != "")


def checked_itineraries(raw: DataFrame) -> DataFrame:
    """Every raw row, parsed once: cleaned in ``clean``, or set aside in ``dropped``; the other one is NULL.

    ``clean`` holds the typed columns and ``dropped`` the raw ones with the reasons, as
    :func:`clean_itineraries` and :func:`quarantine_bad_itineraries` give them. The search date and
    columns that are not in the export's layout stand beside them.
    """
    typed = typed_columns()
    extra = [c for c in raw.columns if c not in RAW_ITINERARY_COLUMNS]
    reasons = null_reasons(typed)
    clean = F.struct(*[expr.alias(name) for name, expr in typed.items()])
    dropped = F.struct(*RAW_ITINERARY_COLUMNS, reasons.alias("reasons"))
    return raw.select(
        "searchDate", *extra, F.when(reasons == "", clean).alias("clean"), F.when(reasons != "", dropped).alias("dropped")
    )


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """The quarantine reduced to id, legId and reasons."""
    return quarantined.select("id", "legId", "reasons")


def _missing(c: str) -> Column:
    return F.col(c).isNull() | (trimmed(c) == "")


def _invalid_checks() -> dict[str, Column]:
    """Per raw column: TRUE when a present value fails the type that cleaning gives it."""
    typed = typed_columns()
    checks: dict[str, Column] = {}
    for c in RAW_ITINERARY_COLUMNS:
        if c in TEXT_COLUMNS:
            checks[c] = F.lit(False)
        elif c == "searchDate":
            checks[c] = iso_date(c).isNull()
        elif c in ("segmentsDepartureTimeEpochSeconds", "segmentsArrivalTimeEpochSeconds"):
            checks[c] = ~is_epoch_list(c)
        else:
            checks[c] = typed[c].isNull()
    return checks


def itinerary_quality_profile(raw: DataFrame) -> DataFrame:
    """One row per raw column: total rows, missing values, values failing their type, distinct texts.

    A value is missing when NULL or blank; invalid when present but unparseable by the
    cleaning rules. Distinct counts are exact, over the raw text. Missing and invalid
    counts come from one single-row aggregate. Distinct texts come from narrow (column,
    text) pairs, deduplicated with partial aggregation before one shuffle, so no wide copy
    of every row is made per column.
    """
    checks = _invalid_checks()
    counts = raw.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(_missing(c)).alias(f"n_{c}") for c in RAW_ITINERARY_COLUMNS],
        *[F.count_if(~_missing(c) & checks[c]).alias(f"i_{c}") for c in RAW_ITINERARY_COLUMNS],
    )
    stack_args = ", ".join(f"'{c}', `n_{c}`, `i_{c}`" for c in RAW_ITINERARY_COLUMNS)
    per_column = counts.selectExpr(
        "__total AS total_rows",
        f"stack({len(RAW_ITINERARY_COLUMNS)}, {stack_args}) AS (column_name, null_count, invalid_count)",
    )
    pairs = raw.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in RAW_ITINERARY_COLUMNS])
        )
    )
    distinct = (
        pairs.where(F.col("text").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    # At most one row per raw column on each side.
    joined = per_column.join(F.broadcast(distinct), "column_name", "left")
    return joined.select(
        "column_name",
        F.col("total_rows").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("invalid_count").cast("bigint"),
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
    )


def travel_duration_catalog(raw: DataFrame) -> DataFrame:
    """Each distinct raw duration text (NULL as its own row), its minutes and its row count."""
    counts = raw.groupBy("travelDuration").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "travelDuration",
        duration_minutes("travelDuration").alias("minutes"),
        F.col("rows").cast("bigint"),
    )


def dedupe_raw_itineraries(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row (all columns as exact text, NULL equal to NULL), with copies."""
    cols = list(raw.columns)
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def _epoch(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def clean_keeping_times(raw: DataFrame) -> DataFrame:
    """The cleaned rows with the dates and times that cleaning drops, NULL where they do not parse.

    ``searchDate`` is a DATE; ``departsAt`` and ``arrivesAt`` are the epoch seconds of the first
    segment's departure and of the last one's arrival.
    """
    typed = typed_columns()
    times = {
        "searchDate": iso_date("searchDate"),
        "departsAt": _epoch(F.substring_index("segmentsDepartureTimeEpochSeconds", "||", 1)),
        "arrivesAt": _epoch(F.substring_index("segmentsArrivalTimeEpochSeconds", "||", -1)),
    }
    return project_then_keep(raw, {**typed, **times}, all_present(list(typed)))
