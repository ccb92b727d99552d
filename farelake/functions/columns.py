"""Column expressions: lenient parsing of exported text, durations, months and time labels.

Every function here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.schemas import MONEY

# ISO-8601 duration with optional day, hour and minute parts: P[nD][T[nH][nM]].
DURATION_PATTERN = r"^P(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?)?$"
# The stricter form that requires both an hour and a minute part: P[nD]TnHnM.
DURATION_PATTERN_STRICT = r"^P(?:([0-9]+)D)?T([0-9]+)H([0-9]+)M$"
# A calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# One or more whole numbers joined by '||' (per-segment epoch seconds).
EPOCH_LIST_PATTERN = r"^[0-9]+(\|\|[0-9]+)*$"
# A whole number, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An ISO-8601 local time with a numeric or Z offset.
OFFSET_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"
)

# All characters that count as white space.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

_WIDE_DECIMAL = "decimal(38,18)"
# Largest duration part kept before the sum (larger ones cannot give an INT result).
_PART_LIMIT = 10**12
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space of any kind, tabs and line breaks included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def duration_minutes(c: Column | str, require_hours_and_minutes: bool = False) -> Column:
    """Minutes of an ISO-8601 ``PnDTnHnM`` duration text, or NULL when it is not one.

    Surrounding white space is ignored; every digit of the days part counts. With
    ``require_hours_and_minutes`` the hours and the minutes must both be written, which
    applies the stricter cleaning rule that drops ``PT5H`` or ``PT45M``.

    One anchored pattern validates the text; the parts are then cut out with plain
    substring functions, and a result beyond the INT range is NULL.
    """
    text = trimmed(c)
    pattern = DURATION_PATTERN_STRICT if require_hours_and_minutes else DURATION_PATTERN
    time_part = F.when(F.instr(text, "T") > 0, F.substring_index(text, "T", -1)).otherwise(F.lit(""))

    def number(present: Column, digits: Column) -> Column:
        value = digits.try_cast("bigint")
        return F.when(~present, F.lit(0).cast("bigint")).when(value <= F.lit(_PART_LIMIT), value)

    days = number(F.instr(text, "D") > 0, F.substring_index(F.substring(text, 2, 1 << 30), "D", 1))
    hours = number(F.instr(time_part, "H") > 0, F.substring_index(time_part, "H", 1))
    minutes = number(
        F.instr(time_part, "M") > 0, F.substring_index(F.substring_index(time_part, "M", 1), "H", -1)
    )
    total = days * 1440 + hours * 60 + minutes
    has_number = ~text.isin("P", "PT")
    return F.when(text.rlike(pattern) & has_number & (total <= F.lit(_INT_MAX)), total.cast("int"))


def whole_number(c: Column | str) -> Column:
    """INT from decimal text, truncated toward zero ('947.0' is 947); NULL if not a number."""
    return trimmed(c).try_cast(_WIDE_DECIMAL).try_cast("int")


def money(c: Column | str) -> Column:
    """DECIMAL(12,2) from decimal text, rounded half-up to cents; NULL for 'N/A', NaN or infinity."""
    return F.round(trimmed(c).try_cast(_WIDE_DECIMAL), 2).try_cast(MONEY)


def flag(c: Column | str) -> Column:
    """BOOLEAN from 'true' or 'false' in any letter case; anything else is NULL."""
    text = F.lower(trimmed(c))
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def iso_date(c: Column | str) -> Column:
    """DATE from text written exactly yyyy-MM-dd (white space around it ignored); NULL otherwise."""
    text = trimmed(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def is_epoch_list(c: Column | str) -> Column:
    """TRUE when the text is one or more whole numbers joined by '||'."""
    return trimmed(c).rlike(EPOCH_LIST_PATTERN)


def month_of(c: Column | str) -> Column:
    """Calendar month of a date as text yyyy-MM."""
    return F.date_format(_col(c), "yyyy-MM")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """(whole epoch seconds of end minus those of start) / 60 as DOUBLE; NULL if either is NULL."""
    return (F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))) / F.lit(60.0)


def utc_day(c: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    seconds = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def utc_text(c: Column | str) -> Column:
    """An instant rendered in UTC as yyyy-MM-dd'T'HH:mm:ss.SSS'Z'."""
    # Plain arithmetic on the epoch: a session zone with clock changes can't shift it.
    millis = F.unix_millis(_col(c))
    part = lambda unit, size: F.floor(millis / F.lit(unit)) % size
    clock = F.format_string("T%02d:%02d:%02d.%03dZ", part(3_600_000, 24), part(60_000, 60), part(1000, 60), part(1, 1000))
    return F.concat(utc_day(c).cast("string"), clock)


def window_label(c: Column | str) -> Column:
    """A time-window struct as the text 'start,end', both bounds in UTC."""
    w = _col(c)
    return F.concat_ws(",", utc_text(w.getField("start")), utc_text(w.getField("end")))


def round_money(c: Column | str) -> Column:
    """Half-up rounding to two decimal places."""
    return F.round(_col(c), 2)


def parse_int_field(c: Column | str) -> Column:
    """INT from a message field holding a whole number; NULL for anything else."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_offset_timestamp(c: Column | str) -> Column:
    """TIMESTAMP instant from an ISO-8601 local time with its offset; NULL for anything else."""
    text = _col(c)
    return F.when(text.rlike(OFFSET_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
