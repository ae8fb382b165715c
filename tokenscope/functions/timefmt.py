"""Event-time helpers.

Event times are zone-less UTC (``timestamp_ntz``), so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude of epoch milliseconds accepted as an event time (about years 1677 to 2262).
MAX_EPOCH_MS = 9_223_372_036_854

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_text_to_ts(text: Column) -> Column:
    """Epoch milliseconds written as an optional minus sign and digits -> ``timestamp_ntz``.

    Anything else (``x``, ``''``, ``1.7e12``, out-of-range values, null) gives null.
    """
    ms = F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
    in_range = F.abs(ms) <= F.lit(MAX_EPOCH_MS)
    return F.when(in_range, F.timestamp_add("MILLISECOND", ms, _epoch()))


def ts_to_epoch_ms(ts: Column) -> Column:
    """``timestamp_ntz`` -> epoch milliseconds, truncating sub-millisecond digits."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the clock hour, staying ``timestamp_ntz`` (``date_trunc`` would not)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def iso_timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS`` plus ``.ffffff`` only when the fraction is not zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", whole).otherwise(F.concat(whole, F.lit("."), fraction))


def _part(value: Column, suffix: str) -> Column:
    return F.when(value > 0, F.concat(value.cast("string"), F.lit(suffix)))


def duration_label(start: Column, end: Column) -> Column:
    """Calendar-style label of the time from ``start`` to ``end``, such as ``1y 1mo 26d 1h 30m 5s``.

    Years, months and days are differences of the date parts, borrowing once from the month
    before ``end``'s month; hours, minutes and seconds come from the elapsed seconds modulo one
    day. Only positive parts are printed; none gives ``0s``. Null bounds give ``N/A``.
    """
    years = F.year(end) - F.year(start)
    months = F.month(end) - F.month(start)
    days = F.dayofmonth(end) - F.dayofmonth(start)
    days_in_prev_month = F.dayofmonth(F.last_day(F.add_months(F.to_date(end), -1)))
    borrow_day = days < 0
    months = F.when(borrow_day, months - 1).otherwise(months)
    days = F.when(borrow_day, days + days_in_prev_month).otherwise(days)
    borrow_month = months < 0
    years = F.when(borrow_month, years - 1).otherwise(years)
    months = F.when(borrow_month, months + 12).otherwise(months)
    seconds = F.timestamp_diff("SECOND", start, end) % 86400
    parts = F.concat_ws(
        " ",
        _part(years, "y"),
        _part(months, "mo"),
        _part(days, "d"),
        _part(F.floor(seconds / 3600), "h"),
        _part(F.floor((seconds % 3600) / 60), "m"),
        _part(seconds % 60, "s"),
    )
    label = F.when(parts == "", F.lit("0s")).otherwise(parts)
    return F.when(start.isNull() | end.isNull(), F.lit("N/A")).otherwise(label)
