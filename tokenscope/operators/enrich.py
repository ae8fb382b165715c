"""Joining events to the employee directory.

Events match directory rows whose ``email`` equals ``user_email`` exactly (case and spaces
counting); null never matches, and an email listed twice matches twice.

The directory is a dimension: it grows with headcount, not with telemetry. It is broadcast only
after a bounded check proves it small (row count and bytes read from at most ``max_rows + 1``
rows); otherwise the join is left to a shuffle, where adaptive execution splits skewed keys such
as a busy automation account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenscope.sources.employees import EMPLOYEE_COLUMNS

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 * 1024 * 1024


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when ``df`` provably holds at most ``max_rows`` rows and about ``max_bytes`` of text.

    Reads at most ``max_rows + 1`` rows, so the check itself stays cheap for any input size.
    """
    text_bytes = sum(F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns)
    probe = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(text_bytes), F.lit(0)).alias("bytes")
    ).first()
    overhead = 48 * (len(df.columns) + 1)
    return probe["rows"] <= max_rows and probe["bytes"] + overhead * probe["rows"] <= max_bytes


def directory_side(employees: DataFrame, prefix: str = "") -> DataFrame:
    """The directory with a join key ``_email`` and non-null emails only (null never matches)."""
    cols = [F.col(c).alias(prefix + c) for c in EMPLOYEE_COLUMNS if c != "email"]
    return employees.where(F.col("email").isNotNull()).select(F.col("email").alias("_email"), *cols)


def join_employees(events: DataFrame, employees: DataFrame, how: str = "left", prefix: str = "") -> DataFrame:
    """Events joined to directory rows by exact email; ``how`` is ``left`` or ``inner``.

    Adds ``full_name``, ``practice``, ``level`` and ``location`` (with ``prefix``); a left join
    keeps unmatched events with nulls there.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    side = directory_side(employees, prefix)
    if fits_broadcast(side):
        side = F.broadcast(side)
    joined = events.join(side, events["user_email"] == side["_email"], how)
    return joined.drop("_email")
