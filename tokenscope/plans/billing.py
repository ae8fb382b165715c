"""What model requests load and cost: the busiest minute of each organisation, and monthly bills."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenscope.operators.quality import dedupe_events

WINDOW_SECONDS = 60
#: Requests of an organisation are looked at in slices of so many seconds, each by its own task.
SLICE_SECONDS = 3600


def _requests(events: DataFrame, *columns: str) -> DataFrame:
    """Model requests with a time, one copy of each."""
    return dedupe_events(events.where("event_name = 'api_request' AND ts IS NOT NULL").select("id", "ts", *columns))


def _whole(total: Column) -> Column:
    """A sum as a 64-bit integer; beyond that, the largest or smallest one."""
    return F.greatest(F.least(total, F.lit((1 << 63) - 1)), F.lit(-(1 << 63))).cast("long")


def peak_request_load(events: DataFrame) -> DataFrame:
    """Each organisation's greatest number of requests, and of tokens, within 60 seconds, and when.

    A window ends with a request and holds all requests less than 60 seconds older; of equal peaks the
    earliest counts. Each slice also holds the last minute before it, so windows are whole in every
    slice and one large organisation is spread over many tasks.
    """
    requests = _requests(events.where("organization_id IS NOT NULL"), "organization_id", "total_tokens")
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)")
    own = lambda time: F.floor(time / (SLICE_SECONDS * 1_000_000))
    timed = requests.withColumn("micros", micros)
    after = own(F.col("micros") + WINDOW_SECONDS * 1_000_000 - 1)
    sliced = timed.withColumn("own", own(F.col("micros"))).withColumn("slice", F.explode(F.array_distinct(F.array("own", after))))
    window = Window.partitionBy("organization_id", "slice").orderBy("micros").rangeBetween(1 - WINDOW_SECONDS * 1_000_000, 0)
    loads = sliced.withColumns({
        "requests": F.count(F.lit(1)).over(window),
        "tokens": F.sum(F.col("total_tokens").cast("decimal(20,0)")).over(window),
    }).where("slice = own")
    peaks = loads.groupBy("organization_id").agg(
        F.max(F.struct("requests", -F.col("micros"), "ts")).alias("r"), F.max(F.struct("tokens", -F.col("micros"), "ts")).alias("t"))
    return peaks.select("organization_id", F.col("r.requests").alias("peak_requests"), F.col("r.ts").alias("peak_requests_at"),
                        _whole(F.col("t.tokens")).alias("peak_tokens"), F.col("t.ts").alias("peak_tokens_at"))


def monthly_practice_bill(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Users, requests and cost per month and practice, and the practice's share of the month's cost.

    Each request is billed once: to the first practice, by name, that the directory lists for its exact
    email, else to the practice the event names, else to none (a row with a null practice).
    """
    requests = _requests(events, "user_email", "user_account_uuid", "user_practice", "cost_usd")
    listed = employees.where("practice <> ''").groupBy(F.col("email").alias("user_email")).agg(F.min("practice").alias("listed"))
    billed = requests.join(listed, "user_email", "left").select(
        F.trunc(F.to_date("ts"), "month").alias("month"), F.coalesce("listed", F.nullif("user_practice", F.lit(""))).alias("practice"),
        "user_account_uuid", "cost_usd")
    bills = billed.groupBy("month", "practice").agg(
        F.count_distinct("user_account_uuid").alias("users"), F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("cost_usd"), F.lit(0.0)).alias("cost_usd"))
    whole = F.sum("cost_usd").over(Window.partitionBy("month"))
    return bills.withColumn("cost_share", F.when(whole != 0, F.col("cost_usd") / whole))


# Reference SQL (DuckDB dialect) over the events and employees tables.
_REQUESTS_SQL = "SELECT DISTINCT ON (id) * FROM events WHERE event_name = 'api_request' AND ts IS NOT NULL"

PEAK_REQUEST_LOAD_SQL = f"""
SELECT organization_id, max(n) AS peak_requests, arg_min(ts, (-n, ts)) AS peak_requests_at,
       CAST(max(tokens) AS BIGINT) AS peak_tokens, arg_min(ts, (-tokens, ts)) AS peak_tokens_at
FROM (
    SELECT organization_id, ts, count(*) OVER busy AS n, sum(total_tokens) OVER busy AS tokens
    FROM ({_REQUESTS_SQL}) WHERE organization_id IS NOT NULL
    WINDOW busy AS (PARTITION BY organization_id ORDER BY ts RANGE BETWEEN INTERVAL '59.999999 seconds' PRECEDING AND CURRENT ROW)
)
GROUP BY organization_id
"""

MONTHLY_PRACTICE_BILL_SQL = f"""
WITH listed AS (SELECT email, min(practice) AS practice FROM employees WHERE practice <> '' GROUP BY email),
billed AS (
    SELECT CAST(date_trunc('month', r.ts) AS DATE) AS month, coalesce(l.practice, nullif(r.user_practice, '')) AS practice,
           r.user_account_uuid, r.cost_usd
    FROM ({_REQUESTS_SQL}) r LEFT JOIN listed l ON r.user_email = l.email
), bills AS (
    SELECT month, practice, count(DISTINCT user_account_uuid) AS users, count(*) AS requests, coalesce(sum(cost_usd), 0) AS cost_usd
    FROM billed GROUP BY month, practice
)
SELECT *, cost_usd / nullif(sum(cost_usd) OVER (PARTITION BY month), 0) AS cost_share FROM bills
"""
