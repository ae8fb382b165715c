"""One alert for each user and day whose model spend passes a limit."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tokenscope.operators.normalize import normalize_events
from tokenscope.streaming.sinks import append_files

ALERT = "user_email string, day date, alert_cost_usd double"
_STATE = "alerted boolean, ids array<string>, costs array<double>"


def spend_alerts(events: DataFrame, limit_usd: float = 1.0) -> DataFrame:
    """(user_email, day, alert_cost_usd) once for each user and UTC day with requests above ``limit_usd``.

    Each request id counts once for its user and day, however often and late it is delivered. The state
    of a user and day holds the ids and costs up to the limit, and after the alert only that it was
    raised. Costs are summed exactly, so the order of arrival makes no difference. Requests without a
    positive cost can't change a sum and are left out. State is never dropped, as events may come late.
    """
    if not limit_usd >= 0:
        raise ValueError("limit_usd must not be negative")

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        alerted, ids, costs = state.get if state.exists else (False, [], [])
        if alerted:
            return
        seen = dict(zip(ids, costs, strict=True))
        for part in parts:
            for event_id, cost in zip(part["id"], part["cost_usd"], strict=True):
                seen.setdefault(event_id, float(cost))
            spend = math.fsum(seen.values())
            if spend > limit_usd:
                state.update((True, [], []))
                yield pd.DataFrame({"user_email": [key[0]], "day": [key[1]], "alert_cost_usd": [spend]})
                return
        state.update((False, list(seen), list(seen.values())))

    requests = events.where("event_name = 'api_request' AND user_email IS NOT NULL AND ts IS NOT NULL AND cost_usd > 0")
    slim = requests.select("id", "user_email", F.to_date("ts").alias("day"), "cost_usd")
    return slim.groupBy("user_email", "day").applyInPandasWithState(watch, ALERT, _STATE, "append", GroupStateTimeout.NoTimeout)


def spend_alert_stream(batches: DataFrame, path: str, checkpoint: str, limit_usd: float = 1.0, **trigger) -> StreamingQuery:
    """Watches streamed log batches and appends each alert to the table at ``path`` when the limit is passed."""
    events = normalize_events(batches, stream_partitions=batches.sparkSession.sparkContext.defaultParallelism)
    return append_files(spend_alerts(events, limit_usd), path, checkpoint, **trigger)


# Reference SQL (DuckDB dialect) over the events table: who must be alerted, without the spend at that moment.
SPEND_ALERTS_SQL = """
SELECT user_email, CAST(ts AS DATE) AS day
FROM (SELECT DISTINCT ON (id) * FROM events WHERE event_name = 'api_request' AND user_email IS NOT NULL AND ts IS NOT NULL)
GROUP BY ALL HAVING sum(greatest(cost_usd, 0)) > 1
"""
