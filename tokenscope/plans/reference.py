"""Composing reference SQL (DuckDB dialect) with the shared event-table CTE.

``normalized_events.sql`` defines a CTE list ending in ``events``; a query's reference SQL reads
``events`` (and the raw ``employees`` and other tables) and may start with its own ``WITH``.
"""

from __future__ import annotations

from importlib import resources


def events_cte() -> str:
    return resources.files("tokenscope.operators").joinpath("normalized_events.sql").read_text(encoding="utf-8")


def with_events(query_sql: str) -> str:
    """Full reference SQL: the event CTEs followed by ``query_sql``."""
    body = "\n".join(line for line in events_cte().splitlines() if not line.lstrip().startswith("--"))
    query = query_sql.strip()
    if query[:5].upper() == "WITH ":
        return f"WITH {body},\n{query[5:]}"
    return f"WITH {body}\n{query}"
