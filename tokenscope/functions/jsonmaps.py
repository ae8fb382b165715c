"""Maps decoded from JSON objects.

``from_json`` keeps a key written twice as two map entries. A JSON object with a repeated key
means its last value, so entries are collapsed: each key keeps the position of its first
appearance and the value of its last. The quadratic scan runs only for maps that actually
repeat a key (a hash-based size check decides).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dedupe_keys_last_wins(m: Column) -> Column:
    """Collapse repeated keys of a map: first position, last value."""
    entries = F.map_entries(m)
    collapsed = F.transform(
        F.filter(
            entries,
            lambda e, i: ~F.exists(F.slice(entries, 1, i), lambda p: p["key"] == e["key"]),
        ),
        lambda e: F.struct(
            e["key"].alias("key"),
            F.try_element_at(F.filter(entries, lambda o: o["key"] == e["key"]), F.lit(-1))["value"].alias("value"),
        ),
    )
    has_repeats = F.size(F.array_distinct(F.map_keys(m))) < F.size(m)
    return F.when(has_repeats, F.map_from_entries(collapsed)).otherwise(m)
