"""Log batches -> the typed event table.

The whole normalisation is one narrow stage: ``inline`` the events, decode each message once with
``from_json`` into a body and two ``map<string, string>`` members, then derive every column by map
lookups and pattern-guarded casts. No Python, and Catalyst prunes whatever a query does not read
(a query on ``ts`` alone never decodes a message). Only a scan with fewer splits than cores is
spread over all cores first (one shuffle by ``id``).

Message rules. A message that is JSON text of an object (only white space after it) gives its
``body`` member (a string as is, any other JSON value as JSON text, ``'{}'`` when absent or null)
and its ``attributes`` and ``resource`` members as text maps (empty when absent or not objects).
A null message gives body ``'{}'``. Any other text (plain text, ``''``, numbers, arrays, truncated
JSON) becomes the body itself, with empty maps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from tokenscope.functions.coerce import bounded_plus, double_from_text, long_from_text, prompt_length_from_text
from tokenscope.functions.jsonmaps import dedupe_keys_last_wins
from tokenscope.functions.text import normalize_key
from tokenscope.functions.timefmt import epoch_ms_text_to_ts
from tokenscope.schemas import (
    ATTRIBUTE_COLUMNS,
    EVENT_COLUMNS,
    INTEGER_MEASURES,
    RESOURCE_COLUMNS,
)

MESSAGE_DDL = (
    "body STRING, attributes MAP<STRING, STRING>, resource MAP<STRING, STRING>, _malformed STRING"
)
JSON_OPTIONS = {"columnNameOfCorruptRecord": "_malformed", "allowSingleQuotes": "false"}
_ROOT_ONLY_DDL = "_malformed STRING"
_ENDS_LIKE_OBJECT = r"\}[ \t\r\n]*$"
# Inside one object, a closing brace outside strings is followed by an end, or by a comma and more.
_MAY_HOLD_MORE = r"\}[ \t\r\n]*[^,}\] \t\r\n]|\}[ \t\r\n]*,[ \t\r\n]*\{"

def _empty_text_map() -> Column:
    return F.create_map().cast("map<string,string>")


def explode_log_events(batches: DataFrame, spread: bool = True, stream_partitions: int | None = None) -> DataFrame:
    """One row per element of ``logEvents``; null or empty arrays give no rows.

    Carries the batch's ``logStream``, ``year``, ``month`` and ``day`` as ``record_*``.

    With ``spread``, when the scan yields fewer partitions than the cluster has cores (a few
    large row groups), the events are hash-partitioned by their position so message decoding
    uses every core. A large input already has one task per file split and is left alone: no
    shuffle. A stream's micro-batches cannot be inspected ahead of time: their events are dealt by
    day and ``id``, and adaptive execution makes more tasks of a larger micro-batch, so that a task's
    memory does not grow with it. Queries with state have no adaptive execution; they give
    ``stream_partitions``, and the events are hash-partitioned by ``id`` over that many tasks.
    """
    events = batches.select(
        F.col("logStream").alias("record_logStream"),
        F.col("year").alias("record_year"),
        F.col("month").alias("record_month"),
        F.col("day").alias("record_day"),
        F.inline("logEvents"),
    )
    if batches.isStreaming:
        if stream_partitions:
            events = events.repartition(stream_partitions, "id")
        else:
            slices = batches.sparkSession.sparkContext.defaultParallelism
            dealt = events.withColumn("_day", F.to_date(epoch_ms_text_to_ts(F.col("timestamp"))))
            dealt = dealt.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(slices)))
            events = dealt.hint("rebalance", "_day", "_slice").drop("_day", "_slice")
    elif spread:
        cores = batches.sparkSession.sparkContext.defaultParallelism
        if batches.rdd.getNumPartitions() < cores:
            # Spread by row position, not by id: the copies of one event redelivered many times
            # share an id and would otherwise all land in one task.
            positioned = events.withColumn("_position", F.monotonically_increasing_id())
            events = positioned.repartition(cores, "_position").drop("_position")
    return events


def is_object_message(message: Column, decoded: Column) -> Column:
    """True when ``message`` is JSON text of an object with nothing but white space after it.

    ``from_json`` flags a record both for malformed text and for a member of the wrong type (an
    ``attributes`` array, say); only in the second case is the message still an object, which a
    root-only decode settles. That second decode runs only for flagged rows.

    ``from_json`` stops after the first of several objects. Where a closing brace is followed by
    what may be another one, the message is also read as the only element of an array.
    """
    root_ok = F.from_json(message, _ROOT_ONLY_DDL, JSON_OPTIONS)["_malformed"].isNull()
    well_formed = F.when(decoded["_malformed"].isNull(), F.lit(True)).otherwise(root_ok)
    elements = F.from_json(F.concat(F.lit("["), message, F.lit("]")), "array<struct<_none string>>", JSON_OPTIONS)
    alone = F.when(message.rlike(_MAY_HOLD_MORE), F.size(elements) == 1).otherwise(F.lit(True))
    return F.coalesce(
        message.isNotNull() & decoded.isNotNull() & message.rlike(_ENDS_LIKE_OBJECT) & well_formed & alone,
        F.lit(False),
    )


def decode_messages(events: DataFrame) -> DataFrame:
    """Adds ``body``, ``raw_attributes`` and ``raw_resource`` (text maps) and ``_is_object``.

    Values are text: strings unquoted, numbers and booleans as their JSON text, nested values as
    JSON text, JSON null as NULL. Repeated keys are collapsed to their last value. ``message`` is
    kept for the rare values whose JSON type matters (see ``normalize_events``).
    """
    decoded = F.from_json(F.col("message"), MESSAGE_DDL, JSON_OPTIONS)
    staged = events.withColumn("_decoded", decoded)
    message = F.col("message")
    is_object = is_object_message(message, F.col("_decoded"))
    staged = staged.withColumn("_is_object", is_object)
    body = (
        F.when(message.isNull(), F.lit("{}"))
        .when(F.col("_is_object"), F.coalesce(F.col("_decoded.body"), F.lit("{}")))
        .otherwise(message)
    )

    def member(name: str) -> Column:
        m = F.col(f"_decoded.{name}")
        return F.when(F.col("_is_object") & m.isNotNull(), dedupe_keys_last_wins(m)).otherwise(
            _empty_text_map()
        )

    return staged.select(
        *events.columns,
        body.alias("body"),
        member("attributes").alias("raw_attributes"),
        member("resource").alias("raw_resource"),
        F.col("_is_object"),
    )


def _lookup(m: str, key: str) -> Column:
    return F.try_element_at(F.col(m), F.lit(key))


_TYPED_KEYS = ["prompt_length", "prompt.length", *INTEGER_MEASURES]
# Second, narrow reading of a message: the integer measures with their JSON types. A struct field
# takes the last of repeated keys, like the text maps.
_TYPED_SCHEMA = T.StructType(
    [T.StructField("attributes", T.StructType([T.StructField(k, T.VariantType()) for k in _TYPED_KEYS]))]
)


def _typed(key: str):
    def value() -> Column:
        return F.from_json(F.col("message"), _TYPED_SCHEMA, JSON_OPTIONS)["attributes"][key]

    return value


def normalize_events(batches: DataFrame, stream_partitions: int | None = None) -> DataFrame:
    """Log batches -> the event table (columns of ``tokenscope.schemas.EVENT``, in order).

    Repeated deliveries and repeated elements all stay; see ``dedupe_events`` for unique ids.
    Messages are decoded once into text maps. Measures are read from the text; only a value
    whose text means different things as a JSON string and as a JSON number or boolean (such as
    ``1.9`` or ``0``) sends its message through a second, narrow typed reading.
    """
    decoded = decode_messages(explode_log_events(batches, stream_partitions=stream_partitions))
    records = ["record_logStream", "record_year", "record_month", "record_day"]
    maps = decoded.select(
        "id",
        epoch_ms_text_to_ts(F.col("timestamp")).alias("ts"),
        "body",
        "raw_attributes",
        "raw_resource",
        "message",
        *records,
    )
    columns: dict[str, Column] = {
        "id": F.col("id"),
        "ts": F.col("ts"),
        "event_date": F.to_date("ts"),
        "body": F.col("body"),
    }
    for name, key in ATTRIBUTE_COLUMNS.items():
        columns[name] = _lookup("raw_attributes", key)
    columns["prompt_length"] = prompt_length_from_text(
        _lookup("raw_attributes", "prompt_length"),
        _lookup("raw_attributes", "prompt.length"),
        _typed("prompt_length"),
        _typed("prompt.length"),
    )
    for name in INTEGER_MEASURES:
        columns[name] = long_from_text(_lookup("raw_attributes", name), _typed(name))
    columns["cost_usd"] = double_from_text(_lookup("raw_attributes", "cost_usd"))
    for name, key in RESOURCE_COLUMNS.items():
        columns[name] = _lookup("raw_resource", key)
    columns["raw_attributes"] = F.col("raw_attributes")
    columns["raw_resource"] = F.col("raw_resource")
    for name in records:
        columns[name] = F.col(name)
    typed = maps.select(*[expr.alias(name) for name, expr in columns.items()])
    total = bounded_plus(F.coalesce("input_tokens", F.lit(0)), F.coalesce("output_tokens", F.lit(0)))
    return typed.select(*[c for c in EVENT_COLUMNS if c != "total_tokens"], total.alias("total_tokens"))


def _first_entry_of(keys: list[str]):
    def matches(entry: Column) -> Column:
        return entry["key"].isin(*keys)

    return matches


def _named_like(plain: str):
    def matches(entry: Column) -> Column:
        return F.replace(entry["key"], F.lit("."), F.lit("_")) == F.lit(plain)

    return matches


def with_flattened_maps(
    events: DataFrame, attribute_keys: Iterable[str], resource_keys: Iterable[str], exact: bool = True
) -> DataFrame:
    """Adds one text column ``attr_<key>`` / ``res_<key>`` per key, dots as underscores.

    With ``exact`` the keys are the maps' own keys: a column fed by one key is a plain map lookup;
    when several keys map to one column (``a.b`` and ``a_b``), the one written first in each
    event wins. Without ``exact`` the keys are column-name forms and any map key with that form
    qualifies (first in the event wins). Column names that differ only by case get a numeric
    suffix, since Parquet readers are case-insensitive by default.
    """
    taken = {c.lower() for c in events.columns}
    additions: list[Column] = []
    for prefix, map_col, keys in (
        ("attr_", "raw_attributes", attribute_keys),
        ("res_", "raw_resource", resource_keys),
    ):
        by_name: dict[str, list[str]] = {}
        for k in sorted(set(keys)):
            by_name.setdefault(prefix + normalize_key(k), []).append(k)
        for name in sorted(by_name):
            sources = by_name[name]
            target = name
            suffix = 2
            while target.lower() in taken:
                target = f"{name}_{suffix}"
                suffix += 1
            taken.add(target.lower())
            if exact and len(sources) == 1:
                value = F.try_element_at(F.col(map_col), F.lit(sources[0]))
            else:
                matcher = _first_entry_of(sources) if exact else _named_like(name[len(prefix):])
                value = F.try_element_at(F.filter(F.map_entries(F.col(map_col)), matcher), F.lit(1))["value"]
            additions.append(value.alias(target))
    return events.select("*", *additions)


def discover_keys(events: DataFrame, map_col: str) -> list[str]:
    """Distinct keys of one text-map column, sorted; see ``discover_map_keys``."""
    return discover_map_keys(events, [map_col])[map_col]


def discover_map_keys(events: DataFrame, map_cols: list[str]) -> dict[str, list[str]]:
    """Distinct keys of several text-map columns in one pass, sorted per column.

    An aggregation over the whole table (partial per task, then a shuffle of distinct keys); only
    the key lists, which become the table's columns, reach the driver.
    """
    tagged = F.flatten(
        F.array(*[F.transform(F.map_keys(F.col(c)), _tag_key(c)) for c in map_cols])
    )
    rows = (
        events.select(F.explode(tagged).alias("k"))
        .select("k.col", "k.key")
        .distinct()
        .collect()
    )
    found: dict[str, list[str]] = {c: [] for c in map_cols}
    for r in rows:
        found[r["col"]].append(r["key"])
    for keys in found.values():
        keys.sort()
    return found


def _tag_key(column: str):
    def tag(key: Column) -> Column:
        return F.struct(F.lit(column).alias("col"), key.alias("key"))

    return tag