"""Declared schemas of the inputs and of the normalised event table.

Declaring schemas up front means JSON and Parquet sources are never scanned twice for inference,
and that streams and appends keep a fixed shape.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        # Epoch milliseconds as text; read as a string so bad values can be nulled, not fatal.
        T.StructField("timestamp", T.StringType()),
        # JSON text of the message; an inline JSON object is captured as its JSON text.
        T.StructField("message", T.StringType()),
    ]
)

LOG_BATCH = T.StructType(
    [
        T.StructField("messageType", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("logGroup", T.StringType()),
        T.StructField("logStream", T.StringType()),
        T.StructField("subscriptionFilters", T.ArrayType(T.StringType())),
        T.StructField("logEvents", T.ArrayType(LOG_EVENT)),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
    ]
)

EMPLOYEE = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("practice", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

LIVE_RECORD = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("prompt_length", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("total_tokens", T.LongType()),
        T.StructField("ts", T.LongType()),
    ]
)

PREDICT_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("prompt_length", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("model_code", T.IntegerType()),
    ]
)

TEXT_MAP = T.MapType(T.StringType(), T.StringType())

# The normalised event table: one row per delivered event, in this column order.
EVENT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("body", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("organization_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("user_account_uuid", T.StringType()),
        T.StructField("prompt", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("tool_name", T.StringType()),
        T.StructField("prompt_length", T.LongType()),
        T.StructField("input_tokens", T.LongType()),
        T.StructField("output_tokens", T.LongType()),
        T.StructField("cache_creation_tokens", T.LongType()),
        T.StructField("cache_read_tokens", T.LongType()),
        T.StructField("duration_ms", T.LongType()),
        T.StructField("cost_usd", T.DoubleType()),
        T.StructField("resource_host_name", T.StringType()),
        T.StructField("resource_os_type", T.StringType()),
        T.StructField("service_version", T.StringType()),
        T.StructField("user_practice", T.StringType()),
        T.StructField("raw_attributes", TEXT_MAP),
        T.StructField("raw_resource", TEXT_MAP),
        T.StructField("record_logStream", T.StringType()),
        T.StructField("record_year", T.LongType()),
        T.StructField("record_month", T.LongType()),
        T.StructField("record_day", T.LongType()),
        T.StructField("total_tokens", T.LongType(), nullable=False),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT.fields]

# Attribute keys lifted to text columns: column name -> attribute key.
ATTRIBUTE_COLUMNS = {
    "event_name": "event.name",
    "user_email": "user.email",
    "organization_id": "organization.id",
    "session_id": "session.id",
    "terminal_type": "terminal.type",
    "user_account_uuid": "user.account_uuid",
    "prompt": "prompt",
    "model": "model",
    "decision": "decision",
    "tool_name": "tool_name",
}

# Resource keys lifted to text columns: column name -> resource key.
RESOURCE_COLUMNS = {
    "resource_host_name": "host.name",
    "resource_os_type": "os.type",
    "service_version": "service.version",
    "user_practice": "user.practice",
}

# Integer measures read leniently from the attribute of the same name.
INTEGER_MEASURES = [
    "input_tokens",
    "output_tokens",
    "cache_creation_tokens",
    "cache_read_tokens",
    "duration_ms",
]
