"""Column expressions shared by the operators: lenient casts, JSON maps, time and text helpers.

All of them are built from Spark's own SQL functions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from tokenscope.functions.coerce import double_from_text, lenient_long, long_from_text, prompt_length_from
from tokenscope.functions.jsonmaps import dedupe_keys_last_wins
from tokenscope.functions.jsonsafe import json_safe, to_json_records
from tokenscope.functions.timefmt import duration_label, epoch_ms_text_to_ts, hour_start, iso_timestamp_text

__all__ = [
    "dedupe_keys_last_wins",
    "double_from_text",
    "duration_label",
    "epoch_ms_text_to_ts",
    "hour_start",
    "iso_timestamp_text",
    "json_safe",
    "lenient_long",
    "long_from_text",
    "prompt_length_from",
    "to_json_records",
]
