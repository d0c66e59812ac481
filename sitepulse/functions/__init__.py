"""Column expressions shared by batch and streaming jobs.

All of them are built from Spark SQL functions, so they stay inside the JVM
and whole-stage code generation; none is a Python UDF.
"""

from sitepulse.functions.json_values import (attribute_time, is_json_number, json_member,
                                             json_number, json_string, json_text, value_type)
from sitepulse.functions.keys import normalize_key
from sitepulse.functions.messages import (message_key, message_key_parts, payload_json,
                                          topic_event)
from sitepulse.functions.times import (duration_seconds, is_finite, parse_event_time, utc_date,
                                       utc_text, window_start)

__all__ = [
    "attribute_time", "duration_seconds", "is_finite", "is_json_number", "json_member",
    "json_number", "json_string", "json_text", "message_key", "message_key_parts",
    "normalize_key", "parse_event_time", "payload_json", "topic_event", "utc_date", "utc_text",
    "value_type", "window_start",
]
