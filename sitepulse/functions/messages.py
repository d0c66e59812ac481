"""Platform message expressions: device keys, topics and payload JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_key(org, device_type, device_id) -> Column:
    """Platform client id ``d:<org>:<device type>:<device id>``; nothing is escaped."""
    return F.concat(F.lit("d:"), _col(org), F.lit(":"), _col(device_type), F.lit(":"),
                    _col(device_id))


def message_key_parts(key) -> Column:
    """Split a client id at its first three colons: ['d', org, type, device id].

    Device ids contain colons, so the split stops after three.
    """
    return F.split(_col(key), ":", 4)


def topic_event(topic) -> Column:
    """The event name of a topic ``iot-2/evt/<event>/fmt/json``."""
    return F.get(F.split(_col(topic), "/"), 2)


def payload_json(entries) -> Column:
    """Serialise an array of ``struct(value_json, property)`` as the platform payload.

    Gives ``{"data":[{"value": v, "property": pid}, ...]}`` with each value
    written as JSON (number, text, list, object or null), never dropped.
    """
    data = F.transform(_col(entries), lambda e: F.struct(
        F.coalesce(F.try_parse_json(e["value_json"]), F.parse_json(F.lit("null"))).alias("value"),
        e["property"].alias("property")))
    return F.to_json(F.struct(data.alias("data")), {"ignoreNullFields": "false"})
