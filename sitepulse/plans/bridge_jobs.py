"""Jobs of the publishing bridge and of the published message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import bridge, detection, events
from sitepulse.operators.entities import current_entities
from sitepulse.session import work_path
from sitepulse.sinks.messages import write_messages
from sitepulse.sinks.tables import read_back, write_table
from sitepulse.sources.tables import read_table

DEFAULT_ORG = "q7x2mf"


def _things(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registered_things")


def polled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One polling round over the registry: current value of every catalogued property."""
    cat = bridge.catalogue(_things(spark, data_dir))
    latest = bridge.latest_values(read_table(spark, data_dir, "property_updates"))
    gps = bridge.gps_values(current_entities(read_table(spark, data_dir, "entity_docs")))
    return bridge.poll(cat, latest, gps)


def load_thing_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered thing's readable properties in list order (empty things kept)."""
    return bridge.catalogue(_things(spark, data_dir))


def load_property_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One value per logged property reply: the first element of its message."""
    return bridge.first_reply_values(read_table(spark, data_dir, "property_replies"))


def latest_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value of every (entity, property): greatest ts, then seq."""
    return bridge.latest_values(read_table(spark, data_dir, "property_updates"))


def poll_catalogue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One polling round: the current value of every catalogued property."""
    return polled_values(spark, data_dir).select("oid", "pos", "pid", "value_json")


def device_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One payload per registered device: its values in catalogue order."""
    return bridge.device_payloads(polled_values(spark, data_dir)).select("oid", "data")


def device_message_keys(spark: SparkSession, data_dir: str, org: str = DEFAULT_ORG,
                        device_type: str = bridge.DEFAULT_DEVICE_TYPE) -> DataFrame:
    """The platform client id ``d:<org>:<type>:<oid>`` of each registered device."""
    return bridge.device_message_keys(_things(spark, data_dir), org, device_type)


def payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device payload as the JSON text the platform receives, nulls kept."""
    from sitepulse.functions.messages import payload_json as to_json
    payloads = bridge.device_payloads(polled_values(spark, data_dir))
    return payloads.select("oid", to_json("data").alias("value"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_messages")


def write_device_messages(spark: SparkSession, data_dir: str, output: str | None = None,
                          batch_id: int = 0) -> DataFrame:
    """Deliver the messages to a file sink as (key, topic, value, ts); return them read back."""
    output = output or work_path(spark, "device_messages_sink", data_dir)
    return write_messages(_messages(spark, data_dir), output, batch_id)


def message_payload_validation(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """Messages that cannot be read, with the reason, written to a quarantine table."""
    output = output or work_path(spark, "message_quarantine", data_dir)
    bad = bridge.invalid_messages(_messages(spark, data_dir))
    write_table(bad, output)
    return read_back(spark, output, bad.schema)


def payloads_to_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat device events rebuilt from valid platform messages."""
    return bridge.message_events(_messages(spark, data_dir))


def published_message_faults(spark: SparkSession, data_dir: str,
                             output: str | None = None) -> DataFrame:
    """Fault detection on what the bridge published, written as a table."""
    output = output or work_path(spark, "published_message_faults", data_dir)
    readings = events.to_readings(bridge.message_events(_messages(spark, data_dir)))
    flagged = detection.anomalies(readings)
    write_table(flagged, output)
    return read_back(spark, output, flagged.schema)
