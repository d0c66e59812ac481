"""Streaming jobs run to the end of their input (``availableNow``) and read back.

In production the same functions run with a processing-time trigger; the
checkpoint folders under the shared work folder let a stopped job resume
where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitepulse.operators import bridge, detection, events
from sitepulse.operators.entities import current_entities
from sitepulse.operators.joins import materialize
from sitepulse.plans.daily_jobs import store_daily_statistics
from sitepulse.session import state_path
from sitepulse.sinks.messages import batch_path, write_messages
from sitepulse.sinks.parts import read_parts
from sitepulse.sinks.snapshots import committed_versions, read_current
from sitepulse.sources.tables import read_table, read_table_stream
from sitepulse.streaming import operators as streams
from sitepulse.streaming import rollups

DEFAULT_CUTOFF = "2026-03-16"


def _run(query) -> None:
    query.awaitTermination()


def _batches_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every committed ``batch=<id>`` folder under ``root``, or an empty table before the first."""
    if not committed_versions(spark, root, prefix="batch="):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch int").parquet(root).drop("batch")


def _current_or_empty(spark: SparkSession, root: str, schema: str) -> DataFrame:
    current = read_current(spark, root, schema)
    return current if current is not None else spark.createDataFrame([], schema)


def _paths(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> tuple[str, str]:
    root = root or state_path(spark, job, data_dir)
    return root, f"{root}/_checkpoint"


def stream_window_rollup(spark: SparkSession, data_dir: str, root: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The 30-second per-device rollup kept current on the event stream."""
    root, ckpt = _paths(spark, "stream_window_rollup", data_dir, root)
    docs = read_table_stream(spark, data_dir, "sensor_docs", max_files_per_trigger=max_files_per_trigger)
    _run(streams.window_rollup(events.sensor_readings(docs), f"{root}/rollup", ckpt, trigger=trigger))
    schema = ("device_id string, sensor string, ts timestamp, max_value double, min_value double, "
              "avg_value double")
    return spark.read.schema(schema).parquet(f"{root}/rollup")


def stream_sensor_anomalies(spark: SparkSession, data_dir: str, root: str | None = None,
                            cutoff: str = DEFAULT_CUTOFF,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Live readings (storage day >= cutoff) flagged against history (before cutoff)."""
    root, ckpt = _paths(spark, "stream_sensor_anomalies", data_dir, root)
    history = events.sensor_readings(
        read_table(spark, data_dir, "sensor_docs").where(F.col("key") < cutoff))
    stats = detection.series_stats(history)
    live_docs = read_table_stream(spark, data_dir, "sensor_docs",
                                  max_files_per_trigger=max_files_per_trigger)
    live = events.sensor_readings(live_docs.where(F.col("key") >= cutoff))
    _run(streams.score_against_history(live, stats, f"{root}/flagged", ckpt, trigger=trigger))
    schema = StructType(live.schema.fields).add("zscore", "double").add("direction", "string")
    return spark.read.schema(schema).parquet(f"{root}/flagged")


def stream_event_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                        trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running event counts per device type, kept as streaming state."""
    root, ckpt = _paths(spark, "stream_event_counts", data_dir, root)
    docs = read_table_stream(spark, data_dir, "sensor_docs", max_files_per_trigger=max_files_per_trigger)
    _run(streams.running_counts(events.flatten_events(docs), f"{root}/counts", ckpt, trigger=trigger))
    return _current_or_empty(spark, f"{root}/counts", "device_type string, n_events bigint")


def stream_latest_values(spark: SparkSession, data_dir: str, root: str | None = None,
                         trigger: dict | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """A current-value table upserted from the stream of polled updates."""
    root, ckpt = _paths(spark, "stream_latest_values", data_dir, root)
    updates = read_table_stream(spark, data_dir, "property_updates",
                                max_files_per_trigger=max_files_per_trigger)
    _run(streams.upsert_latest_values(updates, f"{root}/values", ckpt, trigger=trigger))
    schema = "oid string, pid string, ts timestamp, seq bigint, value_json string, timestamp string"
    return read_parts(spark, f"{root}/values", schema)


def stream_message_ingest(spark: SparkSession, data_dir: str, root: str | None = None,
                          trigger: dict | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat events appended from the platform message stream; bad messages quarantined."""
    root, ckpt = _paths(spark, "stream_message_ingest", data_dir, root)
    msgs = read_table_stream(spark, data_dir, "device_messages",
                             max_files_per_trigger=max_files_per_trigger)
    _run(streams.ingest_messages(msgs, f"{root}/events", f"{root}/quarantine", ckpt, trigger=trigger))
    schema = ("event_id string, device_id string, device_type string, event_type string, "
              "timestamp string, ts timestamp, temp double, hum double, lum double, nrj double")
    return _batches_or_empty(spark, f"{root}/events", schema)


def stream_faults_fresh_statistics(spark: SparkSession, data_dir: str, root: str | None = None,
                                   trigger: dict | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Live readings flagged against all days stored before theirs, with statistics renewed while the stream runs.

    The statistics of all stored days are brought up to date first; a nightly
    run of ``store_daily_statistics`` does the same beside a stream that never ends.
    """
    root, ckpt = _paths(spark, "stream_faults_fresh_statistics", data_dir, root)
    store_daily_statistics(spark, data_dir, f"{root}/statistics")
    docs = read_table_stream(spark, data_dir, "sensor_docs", max_files_per_trigger=max_files_per_trigger)
    _run(streams.score_against_stored_days(docs, f"{root}/statistics", f"{root}/flagged", ckpt, trigger=trigger))
    return _batches_or_empty(spark, f"{root}/flagged", (
        "event_id string, device_id string, device_type string, ts timestamp, sensor string, value double, "
        "zscore double, direction string"))


def stream_rollup_late_merge(spark: SparkSession, data_dir: str, root: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The 30-second per-device rollup on the event stream, with late readings merged into closed windows."""
    root, ckpt = _paths(spark, "stream_rollup_late_merge", data_dir, root)
    docs = read_table_stream(spark, data_dir, "sensor_docs", max_files_per_trigger=max_files_per_trigger)
    _run(rollups.rollup_with_late_merge(events.sensor_readings(docs), root, ckpt, trigger=trigger))
    return rollups.read_rollup(spark, root)


def _publish(spark: SparkSession, data_dir: str, root: str, ckpt: str, org: str, trigger: dict | None,
             max_files_per_trigger: int | None, deliver=None) -> None:
    # the catalogue and GPS values are static: write them once, not once per tick
    cat = materialize(bridge.catalogue(read_table(spark, data_dir, "registered_things")), "catalogue")
    gps = materialize(bridge.gps_values(current_entities(read_table(spark, data_dir, "entity_docs"))),
                      "gps-values")
    updates = read_table_stream(spark, data_dir, "property_updates", max_files_per_trigger=max_files_per_trigger)
    _run(streams.publish_snapshots(updates, cat, gps, f"{root}/messages", ckpt, org, trigger=trigger, deliver=deliver))


def publish_device_snapshots(spark: SparkSession, data_dir: str, root: str | None = None,
                             org: str = "q7x2mf",
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The bridge job on a stream: the last published message of every registered device."""
    root, ckpt = _paths(spark, "publish_device_snapshots", data_dir, root)
    _publish(spark, data_dir, root, ckpt, org, trigger, max_files_per_trigger)
    last = committed_versions(spark, f"{root}/messages", prefix="batch=")[-1]
    return spark.read.schema(streams.MESSAGES).parquet(batch_path(f"{root}/messages", last))


def send_live_snapshots(spark: SparkSession, data_dir: str, root: str | None = None, org: str = "q7x2mf",
                        sink: str = "parquet", options: dict | None = None, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Send every registered device's snapshot to a message sink on each tick; the last message of each device.

    ``sink`` and ``options`` name a folder format, or Kafka and its servers.  What
    was sent is read back from the sink's folder, or for Kafka from the messages kept for delivery.
    """
    root, ckpt = _paths(spark, "send_live_snapshots", data_dir, root)
    sent = f"{root}/{'messages' if sink == 'kafka' else 'sent'}"

    def deliver(messages: DataFrame, batch_id: int) -> None:
        write_messages(messages, sent, batch_id, sink, **(options or {}))

    _publish(spark, data_dir, root, ckpt, org, trigger, max_files_per_trigger, deliver)
    last = committed_versions(spark, sent, prefix="batch=")[-1]
    return (spark.read.schema(streams.MESSAGES).format("parquet" if sink == "kafka" else sink)
            .load(batch_path(sent, last)).select("key", "topic", "value"))
