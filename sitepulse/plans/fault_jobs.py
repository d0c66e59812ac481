"""Jobs that turn flagged readings into what building operators act on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.times import utc_date
from sitepulse.operators import detection, entities, events, incidents, profiling, quality
from sitepulse.operators.joins import materialize
from sitepulse.plans.sensor_jobs import detect_sensor_faults, marked_readings
from sitepulse.schemas import MEASURES
from sitepulse.session import work_path
from sitepulse.sinks.tables import read_back, replace_partitioned, write_table
from sitepulse.sources.tables import read_table, table_path

LOBBY_SENSOR = "bldg01-lobby-temp-main"


def _stored_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored documents under the table's own schema, so that new numeric measures are found."""
    return spark.read.parquet(table_path(data_dir, "sensor_docs"))


def detect_faults_every_measure(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Flagged readings of every numeric measure that events carry, written as a table."""
    output = output or work_path(spark, "flagged_readings_every_measure", data_dir)
    flagged = detection.anomalies(events.all_numeric_readings(_stored_docs(spark, data_dir)))
    write_table(flagged, output)
    return read_back(spark, output, flagged.schema)


def build_accurate_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Valid readings, each once, as a table by day; those two deviations off go to a side table."""
    output = output or work_path(spark, "accurate_dataset", data_dir)
    docs = _stored_docs(spark, data_dir)
    valid = docs.where(quality.rejection_reason(docs).isNull())
    readings = events.all_numeric_readings(valid).drop("event_id").distinct()
    marked = detection.mark_spikes(detection.zscores(materialize(readings, "valid-readings")))
    write_table(marked.where("is_anomaly").select(*readings.columns, "zscore", "direction"), f"{output}/rejected")
    accepted = marked.where("NOT is_anomaly").select(utc_date("ts").alias("day"), *readings.columns)
    replace_partitioned(accepted, f"{output}/readings", ["day"])
    return read_back(spark, f"{output}/readings", accepted.schema).select(*accepted.columns)


def chosen_device_rollup(spark: SparkSession, data_dir: str, device_ids: Sequence[str] | None = None,
                         sensors: Sequence[str] = MEASURES, width="30 seconds") -> DataFrame:
    """Windowed maximum, minimum and mean of chosen devices; by default the lobby sensor and the busiest other."""
    docs = read_table(spark, data_dir, "sensor_docs")
    if device_ids is None:
        others = profiling.count_by_device(events.flatten_events(docs)).where(F.col("device_id") != LOBBY_SENSOR)
        busiest = others.orderBy(F.col("n_events").desc(), "device_id").first()
        device_ids = [LOBBY_SENSOR, *([busiest["device_id"]] if busiest else [])]
    return profiling.window_rollup(events.device_series(events.sensor_readings(docs, sensors), device_ids), width)


def fault_incidents(spark: SparkSession, data_dir: str, gap="30 minutes") -> DataFrame:
    """Flagged readings grouped into incidents with their duration, per device and measure."""
    return incidents.fault_incidents(detect_sensor_faults(spark, data_dir), gap)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest time each device and measure repeated one value."""
    return incidents.stuck_sensors(events.all_numeric_readings(_stored_docs(spark, data_dir)))


def isolate_faulty_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged hours of each device, told apart from events that its whole space shows."""
    current = entities.entity_columns(entities.current_entities(read_table(spark, data_dir, "entity_docs")))
    return incidents.isolate_faults(marked_readings(spark, data_dir), current)


def fleet_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device type and hour, how many of the registered devices reported."""
    return incidents.reporting_coverage(
        events.flatten_events(read_table(spark, data_dir, "sensor_docs")),
        read_table(spark, data_dir, "registered_things"), spark.read.parquet(table_path(data_dir, "device_inventory")))
