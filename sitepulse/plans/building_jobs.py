"""Jobs that report on whole buildings and prepare data sets for fault models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import bridge, buildings, events, quality
from sitepulse.plans.fault_jobs import build_accurate_dataset
from sitepulse.plans.sensor_jobs import marked_readings
from sitepulse.session import work_path
from sitepulse.sinks.tables import read_back, write_table
from sitepulse.sources.tables import read_table, table_path


def _written(df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)


def building_fault_dashboard(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Daily fault figures per floor, per building and for the site, written as a table."""
    return _written(buildings.fault_dashboard(marked_readings(spark, data_dir)),
                    output or work_path(spark, "building_fault_dashboard", data_dir))


def combined_building_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stored, polled and published readings in one scored data set with true device types, written as a table."""
    docs = read_table(spark, data_dir, "sensor_docs")
    combined = buildings.combined_dataset(
        events.sensor_readings(docs.where(quality.rejection_reason(docs).isNull())),
        buildings.polled_readings(read_table(spark, data_dir, "property_updates")),
        events.to_readings(bridge.message_events(read_table(spark, data_dir, "device_messages"))),
        spark.read.parquet(table_path(data_dir, "device_inventory")))
    return _written(combined, output or work_path(spark, "combined_building_dataset", data_dir))


def gap_free_building_dataset(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Hourly means of accurate readings, hours lost to faults or silence filled in, written as a table."""
    return _written(buildings.gap_free_hours(build_accurate_dataset(spark, data_dir)),
                    output or work_path(spark, "gap_free_building_dataset", data_dir))


def published_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each device property was published with its current value, and how often with an outdated one."""
    return buildings.audit_published(read_table(spark, data_dir, "device_messages"), read_table(spark, data_dir, "property_updates"))
