"""Idempotent table writers.

Every writer replaces what it owns instead of appending, so a job that is
stopped and run again leaves exactly one copy of its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, format: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` in one committed write."""
    df.write.mode("overwrite").format(format).save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str],
                         format: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    Rows are sorted by the partition columns inside each task (no extra
    shuffle, and no single task per partition value, which would put a hot
    day in one task), so each task writes one file per value it holds.
    """
    (df.sortWithinPartitions(*partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(format).save(path))


def replace_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], format: str = "parquet") -> None:
    """Replace the whole table, so that a partition that has no row any more goes, too.

    Rows are dealt out by partition value; large values are split and small
    ones share a task, so the number of files follows the data, not the tasks.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).format(format).save(path))


def read_back(spark: SparkSession, path: str, schema: StructType | None = None,
              format: str = "parquet") -> DataFrame:
    """Read a written table, under its schema when given."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
