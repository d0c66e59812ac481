"""Message sink in the columns a Kafka-style sink takes: key, topic, value (and ts).

Each batch is written under its batch id with overwrite, so writing the same
batch again replaces it instead of adding copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ("key", "topic", "value", "ts")


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one message batch."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_messages(messages: DataFrame, root: str, batch_id: int, format: str = "parquet",
                   **options) -> DataFrame | None:
    """Write one batch of messages; return every message in the sink, read back.

    File formats (parquet, json, ...) write under ``root/batch=<id>``.  With
    ``format="kafka"`` the ``key``, ``topic`` and ``value`` columns go to
    Spark's Kafka sink (``options`` carry ``kafka.bootstrap.servers`` and the
    like; ``root`` and ``batch_id`` are unused, delivery is at least once) and
    nothing is returned.
    """
    if format == "kafka":
        messages.select(*MESSAGE_COLUMNS[:3]).write.format("kafka").options(**options).save()
        return None
    out = messages.select(*[F.col(c).cast("timestamp" if c == "ts" else "string") for c in MESSAGE_COLUMNS])
    out.write.mode("overwrite").format(format).options(**options).save(batch_path(root, batch_id))
    return read_messages(messages.sparkSession, root, format)


def read_messages(spark, root: str, format: str = "parquet") -> DataFrame:
    """Every message in a file sink, all batches."""
    schema = "key string, topic string, value string, ts timestamp, batch int"
    return spark.read.format(format).schema(schema).load(root).select(*MESSAGE_COLUMNS)
