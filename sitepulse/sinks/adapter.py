"""Adapter documents: ``{"adapter-id": ..., "thing-descriptions": [...]}``.

Things are split into buckets by a hash of their id alone, so a rerun puts
every thing in the same bucket, and each bucket becomes one document.  A
document is written as lines of text, one for each thing in the order of their
ids: the task that writes it sorts its lines, spilling to disk where needed,
and never holds the document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.joins import materialize


def bucket_of(oid, buckets: int):
    """The document bucket of an id: a hash of the id alone, so reruns agree."""
    return F.pmod(F.xxhash64(oid), F.lit(buckets)).cast("int")


def write_adapter_documents(things: DataFrame, path: str, adapter_id: str, buckets: int = 1) -> DataFrame:
    """Write one adapter document per non-empty bucket; return (bucket, n_things)."""
    from sitepulse.operators.entities import document_things
    shaped = document_things(things)
    lines = shaped.select(bucket_of(F.col("oid"), buckets).alias("bucket"), F.lit(1).alias("part"), "oid",
                          F.to_json(F.struct(*shaped.columns)).alias("value"))
    lines = materialize(lines, "adapter-things")
    counts = materialize(lines.groupBy("bucket").agg(F.count("*").alias("n_things"), F.min("oid").alias("first")),
                         "adapter-counts")
    # a comma stands before every thing but the first; there is one count for each document
    comma = F.when(F.col("oid") == F.col("first"), F.lit("")).otherwise(F.lit(","))
    body = (lines.join(F.broadcast(counts.select("bucket", "first")), "bucket")
            .select("bucket", "part", "oid", F.concat(comma, "value").alias("value")))
    head = F.concat(F.lit('{"adapter-id":'), F.get(F.split(F.to_json(F.array(F.lit(adapter_id))), r"^\[|\]$"), 1),
                    F.lit(',"thing-descriptions":['))
    ends = counts.select("bucket", F.inline(F.array(
        F.struct(F.lit(0).alias("part"), F.lit("").alias("oid"), head.alias("value")),
        F.struct(F.lit(2).alias("part"), F.lit("").alias("oid"), F.lit("]}").alias("value")))))
    (body.unionByName(ends).repartition(buckets, "bucket").sortWithinPartitions("bucket", "part", "oid")
     .select("bucket", "value").write.mode("overwrite").partitionBy("bucket").format("text").save(path))
    return counts.select("bucket", "n_things")


def read_documents(spark, path: str) -> DataFrame:
    """Written adapter documents: one row per bucket with the document text."""
    return spark.read.text(path, wholetext=True).select(F.col("bucket").cast("int"), "value")
