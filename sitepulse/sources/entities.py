"""Raw entity exports from the context broker, as files.

Exports come either as JSON lines (one entity per line) or as a JSON array
dump (one array of entities per file).  Both become the ``doc, fetched_at``
lines the entity jobs take; ``fetched_at`` defaults to the file's
modification time, which Spark exposes as file metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_entity_export(spark: SparkSession, path: str, layout: str = "lines") -> DataFrame:
    """Read entity export files into ``doc string, fetched_at timestamp``.

    ``layout='lines'`` reads one entity per line, so a large file is split
    across tasks.  ``layout='array'`` reads each file whole (one task per
    file, bounded by the export file size) and explodes its array; each
    element keeps its JSON text, key order included.
    """
    modified = F.col("_metadata.file_modification_time")
    if layout == "lines":
        lines = spark.read.text(path).select(F.col("value").alias("doc"), modified.alias("fetched_at"))
        return lines.where(F.trim("doc") != "")
    if layout == "array":
        files = spark.read.text(path, wholetext=True).select("value", modified.alias("fetched_at"))
        docs = F.from_json(F.col("value"), "array<string>")
        return files.select(F.explode(docs).alias("doc"), "fetched_at")
    raise ValueError(f"unknown export layout {layout!r}")
