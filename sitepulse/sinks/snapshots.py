"""Tables of which each write leaves a whole version, and the current-state table of entities.

A version is a folder ``v=<n>``.  It counts only once Spark's commit marker
(``_SUCCESS``) is in it, so a write stopped half way is ignored and simply
redone by the rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitepulse.operators.entities import entity_type, valid_lines
from sitepulse.sinks.files import file_system
from sitepulse.sinks.parts import merge_latest


def committed_versions(spark: SparkSession, root: str, prefix: str = "v=") -> list[int]:
    """Committed version numbers (folders ``<prefix><n>``) under ``root``, ascending."""
    fs, path, jvm = file_system(spark, root)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[len(prefix):]))
    return sorted(versions)


def version_path(root: str, version: int) -> str:
    """Folder of one table version."""
    return f"{root.rstrip('/')}/v={version}"


def read_current(spark: SparkSession, root: str, schema: StructType,
                 before: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``before`` when given), or None."""
    versions = [v for v in committed_versions(spark, root) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(root, versions[-1]))


def upsert_entities(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Merge entity export lines into the current-state entity table."""
    rows = valid_lines(lines).select("oid", entity_type(F.col("doc_map")).alias("entity_type"), "fetched_at", "doc")
    return merge_latest(spark, target, rows, ["oid"], ["fetched_at"])
