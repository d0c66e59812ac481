"""Consistency between the agent's registry and the broker's entities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GPS_PIDS = ("longitude", "latitude")


def registry_drift(things: DataFrame, entities: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per id in either side: 'both', 'unregistered' (entity only) or 'orphan'.

    For 'both', ``n_unknown_pids`` counts registered properties that are
    neither a GPS descriptor nor a key of the entity (repeats count).
    """
    listed = things.select("oid", F.explode("properties.pid").alias("pid"))
    keys = attributes.select("oid", F.col("key").alias("pid"), F.lit(True).alias("has_key")).distinct()
    unknown = (listed.join(keys, ["oid", "pid"], "left")
               .groupBy("oid")
               .agg(F.count_if(F.col("has_key").isNull()
                               & ~F.coalesce(F.col("pid").isin(*GPS_PIDS), F.lit(False)))
                    .alias("n_unknown")))
    reg = things.select("oid", F.lit(True).alias("registered"))
    ent = entities.select("oid", F.lit(True).alias("entity"))
    both = reg.join(ent, "oid", "full_outer").join(unknown.select("oid", "n_unknown"), "oid", "left")
    status = (F.when(F.col("registered") & F.col("entity"), F.lit("both"))
              .when(F.col("entity"), F.lit("unregistered")).otherwise(F.lit("orphan")))
    return both.select("oid", status.alias("status"),
                       F.when(F.col("registered") & F.col("entity"),
                              F.coalesce("n_unknown", F.lit(0)).cast("bigint")).alias("n_unknown_pids"))
