"""Joins of a large fact table to a small dimension of unproven size.

Statistics tables have one row per series, and the number of series is not
bounded by anything the data promises.  The small side is therefore written
once to the shared work folder (which also cuts its lineage, so a lost
executor never recomputes the aggregate over the whole fact table), its rows
are counted from the written files, and it is broadcast only under a row
bound.  Above the bound the join is a plain equi-join that adaptive execution
plans as a shuffle join, splitting skewed partitions of the large side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sitepulse.session import scratch_path

# Rows of a small side that may be broadcast.  Series statistics are a few
# dozen bytes per row, so this keeps a broadcast under roughly 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000
# Text that a small side may hold beside that, since one value can be long.
BROADCAST_TEXT_BYTES = 100 << 20


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a small result to the shared work folder and read it back."""
    return materialize_counted(df, name)[0]


def materialize_counted(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Write a small result to the shared work folder; return it read back and its row count."""
    return _materialize_measured(df, name)[:2]


def _materialize_measured(df: DataFrame, name: str) -> tuple[DataFrame, int, int]:
    """Write a result; return it read back, its rows and the bytes of its text.

    Both are observed while writing, so they cost no extra pass.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    seen = Observation(f"rows-{name}")
    text = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c, kind in df.dtypes if kind == "string"]
    df.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(sum(text, F.lit(0).cast("long"))).alias("text")).write.mode(
        "overwrite").parquet(path)
    return spark.read.parquet(path), int(seen.get["n"]), int(seen.get["text"] or 0)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows out by ``keys`` over all shuffle partitions, however few the rows are.

    Adaptive execution merges small partitions until a task for each core is
    left.  Steps that hold all rows of a task in memory, such as sorts and
    groupings by time, would then need far more of it than their share.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_small(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
               name: str = "dimension", row_limit: int | None = None,
               materialized: bool = False, rows: int | None = None) -> DataFrame:
    """Join ``large`` to a small aggregate on ``keys``, null keys matching null keys.

    The small side is materialised (unless the caller already did) and
    broadcast only when its row count is within ``row_limit`` and its text
    within ``BROADCAST_TEXT_BYTES``; otherwise Spark shuffles both sides on
    the keys.  A caller that materialised the small side may pass its known
    row count as ``rows``.
    """
    row_limit = BROADCAST_ROW_LIMIT if row_limit is None else row_limit
    text = 0
    if materialized:
        rows = small.count() if rows is None else rows
    else:
        small, rows, text = _materialize_measured(small, name)
    if rows <= row_limit and text <= BROADCAST_TEXT_BYTES:
        small = F.broadcast(small)
    renamed = small.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in small.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [large[k].eqNullSafe(renamed[f"__k_{k}"]) for k in keys])
    joined = large.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__k_{k}" for k in keys])
