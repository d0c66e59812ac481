"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are scaled to length 1 and cut into two halves, each with a codebook of
its own; a vector's cell is the pair of its nearest centroids.  A query visits
the pairs in the order of their summed distances, taken from a heap, until the
cells visited hold enough rows, and these are compared exactly.  How many rows
are enough is measured on the sample that the codebooks are fitted to, so that
the wanted share of true neighbours is found.

Equal vectors are one entry of the index, however many rows have them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.operators.joins import materialize, materialize_counted

#: Most vectors that codebooks are fitted to; the index itself holds every row.
SAMPLE_ROWS = 20_000
MOST_CENTROIDS = 256
#: Sampled queries whose true neighbours set the number of rows to visit.
SAMPLE_QUERIES = 300
#: Entries compared by one task at a time.  Larger cells are split.
BLOCK_ROWS = 4096
#: Queries that one task takes through the cells.  They are few bytes but much work.
TASK_QUERIES = 256
#: Queries that a block of entries meets at a time.
BATCH_QUERIES = 100_000


def unit_vectors(vectors: list[bytes]) -> np.ndarray:
    """Vectors of length 1 in double precision, from packed single-precision ones."""
    rows = np.frombuffer(b"".join(vectors), "<f4").reshape(len(vectors), -1).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)  # so that no square is too large or too small
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def fit_centroids(rows: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Centroids of the rows by k-means, from evenly spaced first ones."""
    centroids = rows[np.linspace(0, len(rows) - 1, count).astype(int)].copy()
    for _ in range(turns):
        nearest = _distances(rows, centroids).argmin(1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        n = np.bincount(nearest, minlength=count)
        centroids[n > 0] = sums[n > 0] / n[n > 0, None]
    return centroids


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((rows * rows).sum(1)[:, None] - 2 * rows @ centroids.T + (centroids * centroids).sum(1), 0)


class MultiIndex:
    """Two codebooks and the number of rows in each pair of their centroids."""

    def __init__(self, sample: np.ndarray, count: int):
        self.half = sample.shape[1] // 2
        self.books = fit_centroids(sample[:, :self.half], count), fit_centroids(sample[:, self.half:], count)
        self.sizes = np.bincount(self.cells(sample), minlength=count * count)
        self.share = 1.0

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(rows[:, :self.half], self.books[0]), _distances(rows[:, self.half:], self.books[1])

    def cells(self, rows: np.ndarray) -> np.ndarray:
        first, second = self.halves(rows)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visit(self, first: np.ndarray, second: np.ndarray, enough: float) -> list[int]:
        """Cells in the order of their summed distances until they hold ``enough`` rows."""
        one, two = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        heap, cells, rows = [(first[one[0]] + second[two[0]], 0, 0)], [], 0
        while heap and rows < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(one[i] * len(second) + two[j])
            if self.sizes[cell]:
                cells.append(cell)
                rows += self.sizes[cell]
            if j + 1 < len(two):
                heapq.heappush(heap, (first[one[i]] + second[two[j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (first[one[i + 1]] + second[two[0]], i + 1, 0))
        return cells

    def measure_share(self, sample: np.ndarray, k: int, recall: float) -> None:
        """Set the share of rows to visit so that ``recall`` of the sample's true neighbours are found."""
        chosen = np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int)
        cells, needed = self.cells(sample), []
        for query, first, second in zip(chosen, *self.halves(sample[chosen])):
            near = sample @ sample[query]
            near[query] = -2
            best = cells[np.argsort(-near)[:k]]
            order = self.visit(first, second, np.inf)
            before = np.cumsum(self.sizes[order])
            place = {cell: n for cell, n in zip(order, before)}
            needed += [place[c] / len(sample) for c in best]
        self.share = float(np.quantile(needed, recall)) if needed else 1.0


def _collapse(k: int):
    """One row for each different vector in a batch, with its smallest ids."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: dict[bytes, list[int]] = {}
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # adding 0 makes a negative zero positive
                held.setdefault((np.array(vector, "<f4") + np.float32(0)).tobytes(), []).append(vec_id)
            yield pa.RecordBatch.from_pydict({"vector": list(held), "ids": [sorted(set(i))[:k] for i in held.values()]},
                                             schema=pa.schema([("vector", pa.binary()), ("ids", pa.list_(pa.int64()))]))

    return collapse


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.96,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows nearest to each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` are some of ``rows``.  ``score`` is the cosine in double
    precision; ties go to the smaller id, and a query is not its own neighbour.
    Rows without id, and vectors that are null, zero or with null or non-finite
    components take no part.  Vectors are compared with those of their own
    length; each length has its own index.  Repeated rows count once.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<float>")
        finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        return (df.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
                .select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")))

    merged = (usable(rows).mapInArrow(_collapse(k + 1), "vector binary, ids array<long>").groupBy("vector")
              .agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids")))), 1, k + 1).alias("ids")))
    entries, n = materialize_counted(merged, "vector-entries")
    asked, n_asked = materialize_counted(usable(queries).mapInArrow(_explode_ids, "query_id long, query binary").distinct(), "vector-queries")
    found = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for length, count in entries.groupBy(F.length("vector")).count().collect() if n else ():
        found = found.union(_search(entries.where(F.length("vector") == length), count, asked.where(F.length("query") == length),
                                    n_asked, k, recall))
    return found


def _search(entries: DataFrame, n: int, asked: DataFrame, n_asked: int, k: int, recall: float) -> DataFrame:
    """The neighbours of the queries ``asked`` among ``n`` different vectors, all of one length."""
    spark = entries.sparkSession
    sample = [bytes(r[0]) for r in entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE_ROWS).collect()]
    sample_rows = unit_vectors(sample)
    index = MultiIndex(sample_rows, min(MOST_CENTROIDS, max(1, int(n ** 0.5 / 2)), len(sample_rows)))
    index.measure_share(sample_rows, k, recall)
    shared = spark.sparkContext.broadcast(index)

    def place(vectors: pd.Series) -> pd.Series:
        return pd.Series(shared.value.cells(unit_vectors(list(vectors))) if len(vectors) else [], dtype="int64")

    placed = materialize(entries.withColumn("cell", F.pandas_udf(place, "long")("vector")), "vector-cells")
    found = placed.groupBy("cell").count().toPandas()  # at most one row for each pair of centroids
    index.sizes[:] = 0
    index.sizes[found["cell"]] = found["count"]
    # neighbouring cells share a block; a large cell has several
    starts = np.cumsum(index.sizes) - index.sizes
    first_block = starts // BLOCK_ROWS
    blocks = np.maximum(1, -(-index.sizes // BLOCK_ROWS))
    sized = spark.sparkContext.broadcast((index, first_block, blocks))

    def block_of(cells: pd.Series, salt: pd.Series) -> pd.Series:
        _, first, count = sized.value
        return pd.Series(first[cells] + salt.to_numpy() % count[cells], dtype="int64")

    blocked = placed.withColumn("block", F.pandas_udf(block_of, "long")("cell", F.pmod(F.xxhash64("vector"), F.lit(1 << 30))))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, first, count = sized.value
        enough = index.sizes.sum() * index.share
        for batch in batches:
            vectors = batch.column(0).to_pylist()
            for vector, one, two in zip(vectors, *index.halves(unit_vectors(vectors))) if vectors else ():
                visits: dict[int, list[int]] = {}
                for cell in index.visit(one, two, enough):
                    for block in range(first[cell], first[cell] + count[cell]):
                        visits.setdefault(block, []).append(cell)
                yield pa.RecordBatch.from_pydict({"query": [vector] * len(visits), "block": list(visits), "cells": list(visits.values())},
                                                 schema=pa.schema([("query", pa.binary()), ("block", pa.int64()), ("cells", pa.list_(pa.int64()))]))

    probes = asked.select("query").distinct().repartition(1 + n_asked // TASK_QUERIES, "query").mapInArrow(probe, "query binary, block long, cells array<long>")

    # a block meets its queries in batches, so that no task holds them all
    batches = 1 + n_asked // BATCH_QUERIES
    blocked = blocked.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    probes = probes.withColumn("batch", F.pmod(F.xxhash64("query"), F.lit(batches)).cast("int"))

    def compare(entries: pd.DataFrame, probes: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(probes):
            rows, cells = unit_vectors(list(entries["vector"])), entries["cell"].to_numpy()
            ids = entries["ids"].to_numpy()
            for query, visited, unit in zip(probes["query"], probes["cells"], unit_vectors(list(probes["query"]))):
                at = np.flatnonzero(np.isin(cells, visited))
                scores = (rows[at] * unit).sum(1)
                if len(at) > k + 1:
                    least = np.partition(scores, -k - 1)[-k - 1]
                    at, scores = at[scores >= least], scores[scores >= least]
                best = sorted((-s, i) for s, a in zip(scores, at) for i in ids[a])[:k + 1]
                out += [(query, int(i), float(-s)) for s, i in best]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])

    near = blocked.groupBy("block", "batch").cogroup(probes.groupBy("block", "batch")).applyInPandas(compare, "query binary, vec_id long, score double")
    order = [F.col("score").desc(), F.col("vec_id")]
    best = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k + 1)
    own = asked.join(materialize(best.drop("rank"), "vector-neighbours"), "query").where("vec_id != query_id")
    return (own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "query").orderBy(*order)))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", F.least("score", F.lit(1.0)).alias("score")))


def _explode_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids with their packed vectors."""
    for batch in batches:
        packed = [(np.array(v, "<f4") + np.float32(0)).tobytes() for v in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_pydict({"query_id": batch.column(0).cast(pa.int64()), "query": packed},
                                         schema=pa.schema([("query_id", pa.int64()), ("query", pa.binary())]))
