"""Exact k-means over integer vectors that are kept as dictionaries of subvectors.

Vectors are cut into blocks of a few components.  A group of vectors stores
each block's distinct subvectors once, and for each vector only their codes, so
nothing is lost.  A round computes the distance of every distinct subvector to
every centroid once; a vector's distance is the sum of its codes' distances.
All arithmetic is on integers, so the result does not depend on how the
vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.operators.joins import materialize

#: Components of one subvector, and most vectors that share dictionaries; codes take 16 bits.
BLOCK = 2
GROUP_ROWS = 1 << 16
#: Vectors compared at a time, so that a task's memory doesn't grow with the group.
SLICE_ROWS = 1 << 13
#: Scaled components are smaller than this, so that no squared distance passes 64 bits.
LARGEST = 1 << 27


def usable(vector: Column, dims: int, scale: int) -> Column:
    """Whether a vector has ``dims`` components, none null, non-finite or too large to square."""
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.coalesce((F.size(vector) == dims) & fits, F.lit(False))


def encode_subvectors(vectors: DataFrame, dims: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Groups of integer vectors, each with dictionaries of distinct subvectors.

    A row holds the ``ids`` of up to ``GROUP_ROWS`` vectors; ``sizes``, the
    number of distinct subvectors of each block; ``subvectors``, all of them
    as 32-bit integers; and ``codes``, 16 bits for each block and vector.
    """
    ids_type = pa.list_(to_arrow_type(vectors.schema[id_col].dataType))
    fields = pa.schema([("ids", ids_type), ("sizes", pa.list_(pa.int32())), ("subvectors", pa.binary()), ("codes", pa.binary())])

    def group(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts).combine_chunks()
        rows = pc.list_flatten(table.column(1)).to_numpy().astype("<i4").reshape(-1, dims)
        sizes, subvectors, codes = [], [], []
        for start in range(0, dims, BLOCK):
            found, code = np.unique(rows[:, start:start + BLOCK], axis=0, return_inverse=True)
            sizes.append(len(found))
            subvectors.append(found.tobytes())
            codes.append(code.astype("<u2").tobytes())
        return pa.RecordBatch.from_pylist([{"ids": table.column(0).to_pylist(), "sizes": sizes,
                                            "subvectors": b"".join(subvectors), "codes": b"".join(codes)}], schema=fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, GROUP_ROWS - held)
                batch = batch.slice(part.num_rows)
                parts.append(part)
                held += part.num_rows
                if held == GROUP_ROWS:
                    yield group(parts)
                    parts, held = [], 0
        if held:
            yield group(parts)

    id_type = vectors.schema[id_col].dataType.simpleString()
    return vectors.select(id_col, vector_col).mapInArrow(
        encode, f"ids array<{id_type}>, sizes array<int>, subvectors binary, codes binary")


def _nearest(centroids: np.ndarray, sizes: list[int], subvectors: bytes,
             codes: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """First row, nearest centroids, distances and components of a group's vectors, one slice at a time."""
    dims = centroids.shape[1]
    widths = [min(BLOCK, dims - start) for start in range(0, dims, BLOCK)]
    values, dictionaries, distances, at = np.frombuffer(subvectors, "<i4"), [], [], 0
    for number, (size, width) in enumerate(zip(sizes, widths)):
        found = values[at:at + size * width].reshape(size, width).astype(np.int64)
        at += size * width
        dictionaries.append(found)
        start = number * BLOCK
        distances.append(sum((found[:, i, None] - centroids[None, :, start + i]) ** 2 for i in range(width)))
    table = np.frombuffer(codes, "<u2").reshape(len(sizes), -1)
    for first in range(0, table.shape[1], SLICE_ROWS):
        part = table[:, first:first + SLICE_ROWS]
        total = np.zeros((part.shape[1], len(centroids)), np.int64)
        for known, code in zip(distances, part):
            total += known[code]
        nearest = total.argmin(axis=1)  # of equals, the smallest number
        yield (first, nearest, total[np.arange(len(nearest)), nearest],
               np.concatenate([known[code] for known, code in zip(dictionaries, part)], axis=1))


def _each_group(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield batch.slice(row, 1).to_pylist()[0]


def summarise(groups: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """Vectors, summed distance and summed components of each non-empty cluster; exact."""
    dims = centroids.shape[1]
    schema = "cluster int, n long, inertia long, sums array<long>"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, inertia, total = (np.zeros((len(centroids), *shape), np.int64) for shape in ((), (), (dims,)))
        for row in _each_group(batches):
            for _, nearest, distance, vectors in _nearest(centroids, row["sizes"], row["subvectors"], row["codes"]):
                n += np.bincount(nearest, minlength=len(centroids))
                np.add.at(inertia, nearest, distance)
                order = np.argsort(nearest, kind="stable")
                present, starts = np.unique(nearest[order], return_index=True)
                total[present] += np.add.reduceat(vectors[order], starts, axis=0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(n[used]), pa.array(inertia[used]),
                                          pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "inertia", "sums"])

    exact = lambda c: F.sum(c.cast("decimal(38,0)"))
    found = groups.select("sizes", "subvectors", "codes").mapInArrow(sums, schema).groupBy("cluster").agg(
        exact(F.col("n")).alias("n"), exact(F.col("inertia")).alias("inertia"),
        F.array(*[exact(F.col("sums")[i]) for i in range(dims)]).alias("sums"))
    return {r["cluster"]: (int(r["n"]), int(r["inertia"]), [int(s) for s in r["sums"]]) for r in found.collect()}


def cluster_vectors(rows: DataFrame, k: int, rounds: int, start_order: Callable[[Column], Column], dims: int = 64,
                    scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors whose components x count as floor(scale * x).

    The first ``k`` centroids are the vectors that come first by
    ``start_order`` of their id (repeated ids: by their components).  Each of
    ``rounds`` rounds assigns every vector to its nearest centroid, of equals
    the one with the smallest number, and moves each centroid that has
    vectors to their componentwise floored mean.  Then vectors are assigned
    once more.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256``.  Vectors take no part when they are
    null, have another number of components, or have one that is null, not
    finite or, scaled, 2 to the 27th or more, whose squares no long could hold.
    With fewer than ``k`` vectors there are as many centroids as vectors.
    Repeated rows count each time; other columns are ignored.
    """
    vectors = rows.where(usable(F.col(vector_col), dims, scale)).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("v"))
    groups = materialize(encode_subvectors(vectors, dims, "id", "v"), "subvector-groups")
    first = vectors.orderBy(start_order(F.col("id")).asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([r["v"] for r in first], np.int64).reshape(-1, dims)
    if first:
        for _ in range(rounds):
            for cluster, (n, _, sums) in summarise(groups, centroids).items():
                centroids[cluster] = [s // n for s in sums]
    return _assign(groups, centroids, rows.schema[id_col].dataType)


def _assign(groups: DataFrame, centroids: np.ndarray, id_type) -> DataFrame:
    """Each vector's cluster and distance, with the figures of its cluster."""
    inertia = {c: total for c, (_, total, _) in summarise(groups, centroids).items()} if len(centroids) else {}
    everything = sum(inertia.values())
    of_cluster = np.array([inertia.get(c, 0) for c in range(len(centroids))], np.int64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    fields = pa.schema([("vec_id", to_arrow_type(id_type)), ("cluster", pa.int32()), ("distance", pa.int64()),
                        ("cluster_inertia", pa.int64()), ("inertia", pa.int64()), ("centroid_sha256", pa.string())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(digests, pa.string())
        for row in _each_group(batches):
            for start, nearest, distance, _ in _nearest(centroids, row["sizes"], row["subvectors"], row["codes"]):
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["ids"][start:start + len(nearest)], fields.field("vec_id").type), pa.array(nearest, pa.int32()),
                    pa.array(distance), pa.array(of_cluster[nearest]), pa.array(np.full(len(nearest), everything)),
                    names.take(pa.array(nearest))], schema=fields)

    return groups.mapInArrow(assign, f"vec_id {id_type.simpleString()}, cluster int, distance long, cluster_inertia long, "
                                     "inertia long, centroid_sha256 string")
