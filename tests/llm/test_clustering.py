import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import clustering


def order(i):
    return F.sha2(F.concat(F.lit("2:"), i.cast("string")).cast("binary"), 256)


def brute_force(rows, k, rounds, dims):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    starts = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in starts]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        clusters = assign()
        for n in range(len(centroids)):
            if members := [v for (_, v), (_, c) in zip(kept, clusters) if c == n]:
                centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    clusters = assign()
    total = sum(d for d, _ in clusters)
    return sorted((i, n, d, sum(e for e, m in clusters if m == n), total,
                   hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for (i, _), (d, n) in zip(kept, clusters))


@pytest.mark.parametrize("dims, group", [(6, 1 << 16), (5, 7)])
def test_clusters_are_those_of_brute_force(spark, monkeypatch, dims, group):
    monkeypatch.setattr(clustering, "GROUP_ROWS", group)
    monkeypatch.setattr(clustering, "SLICE_ROWS", 3)
    rng = np.random.default_rng(dims)
    rows = [(i, [round(float(x), 2) for x in rng.normal(i % 3, 0.3, dims)]) for i in range(90)]
    rows += [(90, None), (91, []), (92, [1.0] * (dims + 1)), (93, [None] * dims), (94, [math.nan] * dims), (95, [math.inf] * dims)]
    rows += [(96, rows[4][1]), (97, rows[4][1]), (5, rows[5][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash")).repartition(3)
    found = clustering.cluster_vectors(table, 8, 3, order, dims=dims)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 8, 3, dims)


def test_subvectors_lose_nothing(spark):
    rows = [(i, [i % 3, -i, i * i, 7]) for i in range(50)]
    groups = clustering.encode_subvectors(spark.createDataFrame(rows, "vec_id long, vector array<int>").coalesce(1), 4)
    row = groups.collect()[0]
    codes = np.frombuffer(row["codes"], "<u2").reshape(2, -1)
    first, second = np.split(np.frombuffer(row["subvectors"], "<i4").reshape(-1, 2), [row["sizes"][0]])
    assert np.hstack([first[codes[0]], second[codes[1]]]).tolist() == [v for _, v in rows] and row["ids"] == list(range(50))


def test_few_and_no_vectors(spark):
    rows = [(1, [0.5, 0.25]), (2, [0.5, -0.25])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert {(r["vec_id"], r["distance"]) for r in clustering.cluster_vectors(table, 40, 5, order, dims=2).collect()} == {(1, 0), (2, 0)}
    assert clustering.cluster_vectors(table.where("vec_id > 5"), 40, 5, order, dims=2).count() == 0
