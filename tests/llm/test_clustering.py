"""Integer k-means against plain Python."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from fleetlens.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, x string, cluster int"


def model(rows, clusters, rounds, dimensions):
    """vec_id -> (cluster, distance), and the centroids."""
    kept = [(i, [math.floor(1024 * float(np.float32(v))) for v in x]) for i, x in rows
            if x and len(x) == dimensions and all(v is not None and math.isfinite(v) for v in x)]
    start = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [x for _, x in start[:clusters]]
    for turn in range(rounds + 1):
        placed = [(i, x, min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))) for i, x in kept]
        if turn < rounds:
            for k in range(len(centroids)):
                own = [x for _, x, (_, at) in placed if at == k]
                if own:
                    centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return placed, centroids


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around five points, with equal, short and unusable ones, and repeated ids."""
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(c, 0.2, (40, 6)) for c in rng.normal(0, 1, (5, 6))])
    points[:30] = points[0]
    out = [(i, [float(v) for v in p]) for i, p in enumerate(points)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [float("nan")] * 6), (905, [float("-inf")] * 6)]
    return [*out, *odd, out[3], (None, [0.5] * 6)]


def test_clusters_match_plain_python(spark, rows):
    table = spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(3)
    got = clustering.clustered(table, clusters=8, rounds=4, dimensions=6).collect()
    placed, centroids = model(rows, 8, 4, 6)
    inertia = [sum(d for _, _, (d, at) in placed if at == k) for k in range(8)]
    expected = [(i, k, d, inertia[k], sum(inertia), centroids[k]) for i, _, (d, k) in placed]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_equal_vectors_leave_clusters_empty(spark):
    same = spark.createDataFrame([(i, [1.0, -0.0001]) for i in range(5)], "vec_id bigint, embedding array<double>")
    got = clustering.clustered(same, clusters=3, rounds=2, dimensions=2).collect()
    assert {(r.cluster, r.distance, tuple(r.centroid)) for r in got} == {(0, 0, (1024, -1))} and len(got) == 5


def test_no_or_too_large_vectors(spark):
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert clustering.clustered(none).count() == 0
    large = spark.createDataFrame([(1, [1e9])], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="exceeds"):
        clustering.clustered(large, dimensions=1)


def test_embeddings_get_a_digest_of_their_centroid(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, [float(v) for v in x]) for i, x in enumerate(np.float32(rng.normal(0, 1, (60, 64))))]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    placed, centroids = model(rows, 8, 10, 64)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    got = clustering.clustered_embeddings(spark, str(tmp_path)).collect()
    assert {(r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got} == {
        (i, k, d, digests[k]) for i, _, (d, k) in placed}
