"""Clusters of vectors, compared with plain whole-number arithmetic."""

import hashlib
import math

import numpy as np

from reviewlake.llm import vector_clusters


def plain_clusters(rows, n_clusters=16, rounds=3):
    """``{vec_id: (cluster, distance)}`` and the centroids."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:n_clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c
                     for k, c in enumerate(centroids)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def test_embedding_clusters(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(vector_clusters, "CHUNK", 50)
    r = np.random.default_rng(5)
    rows = [(i, r.normal(i % 5 - 2, 0.3, 64).astype("f4").tolist()) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # one vector many times
    rows += [(500, None), (501, []), (502, [0.0] * 63), (503, [0.0] * 63 + [None]),
             (504, [math.nan] * 64), (505, [math.inf] + [0.0] * 63), (506, [-1e6] * 64)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    frame.selectExpr("*", "1 AS label", "2 AS cluster", "3 AS vector", "4 AS codes").repartition(3).write.parquet(
        str(tmp_path / "embeddings.parquet"))
    found = vector_clusters.embedding_clusters(spark, str(tmp_path)).collect()
    expected, centroids = plain_clusters(rows)
    assert len(found) == len(expected)
    assert {f["vec_id"]: (f["cluster"], f["distance"]) for f in found} == expected
    for f in found:
        inside = [d for k, d in expected.values() if k == f["cluster"]]
        assert f["cluster_inertia"] == sum(inside)
        assert f["inertia"] == sum(d for _, d in expected.values())
        text = ",".join(map(str, centroids[f["cluster"]]))
        assert f["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(None, [0.5] * 64), (1, [1.0] * 64), (1, [1.0] * 64)]
    for name, own in (("few", rows), ("none", []), ("incomplete", [(1, None)])):
        frame = spark.createDataFrame(own, "vec_id long, embedding array<double>")
        frame.write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = vector_clusters.embedding_clusters(spark, str(tmp_path / name)).collect()
        assert sorted(((f["vec_id"] or 0, f["distance"]) for f in found)) == (
            [(0, 0), (1, 0), (1, 0)] if name == "few" else [])


def test_encoding_restores_vectors():
    vectors = np.random.default_rng(2).integers(-9, 9, (500, 8))
    row = vector_clusters.encode(np.arange(500), vectors)
    chunk = vector_clusters.Encoded(row["codes"], row["parts"], row["n_parts"])
    assert (chunk.vectors() == vectors).all()
