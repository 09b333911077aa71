"""K-means clusters of integer vectors, by dictionaries of their parts.

A vector is cut into blocks of two components.  Chunks of vectors are stored with a dictionary of
each block's distinct parts and a code for each vector's part, from which the vectors can be
restored.  A round computes the squared distance of each distinct part to the same part of every
centroid once, and adds up a vector's distance from the entries that its codes name.  Sums and
distances are whole numbers, so results don't depend on how vectors are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.storage import read_documents, stored

BLOCK = 2
#: Vectors of a chunk at most, so that a code takes 16 bits.
CHUNK = 2**15
#: Larger components count as this one, which keeps squared distances within 64 bits.
LARGEST = 2**27
LARGEST_LONG = 2**63 - 1

ENCODED = "vec_ids array<long>, codes binary, parts binary, n_parts array<int>"


def is_complete(vector: Column, dimensions: int) -> Column:
    """Whether ``vector`` has that many components, none of them NULL, NaN or infinite."""
    # x - x is 0 for finite numbers only
    finite = F.forall(vector, lambda x: F.coalesce(x - x == F.lit(0.0), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_components(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector``: the complete vectors with each component x as the integer
    ``floor(scale * x)``."""
    largest = F.lit(float(LARGEST))

    def whole(x: Column) -> Column:
        scaled = F.greatest(-largest, F.least(largest, x.cast("double") * F.lit(scale)))
        return F.floor(scaled).cast("int")

    return vectors.where(is_complete(F.col("embedding"), dimensions)).select(
        "vec_id", F.transform("embedding", whole).alias("vector")
    )


def encode(vec_ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A chunk's codes and its dictionaries, one after another."""
    codes = np.empty((vectors.shape[1] // BLOCK, len(vectors)), dtype="<u2")
    parts = []
    for k in range(len(codes)):
        block = vectors[:, k * BLOCK : (k + 1) * BLOCK].astype(np.int64)
        keys = block[:, 0] * 2**32 + block[:, 1]
        _, first, codes[k] = np.unique(keys, return_index=True, return_inverse=True)
        parts.append(block[first].astype("<i4"))
    return {"vec_ids": vec_ids, "codes": codes.tobytes(),
            "parts": np.concatenate(parts).tobytes(), "n_parts": [len(p) for p in parts]}


class Encoded:
    """An encoded chunk: ``codes[k]`` names each vector's part ``parts[k]`` of block k."""

    def __init__(self, codes: bytes, parts: bytes, n_parts: np.ndarray):
        self.codes = np.frombuffer(codes, "<u2").reshape(len(n_parts), -1)
        whole = np.frombuffer(parts, "<i4").astype(np.int64).reshape(-1, BLOCK)
        self.parts = np.split(whole, np.cumsum(n_parts)[:-1])

    def vectors(self) -> np.ndarray:
        return np.hstack([part[code] for part, code in zip(self.parts, self.codes)])

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of equals, and its squared distance."""
        total = np.zeros((self.codes.shape[1], len(centroids)), dtype=np.int64)
        for k, (part, code) in enumerate(zip(self.parts, self.codes)):
            own = centroids[:, k * BLOCK : (k + 1) * BLOCK]
            by_part = ((part[:, None, :] - own[None, :, :]) ** 2).sum(axis=2)
            total += by_part[code]
        clusters = total.argmin(axis=1)
        return clusters, total[np.arange(len(total)), clusters]

    def sums(self, clusters: np.ndarray, n_clusters: int) -> np.ndarray:
        """The sum of each cluster's vectors, from how often it has each part."""
        sums = []
        for part, code in zip(self.parts, self.codes):
            used = np.bincount(clusters * len(part) + code, minlength=n_clusters * len(part))
            sums.append(used.reshape(n_clusters, -1) @ part)
        return np.hstack(sums)


def _encoded(vectors: DataFrame, dimensions: int) -> DataFrame:
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, n = [], 0
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.iloc[start : start + CHUNK]
                if n + len(part) > CHUNK:
                    yield whole(waiting)
                    waiting, n = [], 0
                waiting.append(part)
                n += len(part)
        if n:
            yield whole(waiting)

    def whole(waiting: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(waiting)
        components = np.concatenate(rows["vector"].to_list()).reshape(-1, dimensions)
        ids = [None if pd.isna(i) else int(i) for i in rows["vec_id"]]
        return pd.DataFrame([encode(ids, components)])

    return vectors.mapInPandas(chunks, ENCODED)


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down, if it has any."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for row in batch.itertuples(index=False):
                chunk = Encoded(row.codes, row.parts, row.n_parts)
                clusters, _ = chunk.nearest(centroids)
                n += np.bincount(clusters, minlength=len(centroids))
                total += chunk.sums(clusters, len(centroids))
        yield pd.DataFrame({"cluster": range(len(n)), "n": n, "total": list(total)})

    sums = (
        encoded.select("codes", "parts", "n_parts")
        .mapInPandas(add_up, "cluster int, n long, total array<long>")
        .select("cluster", "n", F.posexplode("total").alias("at", "part"))
        .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
        .where("n > 0").collect()  # one number for each component of a centroid
    )
    moved = centroids.copy()
    for row in sums:
        moved[row["cluster"], row["at"]] = row["total"] // row["n"]
    return moved


def cluster(vectors: DataFrame, first: np.ndarray, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, cluster, distance`` for each row of ``vectors``, and the final centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers of one even length; ``first``
    holds the centroids to start from.  Each round moves every centroid to the mean of the vectors
    nearest to it, rounded down; one without vectors stays.  Of equally near centroids the first
    counts.  ``distance`` is squared.  Repeated rows and rows with a NULL id each count.
    """
    first = np.asarray(first, dtype=np.int64)
    encoded = stored(_encoded(vectors, first.shape[1]), "encoded-vectors")
    centroids = first
    for _ in range(rounds):
        centroids = _moved(encoded, centroids)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                clusters, distances = Encoded(row.codes, row.parts, row.n_parts).nearest(centroids)
                ids = pd.array(row.vec_ids, dtype="Int64")
                yield pd.DataFrame({"vec_id": ids, "cluster": clusters, "distance": distances})

    return encoded.mapInPandas(assign, "vec_id long, cluster int, distance long"), centroids


def first_centroids(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """The ``n`` vectors whose ids, with the seed before them, have the lowest SHA-256 digests.

    Fewer vectors give fewer centroids.  Rows with a NULL id come last, equal ids by their vectors.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(digest.asc_nulls_last(), "vector").limit(n).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def embedding_clusters(
    spark: SparkSession, tables_dir: str, n_clusters: int = 16, rounds: int = 3,
    dimensions: int = 64, scale: int = 64, seed: int = 1,
) -> DataFrame:
    """Clusters of all complete stored embeddings, with each cluster's inertia and a digest of its
    centroid.

    Without a complete vector the result is empty.  Inertia beyond 64 bits is given as the largest
    such number.
    """
    vectors = whole_components(read_documents(spark, tables_dir, "embeddings"), dimensions, scale)
    first = first_centroids(vectors, n_clusters, seed).reshape(-1, dimensions)
    found, centroids = cluster(vectors, first, rounds if len(first) else 0)
    found = stored(found, "vector-clusters")

    exact = F.sum(F.col("distance").cast("decimal(38,0)"))
    inertia = {r["cluster"]: int(r["inertia"]) for r in
               found.groupBy("cluster").agg(exact.alias("inertia")).collect()}
    whole = min(sum(inertia.values()), LARGEST_LONG)
    facts = spark.createDataFrame(
        [(k, min(inertia.get(k, 0), LARGEST_LONG), whole, ",".join(map(str, c.tolist())))
         for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid string",
    )
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"),
    )
