"""Clusters of embeddings around centroids, with exact integer distances from bit planes.

Each component x of a vector becomes the integer floor(64 * x). Bit i of all 64 components is packed into
one 64-bit word, the vector's plane i. The dot product of two vectors is then the sum of
2^(i + j) * popcount(plane i of one AND plane j of the other), so that distances to all centroids take a
few logical operations per vector and are exact.

Vectors take part if they have exactly 64 components, none of them null, NaN or beyond 2^20 in size, which
keeps squared distances within 64 bits. Others, infinite ones included, are left out. Repeated rows count
as often as they occur. Fewer vectors than clusters give fewer clusters; no vectors give no rows.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.common import cut_lineage

DIMENSIONS = 64
SCALE = 64
LARGEST = float(1 << 20)  # of a component
PLACED = "struct<cluster:int,distance:long>"


def usable(vector: Column) -> Column:
    """Whether a vector has 64 components that are all numbers of bounded size."""
    bounded = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    return F.coalesce((F.size(vector) == DIMENSIONS) & bounded, F.lit(False))


def pack_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 64 unsigned integers as one word per bit, the lowest bit first."""
    planes = [np.packbits((values >> bit) & 1 == 1, axis=1, bitorder="little").view("<u8") for bit in range(bits)]
    return np.hstack(planes) if len(values) else np.zeros((0, bits), np.uint64)


def unpack_plane(words: np.ndarray) -> np.ndarray:
    """The bits of one plane, a row of 64 for each vector."""
    raw = np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8)
    return np.unpackbits(raw, axis=1, bitorder="little")


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot products of every row of `planes` with every row of `other`."""
    total = np.zeros((len(planes), len(other)), np.int64)
    for i in range(planes.shape[1]):
        for j in np.flatnonzero(other.any(axis=0)):
            total += np.bitwise_count(planes[:, i, None] & other[None, :, j]).astype(np.int64) << (i + int(j))
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equally near ones, and its squared distance."""
    own = sum(np.bitwise_count(planes[:, i] & planes[:, j]).astype(np.int64) << (i + j)
              for i in range(planes.shape[1]) for j in range(planes.shape[1]))
    size = np.diagonal(dot_products(centroids, centroids))
    distances = own[:, None] - 2 * dot_products(planes, centroids) + size[None, :]
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _rows(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(-1, width)


def _planes_of(vector: Column, lowest: int, bits: int) -> Column:
    @F.arrow_udf("array<long>")
    def planes(vectors: pa.Array) -> pa.Array:
        values = np.floor(_rows(vectors, DIMENSIONS, np.float64) * SCALE).astype(np.int64) - lowest
        words = pack_planes(values, bits).view(np.int64).ravel()
        return pa.ListArray.from_arrays(np.arange(len(vectors) + 1, dtype=np.int32) * bits, words)

    return planes(vector)


def _placed(planes: Column, centroids: np.ndarray) -> Column:
    @F.arrow_udf(PLACED)
    def place(rows: pa.Array) -> pa.Array:
        cluster, distance = nearest(_rows(rows, centroids.shape[1], np.uint64), centroids)
        return pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance)], ["cluster", "distance"])

    return place(planes)


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """For every cluster that has vectors, their number and the sum of each component.

    Each task adds up its own vectors, so only one row per task and cluster is shuffled."""
    bits = centroids.shape[1]

    def add_up(batches):
        counts = np.zeros(len(centroids), np.int64)
        sums = np.zeros((len(centroids), DIMENSIONS), np.int64)
        for batch in batches:
            planes = _rows(batch.column(0), bits, np.uint64)
            if not len(planes):
                continue
            cluster, _ = nearest(planes, centroids)
            order = np.argsort(cluster, kind="stable")
            present, starts, sizes = np.unique(cluster[order], return_index=True, return_counts=True)
            counts[present] += sizes
            for bit in range(bits):
                sums[present] += np.add.reduceat(unpack_plane(planes[order, bit]), starts, axis=0, dtype=np.int64) << bit
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(found, pa.int32()), "n": pa.array(counts[found]),
            "sums": pa.array(sums[found].tolist(), pa.list_(pa.int64())),
        })

    partial = vectors.select("planes").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = partial.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(DIMENSIONS)])
    return {row[0]: (row[1], list(row[2:])) for row in totals.collect()}


def _moved(centroids: np.ndarray, sums: dict[int, tuple[int, list[int]]]) -> np.ndarray:
    """Centroids at the rounded-down mean of their vectors; those without vectors stay."""
    means = {cluster: [total // count for total in totals] for cluster, (count, totals) in sums.items()}
    moved = centroids.copy()
    for cluster, mean in means.items():
        moved[cluster] = pack_planes(np.array([mean], np.int64), centroids.shape[1])[0]
    return moved


def _components(planes: np.ndarray, lowest: int) -> list[int]:
    bits = [unpack_plane(planes[bit : bit + 1])[0].astype(np.int64) << bit for bit in range(len(planes))]
    return (np.sum(bits, axis=0) + lowest).tolist()


def cluster_vectors(
    df: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """One row per usable vector: its id, `cluster`, squared `distance`, the distances summed over its cluster
    and over all vectors, and the digest of its centroid's components. A sum beyond 64 bits is null.

    The first centroids are the vectors with the smallest hash of seed and id. In each round all vectors go to
    their nearest centroid, which then moves to their mean. Other columns of `df` don't pass.
    """
    kept = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(usable(F.col("vector")))
    low, high = kept.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector"))).first()
    lowest = int(np.floor(SCALE * (low or 0.0)))
    bits = max(1, (int(np.floor(SCALE * (high or 0.0))) - lowest).bit_length())
    vectors = cut_lineage(kept.select("id", _planes_of(F.col("vector"), lowest, bits).alias("planes")))

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw, "id", "planes").limit(clusters).collect()
    centroids = np.array([row.planes for row in first], np.int64).reshape(-1, bits).view(np.uint64)
    if not len(centroids):
        centroids = np.zeros((1, bits), np.uint64)
    for _ in range(rounds):
        centroids = _moved(centroids, _cluster_sums(vectors, centroids))

    digests = [hashlib.sha256(",".join(map(str, _components(c, lowest))).encode()).hexdigest() for c in centroids]
    placed = cut_lineage(vectors.select("id", _placed(F.col("planes"), centroids).alias("placed")).select("id", "placed.*"))
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).withColumns({
        "inertia": placed.agg(F.try_sum("distance")).scalar(),
        "centroid_sha256": F.array(*map(F.lit, digests))[F.col("cluster")],
    })
    # One row per cluster, so the table is small whatever the number of vectors.
    return placed.join(F.broadcast(sums), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
