"""Centroid clustering of vectors by zone maps along a space-filling curve.

Vectors are put in the order of a Hilbert curve through all their components and
written in blocks, each with the least and greatest value of every component: its
box.  Vectors of one block lie close together, so a few centroids at most can be
nearest to any point of its box.  The bounds of the box tell which; only these are
compared with the block's vectors, all at once and exactly.

Every round reads the blocks where they are and adds up components per centroid;
vectors are shuffled once, to be put in order.  All values are integers, so results
do not depend on how the table is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickbars.llm.tables import read_table
from tickbars.plans.workspace import stored

CLUSTERS, ROUNDS, COMPONENTS = 16, 3, 64
#: Components are multiplied by this and rounded down.
SCALE = 64
CURVE_BITS = 4
BLOCK_ROWS = 512
#: Larger components count as this one; sums of their squares still fit in 64 bits.
LARGEST = 1 << 27
#: Up to this size, floating-point products and sums are exact.
LARGEST_AS_FLOAT = 1 << 22


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of ``bits``-bit coordinates, as rows of bytes that sort alike.

    Follows J. Skilling, "Programming the Hilbert curve" (2004), for all rows at once.
    """
    x = grid.T.astype(np.int64).copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            swap = np.where(x[i] & q, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(x[i] & q, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & q, q - 1, 0)
    x ^= flip
    planes = [(x >> b) & 1 for b in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a point of the box.

    The difference of two squared distances is linear in the point, so its least
    value over the box is known; where a centroid is farther than the one next to
    the middle of the box even then, it is farther everywhere.
    """
    middle = (low + high) // 2
    near = centroids[((centroids - middle) ** 2).sum(1).argmin()]
    towards = 2 * (near - centroids)
    lead = (centroids ** 2).sum(1) - (near ** 2).sum() + np.minimum(towards * low, towards * high).sum(1)
    return np.flatnonzero(lead <= 0)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each of a block's vectors, the smaller number among equals, and the squared distance."""
    rivals = candidates(low, high, centroids)
    exact = np.float64 if max(np.abs(low).max(), np.abs(high).max(), np.abs(centroids).max()) <= LARGEST_AS_FLOAT else np.int64
    v, c = vectors.astype(exact), centroids[rivals].astype(exact)
    distances = (v * v).sum(1)[:, None] + (c * c).sum(1) - 2 * (v @ c.T)
    best = distances.argmin(1)
    return rivals[best], distances[np.arange(len(v)), best].astype(np.int64)


def whole_vectors(vectors: Column, components: int) -> Column:
    """The components as scaled integers; null unless there are exactly ``components`` finite ones."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(vectors, lambda x: F.least(F.greatest(F.floor(x.cast("double") * SCALE), F.lit(-LARGEST)), F.lit(LARGEST)).cast("int"))
    return F.when((F.size(vectors) == components) & finite, scaled)


def matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def blocks_along_curve(vectors: DataFrame, start: np.ndarray) -> DataFrame:
    """Rows of ``id, vector`` as blocks ``ids, vectors, low, high`` in the order of the curve.

    The curve runs through the box around the first centroids; vectors outside are
    placed at its edge.  Equal vectors are told apart by id, so that many copies of
    one spread over several tasks.
    """
    width = start.shape[1]
    low, high = start.min(0), start.max(0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = (matrix(batch.column("vector"), width) - low) * (1 << CURVE_BITS) // np.maximum(high - low + 1, 1)
            keys = hilbert_keys(np.clip(grid, 0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([k.tobytes() for k in keys], pa.binary())], ["id", "vector", "place"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                found = matrix(rows.column("vector"), width)
                ids = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows.column("id"))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array([a.astype("<i4").tobytes()], pa.binary()) for a in (found, found.min(0), found.max(0)))], ["ids", "vectors", "low", "high"])

    id_type = vectors.schema["id"].dataType
    placed = vectors.mapInArrow(place, T.StructType([*vectors.schema.fields, T.StructField("place", T.BinaryType())]))
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    return stored(ordered.mapInArrow(cut, T.StructType().add("ids", T.ArrayType(id_type)).add("vectors", "binary").add("low", "binary").add("high", "binary")), "vector-blocks")


def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, clusters and distances of each block of a batch."""
    width = centroids.shape[1]
    whole = lambda raw: np.frombuffer(raw.as_py(), "<i4").astype(np.int64).reshape(-1, width)
    for ids, vectors, low, high in zip(*(batch.column(c) for c in ("ids", "vectors", "low", "high"))):
        found = whole(vectors)
        yield (ids.values, found, *nearest(found, whole(low)[0], whole(high)[0], centroids))


def cluster_sums(blocks: DataFrame, centroids: np.ndarray) -> dict[int, list[int]]:
    """For each centroid that has vectors: their number, summed distance and summed components."""
    width = centroids.shape[1] + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, vectors, cluster, distance in assigned(batch, centroids):
                present = np.unique(cluster)
                rows = np.column_stack([np.ones(len(vectors), np.int64), distance, vectors])
                sums = np.stack([rows[cluster == c].sum(0, dtype=object if distance.max() > 1 << 50 else None) for c in present])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(present, width), pa.int32()), pa.array(np.tile(np.arange(width), len(present)), pa.int32()),
                     pa.array([int(s) for s in sums.ravel()], pa.decimal128(38, 0))], ["cluster", "place", "total"])

    totals = blocks.mapInArrow(add, "cluster int, place int, total decimal(38,0)").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    found: dict[int, list[int]] = {}
    for r in totals.collect():
        found.setdefault(r["cluster"], [0] * width)[r["place"]] = int(r["total"])
    return found


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest checksums, which is a choice at random that every run repeats."""
    draw = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    return np.array([r["vector"] for r in vectors.where("id is not null").orderBy(draw, "vector").limit(clusters).collect()], np.int64)


def cluster_vectors(table: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    ``distance`` is the squared distance from the cluster's centroid, ``cluster_inertia``
    and ``inertia`` its sums over the cluster and the table (null beyond 64 bits), and
    ``centroid_sha256`` the digest of the centroid's components.  Null vectors and those of
    another length or with a missing or infinite component have no row.  Repeated rows
    are clustered one by one; rows without an id too, but they are no first centroid.
    A cluster left empty keeps its centroid.  Other columns are left out.
    """
    vectors = table.select(F.col(id_col).alias("id"), whole_vectors(F.col(vector_col), components).alias("vector")).where("vector is not null")
    schema = T.StructType([T.StructField(id_col, table.schema[id_col].dataType)]).add("cluster", "integer").add("distance", "long") \
        .add("cluster_inertia", "long").add("inertia", "long").add("centroid_sha256", "string")
    centroids = first_centroids(vectors, clusters)
    if not len(centroids):
        return table.sparkSession.createDataFrame([], schema)
    blocks = blocks_along_curve(vectors, centroids)
    for _ in range(rounds):
        for cluster, (n, _, *sums) in cluster_sums(blocks, centroids).items():
            centroids[cluster] = [s // n for s in sums]
    distances = {cluster: sums[1] for cluster, sums in cluster_sums(blocks, centroids).items()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitting = lambda n: n if n < 1 << 63 else None
        inertia = pa.array([fitting(distances.get(c, 0)) for c in range(len(centroids))], pa.int64())
        total = fitting(sum(distances.values()))
        for batch in batches:
            for ids, _, cluster, distance in assigned(batch, centroids):
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(cluster, pa.int32()), pa.array(distance), inertia.take(pa.array(cluster)), pa.array([total] * len(ids), pa.int64()),
                     pa.array(digests).take(pa.array(cluster))], [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(result, schema)


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
