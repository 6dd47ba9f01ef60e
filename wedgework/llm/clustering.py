"""Cluster embeddings with k-means, quantizing them to integers for deterministic results.

The input is read once. Each vector is packed into the narrowest integer type that fits, typically
one byte per component, and stored with its distances to a few fixed pivots (see ``pivots``). Each
iteration scans that table and shuffles only each task's partial sums per centroid. Vectors are
never shuffled, so skewed cluster sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wedgework.functions.counting import to_wide_integer
from wedgework.llm.arrays import rows_to_binary, flatten_to_bytes
from wedgework.llm.columns import PassthroughFrame
from wedgework.llm.pivots import MAX_DISTANCE, CentroidIndex, NearestCentroids, Pivots
from wedgework.llm.tasks import Batches, Columns, map_batches
from wedgework.plans.scratch import scratch_scope, store

# Centroids are broadcast to every task, so cap their size at 64 MiB.
_MAX_CENTROID_COMPONENTS = 1 << 23
_SLICE_CELLS = 1 << 18
# Components have up to 53 bits. Summing them as two limbs of this width avoids overflow in a task.
_LIMB_BITS = 27
_WIDTHS = (1, 2, 4, 8)
# Sorts after every hexadecimal digest.
_SAMPLE_KEY_UPPER_BOUND = "g"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long, n_checked int"


@dataclass(frozen=True)
class KMeans:
    """K-means options for ``n_dimensions`` components, each quantized to floor(``scale`` * x).

    Centroids are initialized to the ``n_clusters`` vectors with the smallest SHA-256 of
    ``<seed>:<id>``, in hash order. The first ``n_pivots`` of these serve as fixed pivots, which
    affect only performance.
    """

    n_dimensions: int
    n_clusters: int = 16
    n_rounds: int = 3
    scale: float = 64
    seed: int = 1
    n_pivots: int = 8

    def __post_init__(self):
        if min(self.n_dimensions, self.n_clusters, self.n_pivots, self.scale) <= 0:
            raise ValueError("Dimensions, clusters, pivots and scale must be positive.")
        if self.n_clusters * self.n_dimensions > _MAX_CENTROID_COMPONENTS:
            raise ValueError("The centroids would be too large to send to every task.")


@dataclass(frozen=True)
class Clusters:
    """The result of ``cluster_vectors``. Distances are squared, and ``inertia`` is their sum.

    ``members`` has columns (vec_id, cluster, distance, n_checked), where ``n_checked`` counts the
    centroids not pruned by the distance bounds. ``centroids`` has columns (cluster, centroid,
    n_vectors, inertia).
    """

    members: DataFrame
    centroids: DataFrame
    inertia: int


def cluster_vectors(
    vectors: DataFrame,
    options: KMeans,
    *,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> Clusters:
    """Run ``n_rounds`` k-means iterations, then assign each vector to its final cluster.

    Vectors are assigned to the nearest centroid, with ties broken by the lowest cluster id. Each
    centroid is updated to the floor of its cluster's mean, or left unchanged if the cluster is
    empty. There are never more clusters than vectors, so empty input produces no clusters.

    Vectors are dropped if they are null, have the wrong length, or have a component that is null,
    non-finite, or at least 2 ** 53 in magnitude after scaling. Distances and inertias saturate at
    the maximum 64-bit integer. Rows are not deduplicated. During initialization, a null integer
    ``vec_id`` sorts last and duplicate ids are ordered by vector. Other columns are ignored.
    """
    spark = vectors.sparkSession
    with scratch_scope() as store_result:
        points = store(
            _quantize_vectors(
                PassthroughFrame(vectors, id=vec_id, vector=vector).df, options
            )
        )
        centroids = _init_centroids(points.df, options)
        assignments_df = spark.createDataFrame([], _ASSIGNMENTS_SCHEMA).limit(0)
        if len(centroids):
            pivots = Pivots(centroids[: options.n_pivots])
            schema = "vec_id long, point binary, to_pivots binary"
            indexed_df = store(
                map_batches(
                    points.df, partial(_compute_pivot_distances, pivots), schema
                )
            ).df
            points.discard()
            for _ in range(options.n_rounds):
                centroids = _update_centroids(
                    indexed_df.drop("vec_id"), CentroidIndex(centroids, pivots)
                )
            index = spark.sparkContext.broadcast(CentroidIndex(centroids, pivots))
            assignments_df = map_batches(
                indexed_df, partial(_assign_clusters, index), _ASSIGNMENTS_SCHEMA
            )
        members = store_result(assignments_df, inertia=_inertia())
    totals_df = members.df.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), _inertia().alias("inertia")
    )
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroids_df = spark.createDataFrame(
        pa.table({"cluster": cluster_ids, "centroid": _lists(centroids)})
    )
    summary_df = centroids_df.join(totals_df, "cluster", "left").fillna(0)
    return Clusters(members.df, summary_df, members.metrics["inertia"])


def _quantize_vectors(df: DataFrame, options: KMeans) -> DataFrame:
    vector_type = (
        "array<float>" if ("vector", "array<float>") in df.dtypes else "array<double>"
    )
    valid_df = df.where(F.size("vector") == options.n_dimensions)
    typed_df = valid_df.select(
        F.col("id").cast("long"), F.col("vector").cast(vector_type)
    )
    return map_batches(
        typed_df, partial(_pack_points, options.scale), "vec_id long, point binary"
    )


def _init_centroids(points_df: DataFrame, options: KMeans) -> np.ndarray:
    """Select initial centroids by lowest id hash, unpacking only those vectors to break ties."""
    sample_key = F.sha2(F.concat(F.lit(f"{options.seed}:"), "vec_id"), 256)
    keyed_df = points_df.withColumn(
        "lot", F.coalesce(sample_key, F.lit(_SAMPLE_KEY_UPPER_BOUND))
    )
    lowest_keys = (
        keyed_df.select("lot").orderBy("lot").limit(options.n_clusters).collect()
    )
    candidates_df = keyed_df.where(
        F.col("lot") <= max((row.lot for row in lowest_keys), default="")
    )
    unpacked_df = map_batches(
        candidates_df,
        partial(_unpack_batches, options),
        "lot string, point array<long>",
    )
    centroid_rows = (
        unpacked_df.orderBy("lot", "point").limit(options.n_clusters).collect()
    )
    return np.array([row.point for row in centroid_rows], np.int64).reshape(
        -1, options.n_dimensions
    )


def _update_centroids(indexed_df: DataFrame, index: CentroidIndex) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    broadcast_index = indexed_df.sparkSession.sparkContext.broadcast(index)
    total = F.sum(to_wide_integer("high") * (1 << _LIMB_BITS) + F.col("low"))
    means = (
        map_batches(
            indexed_df,
            partial(_compute_partial_sums, broadcast_index),
            "cell long, high long, low long, n long",
        )
        .groupBy("cell")
        .agg(total.alias("total"), F.sum("n").alias("n"))
        .selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean")
        .toArrow()
    )
    broadcast_index.unpersist()
    centroids = index.centroids.copy()
    centroids.flat[means["cell"].to_numpy()] = means["mean"].to_numpy()
    return centroids


def _inertia() -> Column:
    total = F.coalesce(F.sum(to_wide_integer("distance")), F.lit(0))
    return F.least(total, F.lit(MAX_DISTANCE)).cast("long")


def _pack_points(scale: float, batches: Batches) -> Iterator[Columns]:
    for batch in filter(len, batches):
        components = batch["vector"].flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            scaled = components.astype(float).reshape(len(batch), -1) * scale
        in_range = (np.abs(scaled) < 2**53).all(axis=1)
        if in_range.any():
            points = np.floor(scaled[in_range])
            max_magnitude = max(points.max(), -1 - points.min())
            width = next(n for n in _WIDTHS if max_magnitude < 2 ** (8 * n - 1))
            packed = rows_to_binary(points.astype(f"<i{width}"))
            yield {"vec_id": batch["id"].filter(in_range), "point": packed}


def _unpack_points(packed: pa.Array, n_dimensions: int) -> np.ndarray:
    """Unpack points into a matrix. Integer width varies by batch and is inferred from length."""
    widths = np.diff(flatten_to_bytes(packed)[1]) // n_dimensions
    points = np.empty((len(packed), n_dimensions), np.int64)
    for width in np.unique(widths):
        data = flatten_to_bytes(packed.filter(widths == width))[0]
        points[widths == width] = data.view(f"<i{width}").reshape(-1, n_dimensions)
    return points


def _unpack_batches(options: KMeans, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        points = _unpack_points(batch["point"], options.n_dimensions)
        yield {"lot": batch["lot"], "point": _lists(points)}


def _compute_pivot_distances(pivots: Pivots, batches: Batches) -> Iterator[Columns]:
    for batch in filter(len, batches):
        pivot_distances = rows_to_binary(
            pivots.distances(_unpack_points(batch["point"], pivots.points.shape[1]))
        )
        yield {
            "vec_id": batch["vec_id"],
            "point": batch["point"],
            "to_pivots": pivot_distances,
        }


def _iter_nearest_centroids(
    index: CentroidIndex, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, NearestCentroids]]:
    chunk_size = max(1, _SLICE_CELLS // max(index.centroids.shape))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            points = _unpack_points(chunk["point"], index.centroids.shape[1])
            pivot_distances = (
                flatten_to_bytes(chunk["to_pivots"])[0]
                .view(np.float32)
                .reshape(len(chunk), -1)
            )
            yield chunk, points, index.nearest(points, pivot_distances)


def _assign_clusters(index: Broadcast, batches: Batches) -> Iterator[Columns]:
    for chunk, _, nearest in _iter_nearest_centroids(index.value, batches):
        yield {"vec_id": chunk["vec_id"], **nearest._asdict()}


def _compute_partial_sums(index: Broadcast, batches: Batches) -> Iterator[Columns]:
    """Compute a task's partial sums per ``cell`` (one component of one centroid)."""
    high, low, counts = np.zeros((3, *index.value.centroids.shape), np.int64)
    for _, points, nearest in _iter_nearest_centroids(index.value, batches):
        points = points[np.argsort(nearest.cluster)]
        clusters, sizes = np.unique(nearest.cluster, return_counts=True)
        for sums, limbs in (high, points >> _LIMB_BITS), (
            low,
            points & ((1 << _LIMB_BITS) - 1),
        ):
            sums[clusters] += np.add.reduceat(limbs, np.cumsum(sizes) - sizes)
        counts[clusters] += sizes[:, None]
    cells = np.flatnonzero(counts)
    yield {
        "cell": cells,
        "high": high.flat[cells],
        "low": low.flat[cells],
        "n": counts.flat[cells],
    }


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
