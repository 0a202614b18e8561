"""Vectors clustered around centroids, exact to the integer.

Components are scaled to whole numbers, so sums, means and squared distances are
exact and a result doesn't depend on how rows are dealt to tasks. Each round, the
centroids go into a vantage-point tree that is sent to all tasks. Every node
holds one centroid; the others below it are split by their distance to it. For
each vector the tree's nodes are visited nearest bound first, until no bound is
within the best distance found; a bound equal to it is still followed, since a
centroid as near may have a smaller number.

A round reads the vectors where they are and shuffles a task's sums only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components count as this one, so that a squared distance always fits a long.
LARGEST = 1 << 27
#: Rounding errors of square roots stay far below this share of the lengths compared.
SLACK = 1e-12


class CentroidTree:
    """A vantage-point tree; node k's centroid is ``numbers[k]`` and node 0 is the root."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.numbers: list[int] = []
        self.children: list[list[tuple[int, float, float]]] = []  # (node, least, greatest distance to this centroid)
        if len(centroids):
            self._grow(np.arange(len(centroids)))

    def _grow(self, members: np.ndarray) -> int:
        node, rest = len(self.numbers), members[1:]
        self.numbers.append(int(members[0]))
        self.children.append([])
        away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[members[0]]).astype(float))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            if len(half):
                self.children[node].append((self._grow(rest[half]), away[half[0]], away[half[-1]]))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the smaller number of equals, and the squared distance to it.

        All vectors take their next step together, each at its own nearest unvisited node.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.numbers))
        bounds = np.full((len(vectors), len(self.numbers)), np.inf)
        bounds[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            step = bounds[active].argmin(axis=1)
            bound = bounds[active, step]
            open_ = bound <= np.sqrt(best[active].astype(float)) * (1 + SLACK)
            active, step, bound = active[open_], step[open_], bound[open_]
            bounds[active, step] = np.inf
            for node in np.unique(step):
                here = step == node
                own, own_bound, centroid = active[here], bound[here], self.numbers[node]
                square = squared_distances(vectors[own], self.centroids[centroid])
                nearer = (square < best[own]) | (square == best[own]) & (centroid < number[own])
                best[own[nearer]], number[own[nearer]] = square[nearer], centroid
                away = np.sqrt(square.astype(float))
                for child, least, greatest in self.children[node]:
                    gap = np.maximum(least - away, away - greatest) - (away + greatest) * SLACK
                    bounds[own, child] = np.maximum(own_bound, gap)
            active = active[np.isfinite(bounds[active]).any(axis=1)]
        return number, best


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """The exact squared Euclidean distance of each vector to one centroid."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def whole_vectors(lists: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with ``size`` finite components, and their components as floor(scale * x)."""
    full = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(lists), size), False).to_numpy(zero_copy_only=False))
    numbers = lists.take(pa.array(full)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    numbers = numbers.reshape(-1, size)  # NULL components are NaN here
    finite = np.isfinite(numbers).all(axis=1)
    scaled = np.clip(np.floor(numbers[finite] * scale), -LARGEST, LARGEST)
    return full[finite], scaled.astype(np.int64)


def clustered(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance to its centroid, and the final centroids.

    Vectors of another size and those with a NULL or non-finite component are
    left out. The first centroids are the vectors with the smallest SHA-256 of
    ``seed:id``. Each round moves every centroid that has vectors to their mean,
    rounded down. Repeated rows count each; a table without usable vectors
    gives no rows, one with fewer than ``clusters`` has as many centroids.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).alias("_vector"))
    spark = vectors.sparkSession

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for batch in batches:
            kept, numbers = whole_vectors(batch.column(1), size, scale)
            if len(kept):
                yield batch.column(0).take(pa.array(kept)), numbers

    def first_ones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = whole_vectors(batch.column(1), size, scale)
            ranks = batch.column(2).take(pa.array(kept))
            least = pc.array_sort_indices(ranks).to_numpy()[:clusters]
            vector = pa.array(list(numbers[least]), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([ranks.take(pa.array(least)), vector], ["rank", "vector"])

    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    candidates = rows.select("*", rank.alias("rank")).mapInArrow(first_ones, "rank string, vector array<long>")
    chosen = candidates.orderBy("rank", "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in chosen], np.int64).reshape(-1, size)

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(CentroidTree(centroids))

        def summed(batches: Iterator[pa.RecordBatch], tree=tree) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(tree.value.centroids), size + 1), np.int64)
            for _, numbers in scaled(batches):
                own, _ = tree.value.nearest(numbers)
                for k in np.unique(own):
                    total[k, :size] += numbers[own == k].sum(axis=0)
                    total[k, size] += (own == k).sum()
            cluster, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster, pa.int32()), pa.array(place, pa.int32()), pa.array(total[cluster, place])],
                ["cluster", "place", "total"],
            )

        sums = rows.mapInArrow(summed, "cluster int, place int, total long").groupBy("cluster", "place").agg(F.sum("total"))
        total = np.zeros((len(centroids), size + 1), np.int64)
        for cluster, place, value in sums.collect():  # clusters * (size + 1) numbers
            total[cluster, place] = value
        filled = total[:, size] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :size] // total[filled, size:]

    last = spark.sparkContext.broadcast(CentroidTree(centroids))

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, numbers in scaled(batches):
            own, square = last.value.nearest(numbers)
            yield pa.RecordBatch.from_arrays([ids, pa.array(own, pa.int32()), pa.array(square)], ["vec_id", "cluster", "distance"])

    return rows.mapInArrow(assigned, "vec_id long, cluster int, distance long"), centroids
