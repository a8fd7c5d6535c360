"""Exact k-means on integer vectors, with nearest centroids found by the threshold algorithm.

Each dimension has a list of the centroids sorted by their value there. A vector starts at its own
value in every list and walks outward, a centroid at a time. A centroid that it has not met yet is
no nearer in any dimension than the next one of that list, so once the sum of those squared
distances exceeds the best exact distance, the nearest centroid is known. Equal distances go to
the smaller number, so the walk goes on while the sum only equals the best.

Vectors are saved once as whole numbers. A round sends the centroids to the tasks, each task returns
one sum per cluster, and Spark adds them up, so what a round moves doesn't grow with the vectors.

Defined cases: vectors of another length than ``width``, null ones and those that hold null or
non-finite components are left out, as are those with a component beyond ``LARGEST``, whose distances
would not fit a long. Repeated rows count as often as they occur. With fewer vectors than clusters every
vector starts one. Vectors without an id are the last to start a cluster. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.storage import saved

SCALE = 256
LARGEST = 1 << 27  # of a scaled component: 64 squared differences of twice this add up to 2**62
BLOCK = 2048


class SortedLists:
    """Centroids (numbers by dimensions) in order of their value in each dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.numbers = np.argsort(centroids, axis=0, kind="stable")
        values = np.take_along_axis(centroids, self.numbers, axis=0)
        far = np.full((1, centroids.shape[1]), 4 * LARGEST)
        self.values = np.concatenate([-far, values, far])  # a list's ends are farther than any centroid

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid."""
        rows, (count, width) = len(vectors), self.centroids.shape
        best, number = np.full(rows, np.iinfo(np.int64).max), np.full(rows, count)
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in range(width)], axis=1)
        below, met = above - 1, np.zeros((rows, count), dtype=bool)
        walking, dimension = np.arange(rows), np.arange(width)
        while len(walking):
            x, low, high = vectors[walking], below[walking], above[walking]
            down, up = x - self.values[low, dimension], self.values[high, dimension] - x
            goes_down = down <= up
            ahead = np.square(np.minimum(down, up).astype(np.float64)).sum(axis=1)
            # Rounding of the doubles may only prolong a walk, never end it early.
            on = ~met[walking].all(axis=1) & (ahead * (1 - 1e-12) <= best[walking])
            walking, low, high, goes_down = walking[on], low[on], high[on], goes_down[on]
            reached = self.numbers[np.where(goes_down, low, high) - 1, dimension]
            new = np.zeros((len(walking), count), dtype=bool)
            new[np.arange(len(walking))[:, None], reached] = True
            row, found = np.nonzero(new & ~met[walking])
            met[walking] |= new
            distance = np.square(vectors[walking[row]] - self.centroids[found]).sum(axis=1)
            order = np.lexsort((found, distance, row))
            first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
            at, near, who = walking[row[first]], distance[first], found[first]
            better = (near < best[at]) | ((near == best[at]) & (who < number[at]))
            best[at[better]], number[at[better]] = near[better], who[better]
            below[walking], above[walking] = low - goes_down, high + ~goes_down
        return number, best


def _whole_numbers(width: int):
    """Vectors as bytes of whole numbers, without those that can't be used."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("vector")
            batch = batch.filter(pc.equal(pc.list_value_length(column), width))
            column = batch.column("vector")
            values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            with np.errstate(over="ignore", invalid="ignore"):
                scaled = np.floor(SCALE * values)
                good = (np.abs(scaled) <= LARGEST).all(axis=1)  # null and NaN compare as false
            whole = scaled[good].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(good)), pa.array([v.tobytes() for v in whole], pa.binary())], ["vec_id", "whole"])

    return run


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.int32).reshape(-1, width).astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], lists: SortedLists) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            vectors = _matrix(part.column("whole"), lists.centroids.shape[1])
            yield part, vectors, *lists.nearest(vectors)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of their vectors, exactly; empty ones stay."""
    lists = SortedLists(centroids)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, times = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, own, number, _ in _assigned(batches, lists):
            np.add.at(total, number, own)
            times += np.bincount(number, minlength=len(centroids))
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used]), pa.array(list(total[used]), pa.list_(pa.int64()))], ["cluster", "times", "total"])

    parts = vectors.select("whole").mapInArrow(sums, "cluster long, times long, total array<long>")
    places = parts.select("cluster", "times", F.posexplode("total").alias("place", "part"))
    moved = centroids.copy()
    for r in places.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("times").alias("times")).collect():
        moved[r["cluster"], r["place"]] = int(r["total"]) // r["times"]  # clusters by dimensions, whatever the number of vectors
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance (vec_id, cluster, distance), and the final centroids.

    Components count as floor(256 * x). The vectors whose seeded SHA-256 comes first are the first
    centroids.
    """
    vectors = saved(embeddings.selectExpr("cast(vec_id as long) vec_id", "cast(embedding as array<double>) vector")
                    .mapInArrow(_whole_numbers(width), "vec_id long, whole binary"), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "whole").limit(clusters).collect()
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.empty((0, width), dtype=np.int64)
    centroids = np.array([np.frombuffer(r["whole"], dtype=np.int32) for r in first]).astype(np.int64)
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    lists = SortedLists(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, number, distance in _assigned(batches, lists):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds the distance summed over the cluster and over all vectors, and a digest of the cluster's centroid.

    A sum beyond the range of a long is null.
    """
    spark = assigned.sparkSession
    assigned = saved(assigned, "assigned-vectors")
    sums = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    rows = [(c, fits(total), fits(sum(sums.values())), ",".join(map(str, centroids[c].tolist()))) for c, total in sums.items()]
    known = spark.createDataFrame(rows, "own int, cluster_inertia long, inertia long, components string")  # a row for each cluster
    return assigned.join(F.broadcast(known), F.col("cluster") == F.col("own")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
