"""Near-duplicate embeddings.

Spherical k-means, fitted on a sample, gives the cells. Their number grows with the vectors, at most by
twice the square root, and so does the sample beyond ``SAMPLE``; both placing and comparing a vector
then cost in proportion to that root. If two vectors are within the allowed
angle, the direction midway between them is within half of it of both. So each vector visits its own
cell and those whose boundary is within half the angle, and every pair meets in the midway cell. A
pair that meets in several cells counts in the first of them. Within a cell all products are taken
block by block; a block returns sums and a tree of links, not pairs.

Defined cases: vectors that are null, zero or hold null or non-finite components, and those without
a label, link with nothing; vectors of different lengths don't either; equal vectors are compared
once and count as often as they occur; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.graph import connected_components

SAMPLE, CELL_VECTORS, CELL_SAMPLE = 20_000, 500, 10
BLOCK = 2048


def spherical_kmeans(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Unit centres of unit vectors: each moves to the mean direction of its members, round by round."""
    draw = np.random.Generator(np.random.PCG64(seed))
    centres = vectors[draw.choice(len(vectors), min(cells, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return np.unique(centres, axis=0)


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, least_cosine: float) -> np.ndarray:
    """Whether each unit vector visits each cell.

    The boundary of two cells is the plane through the origin at right angles to the difference of
    their centres; a vector's distance from it is the sine of the angle to the nearest point there.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    half = np.sqrt((1 - least_cosine) / 2) + 1e-9
    return near[np.arange(len(near)), home][:, None] - near <= half * apart[home] + 1e-12


def link_block(units: np.ndarray, times: np.ndarray, sides: np.ndarray, visits: list[list[int]], cell: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of each vector of a block, how many others it is linked with, and the first vector of those it is connected with.

    Vectors of side 1 are compared with those of side 2 only. Pairs that also meet in a cell before
    ``cell`` are left to that one.
    """
    label, links = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
    earlier = {c: n for n, c in enumerate({c for own in visits for c in own if c < cell})}
    met = np.zeros((len(units), len(earlier)), dtype=np.float32)
    for row, own in enumerate(visits):
        met[row, [earlier[c] for c in own if c < cell]] = 1
    left, right = np.flatnonzero(sides < 2), np.flatnonzero(sides != 1)
    for at in range(0, len(left), 512):
        part = left[at:at + 512]
        near = (units[part] @ units[right].T >= least_cosine) & (part[:, None] != right)
        near &= (part[:, None] < right) | (sides[part] == 1)[:, None]  # each pair once
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near = near[np.ix_(rows, columns)] & (met[part[rows]] @ met[right[columns]].T == 0)
        links[part[rows]] += near @ times[right[columns]]
        links[right[columns]] += times[part[rows]] @ near
        for x, row in zip(part[rows].tolist(), near, strict=True):
            joined = np.unique(np.r_[label[x], label[right[columns[row]]]])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return links, label


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes of doubles; null where a vector can't be compared."""
    for batch in batches:
        units = []
        for values, label in zip(batch.column("vector").to_pylist(), batch.column("label").to_pylist(), strict=True):
            unit = None
            if values and label is not None and None not in values:
                v = np.array(values, dtype=np.float64)
                if np.isfinite(v).all() and (top := np.abs(v).max()) > 0:
                    v /= top  # no overflow or underflow in the norm
                    unit = (v / np.linalg.norm(v)).tobytes()
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(v, dtype=np.float64) for v in column.to_pylist()])


def link_embeddings(embeddings: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label at ``least_cosine`` or more.

    Returns for each row vec_id, n_links (other vectors linked directly), component_id (the least
    vec_id reachable by links, itself included) and kept (vec_id = component_id).
    """
    vectors = embeddings.selectExpr("cast(vec_id as long) vec_id", "cast(label as string) label", "cast(embedding as array<double>) vector").mapInArrow(
        _clean, "vec_id long, label string, unit binary").withColumn("key", F.unhex(F.md5(F.concat("unit", F.encode("label", "utf-8"))))).checkpoint()
    classes = vectors.where("unit is not null and vec_id is not null").groupBy("key").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("times"), F.first("label").alias("label"), F.first("unit").alias("unit")).checkpoint()

    number = classes.count()
    cells = min(number // CELL_VECTORS, 2 * math.isqrt(number)) + 1
    sample = classes.select("unit").orderBy(F.xxhash64("first_id")).limit(max(SAMPLE, CELL_SAMPLE * cells)).collect()
    lengths = Counter(len(r[0]) for r in sample)
    width = max(lengths, key=lengths.get, default=0)
    centres = spherical_kmeans(np.array([np.frombuffer(r[0], dtype=np.float64) for r in sample if len(r[0]) == width]), cells) if sample else None

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual = np.array([len(u) == width for u in batch.column("unit").to_pylist()], dtype=bool)
            visits: list[list[int]] = [[-1] for _ in usual]  # vectors of another length have a cell of their own
            at = np.flatnonzero(usual)
            if len(at):
                for row, seen in zip(at.tolist(), cells_to_visit(_matrix(batch.column("unit").take(pa.array(at))), centres, least_cosine), strict=True):
                    visits[row] = np.flatnonzero(seen).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(visits, pa.list_(pa.int32()))], [*batch.schema.names, "visits"])

    placed = (
        classes.select("first_id", "times", "label", "unit")
        .mapInArrow(to_cells, "first_id long, times long, label string, unit binary, visits array<int>")
        .select("first_id", "times", "label", "unit", F.length("unit").alias("width"), "visits", F.explode("visits").alias("cell"))
    )
    sizes = placed.groupBy("label", "width", "cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j"),
        F.when(other == F.col("block"), 0).when(other > F.col("block"), 1).otherwise(2).alias("side")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["first_id"].to_numpy()
        links, label = link_block(_matrix(table["unit"]), table["times"].to_numpy(), table["side"].to_numpy(),
                                  table["visits"].to_pylist(), table["cell"][0].as_py(), least_cosine)
        linked = links > 0
        return pa.table({"a": ids[linked], "b": ids[label[linked]], "links": links[linked]})

    found = (
        placed.join(sizes, ["label", "width", "cell"]).withColumn("block", block).withColumn("p", F.explode(pairs))
        .select("first_id", "times", "unit", "visits", "label", "width", "cell", "p.i", "p.j", "p.side")
        .groupBy("label", "width", "cell", "i", "j").applyInArrow(compare, "a long, b long, links long").checkpoint()
    )
    counts = found.groupBy(F.col("a").alias("counted")).agg(F.sum("links").alias("links"))
    joined = (
        classes.select(F.col("key").alias("class"), "first_id", "times").join(counts, F.col("first_id") == F.col("counted"), "left")
        .join(connected_components(found.select("a", "b")), F.col("first_id") == F.col("node"), "left")
        .select("class", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component"))
    )
    return (
        vectors.select("vec_id", "key").join(joined, F.col("key") == F.col("class"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )
