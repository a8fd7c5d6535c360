"""MinHash near-duplicates with odd sketches.

A document's set holds its distinct runs of five words, A-Z folded. Its MinHash samples serve
twice: bands of them put similar sets into common buckets, and all of them, folded into a bitmap of
parities (an odd sketch), tell from the bits in which two bitmaps differ whether a pair of a bucket
can be similar enough at all. What passes is compared on the full sets.

The number of bands follows from the similarity asked for, so that two sets that just reach it meet
in no bucket about once in four million pairs (26 bands of 5 samples at 0.85, 39 at 0.80); more
similar ones still more rarely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.graph import connected_components
from freightlake.llm.storage import saved
from freightlake.llm.words import batch_words, mix, run_hashes, text_groups

SHINGLE_WORDS = 5
BAND_SIZE = 5
MISSED = 1 / 4_000_000
SKETCH_LONGS = 8
BLOCK_SHINGLES = 1 << 21


def band_count(percent: int) -> int:
    """Bands with which a pair at this similarity shares no bucket in at most MISSED of all cases."""
    return 1 if percent >= 100 else int(np.ceil(np.log(MISSED) / np.log1p(-(percent / 100) ** BAND_SIZE)))


@cache
def _draw(n: int) -> np.ndarray:
    """Numbers that define n random permutations."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (3, n), dtype=np.uint32) | np.array([[0], [1], [1]], dtype=np.uint32)


def shingles(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text if it has fewer words."""
    return np.unique(run_hashes(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.empty(0, dtype=np.uint64)


def samples(values: np.ndarray, n: int) -> np.ndarray:
    """The least value of a set under each of n random permutations of 32-bit numbers."""
    draw = _draw(n)
    least = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        x = values[at:at + 1024, None] ^ draw[0]
        x *= draw[1]
        x ^= x >> np.uint32(15)
        x *= draw[2]
        np.minimum(least, x.min(axis=0), out=least)
    return least


def signatures(sets: list[np.ndarray], bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys (``bands`` a set) and odd sketches (SKETCH_LONGS a set) as int64; a set must hold something."""
    n = bands * BAND_SIZE
    least = np.array([samples((s >> np.uint64(32)).astype(np.uint32), n) for s in sets]).reshape(-1, n)
    marked = mix(least + (np.arange(n, dtype=np.uint64) << np.uint64(32)))
    keys = mix(marked.reshape(-1, bands, BAND_SIZE).sum(axis=2, dtype=np.uint64))
    bits = np.zeros((len(sets), 64 * SKETCH_LONGS), dtype=np.uint8)
    place = (marked % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
    for i in range(n):
        bits[np.arange(len(sets)), place[:, i]] ^= 1
    return keys.view(np.int64), np.packbits(bits, axis=1).view(np.int64)


def most_different_bits(percent: int) -> int:
    """Bits that the sketches of a pair at this similarity may differ in, but for one pair in millions.

    Each of n samples that differs, about ``n * (1 - similarity)`` of them, flips two bits at most.
    """
    n, apart = band_count(percent) * BAND_SIZE, 1 - percent / 100
    return int(np.ceil(2 * n * apart + 2 * 5.5 * np.sqrt(n * apart * (1 - apart)))) + 2


def _signed(documents: DataFrame, n_bands: int) -> DataFrame:
    """doc_id, set_key (equal for equal sets), n_shingles, bands and sketch; the last two are null for empty sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch, "text"):
                words, begins = batch_words(part.column("text").to_pylist(), lower=True)
                sets = [shingles(words[a:b]) for a, b in zip(begins, begins[1:])]
                full = [k for k, s in enumerate(sets) if len(s)]
                keys, sketches = signatures([sets[k] for k in full], n_bands)
                bands: list = [None] * len(sets)
                odd: list = [None] * len(sets)
                for k, own, sketch in zip(full, keys, sketches, strict=True):
                    bands[k], odd[k] = own, sketch
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64())),
                ], ["doc_id", "set_key", "n_shingles", "bands", "sketch"])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, set_key binary, n_shingles long, bands array<long>, sketch array<long>")


def link_block(sets: list[np.ndarray], sketches: np.ndarray, groups: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """For each set of a block the first set of those it is connected with by links inside the block.

    Only sets of one group are compared, and those of side 1 only with those of side 2. A set is
    compared with the later ones that it isn't connected with yet and whose sketches and sizes allow
    a link, all at once: its shingles are marked, and the marks in each of the others counted.
    """
    sizes = np.array([len(s) for s in sets])
    every = np.concatenate(sets)
    number = np.unique(every, return_inverse=True)[1]
    begins = np.cumsum(np.r_[0, sizes])
    marks = np.zeros(len(every) + 1, dtype=bool)
    label = np.arange(len(sets))
    limit, sketches = most_different_bits(percent), sketches.view(np.uint64)
    order = np.argsort(groups, kind="stable")
    ends = dict(zip(groups[order].tolist(), range(1, len(order) + 1)))
    for at, x in enumerate(order.tolist()):
        others = order[at + 1:ends[groups[x].item()]]
        others = others[(label[others] != label[x]) & ((sides[others] != sides[x]) | (sides[x] == 0))]
        small, large = np.minimum(sizes[others], sizes[x]), np.maximum(sizes[others], sizes[x])
        others = others[100 * small >= percent * large]
        others = others[np.bitwise_count(sketches[others] ^ sketches[x]).sum(axis=1) <= limit]
        if not len(others):
            continue
        own = number[begins[x]:begins[x + 1]]
        marks[own] = True
        common = np.array([np.count_nonzero(marks[number[begins[y]:begins[y + 1]]]) for y in others.tolist()])
        marks[own] = False
        linked = others[100 * common >= percent * (sizes[others] + sizes[x] - common)]
        if len(linked):
            met = np.unique(np.r_[label[linked], label[x]])
            label[np.isin(label, met)] = met[0]
    return label


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Components of documents whose sets have ``100 * intersection >= percent * union``.

    Returns for each row of the input doc_id, n_shingles, component_id (the least doc_id reachable
    by links, itself included) and kept (doc_id = component_id). Documents with equal sets are one
    class, compared once. Texts without words, null ones too, and rows without an id are linked with
    nothing; rows that share an id and a text are one document. Other columns are ignored.

    Classes that share buckets, directly or through others, form a group, and each group is compared
    in blocks of bounded size, a task for each pair of blocks, which returns only a tree of links.
    """
    signed = _signed(documents, band_count(percent)).checkpoint()
    classes = signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")).where("first_id is not null")
    buckets = classes.select("first_id", F.explode("bands").alias("bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("first_id").alias("centre")).withColumnRenamed("bucket", "of")
    met = buckets.join(centres, F.col("bucket") == F.col("of")).where("first_id <> centre").select(F.col("first_id").alias("a"), F.col("centre").alias("b"))
    groups = connected_components(met)

    members = groups.join(signed.select("doc_id", "n_shingles", "sketch").dropDuplicates(["doc_id"]), F.col("node") == F.col("doc_id"))
    members = members.select("doc_id", F.col("component").alias("group"), "n_shingles", "sketch")
    weights = members.groupBy("group").agg(F.sum("n_shingles").alias("weight"))
    packs = int((weights.agg(F.sum("weight")).first()[0] or 0) // BLOCK_SHINGLES + 1)
    weights = weights.select(F.col("group").alias("g"), F.ceil(F.col("weight") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j"),
        F.when(other == F.col("block"), 0).when(other > F.col("block"), 1).otherwise(2).alias("side")))
    placed = (
        members.join(weights, F.col("group") == F.col("g")).withColumn("block", block)
        # Groups of one block are packed together.
        .withColumn("pack", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(packs))).otherwise(-1 - F.abs("group")))
        .withColumn("pairs", pairs).select(F.col("doc_id").alias("member"), "group", "sketch", "pack", "pairs")
    )

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_groups(batch, "text"):
                words, begins = batch_words(part.column("text").to_pylist(), lower=True)
                sets = pa.array([shingles(words[a:b]).tobytes() for a, b in zip(begins, begins[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in ("member", "group", "sketch", "pack", "pairs")], sets],
                                                 ["member", "group", "sketch", "pack", "pairs", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        member = table["member"].to_numpy()
        label = link_block(
            [np.frombuffer(s, dtype=np.uint64) for s in table["shingles"].to_pylist()],
            np.array(table["sketch"].to_pylist(), dtype=np.int64).reshape(-1, SKETCH_LONGS),
            table["group"].to_numpy(), table["side"].to_numpy(), percent)
        apart = label != np.arange(len(label))
        return pa.table({"a": member[apart], "b": member[label[apart]]})

    texts = documents.selectExpr("cast(doc_id as long) doc_id", "text").where("doc_id is not null")
    sets = (
        texts.join(placed, F.col("doc_id") == F.col("member")).select("member", "group", "sketch", "pack", "pairs", "text")
        .mapInArrow(to_sets, "member long, group long, sketch array<long>, pack long, pairs array<struct<i: int, j: int, side: int>>, shingles binary")
    )
    links = sets.select("member", "group", "sketch", "pack", F.explode("pairs").alias("p"), "shingles").select(
        "member", "group", "sketch", "pack", "p.i", "p.j", "p.side", "shingles").groupBy("pack", "i", "j").applyInArrow(compare, "a long, b long")
    components = connected_components(links)
    joined = (
        classes.select("set_key", "first_id").join(components, F.col("first_id") == F.col("node"), "left")
        .select(F.col("set_key").alias("key"), F.coalesce("component", "first_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNull(), F.lit(None)).otherwise(F.coalesce("component", "doc_id"))
    return (
        signed.select("doc_id", "set_key", "n_shingles").join(joined, F.col("set_key") == F.col("key"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each component, whole and with all columns; rows without an id stay.

    Rows that share an id and a text are one document. If an id has several texts, every row is
    judged by its own text, and any one row of a component stays.
    """
    content = F.md5(F.coalesce("text", F.lit("")))
    ambiguous = documents.where("doc_id is not null").groupBy("doc_id").agg((F.min(content) != F.max(content)).alias("differs")).where("differs")
    columns = documents.columns
    rows = documents.select(F.struct(*[documents[c] for c in columns]).alias("row"), F.col("doc_id").cast("long").alias("own_id"))
    if not ambiguous.isEmpty():
        numbered = F.when(F.col("own_id").isNotNull(), F.monotonically_increasing_id())
        rows = saved(rows.select("row", numbered.alias("own_id")), "numbered-documents")
    found = near_duplicates(rows.select(F.col("own_id").alias("doc_id"), F.col("row.text").alias("text")), percent)
    dropped = found.where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct()
    left = rows.join(dropped, F.col("own_id") == F.col("dropped_id"), "left_anti")
    return left.where("own_id is not null").dropDuplicates(["own_id"]).union(left.where("own_id is null")).select("row.*")
