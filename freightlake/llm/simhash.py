"""SimHash fingerprints of documents.

Each pair of neighbouring words (the word itself in a text of one) is a term. A term's hash votes
for or against every bit with the weight 1 + ln(occurrences), and the sign of the sum is the bit.
Similar texts differ in few of the 128 bits. ``near_fingerprints`` finds all pairs within a Hamming
radius by tables of permuted blocks.

Defined cases: null and empty texts have the fingerprint 0; equal texts have equal fingerprints;
other columns are ignored, whatever their names.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.words import batch_words, mix, run_hashes

BITS = 128


def fingerprints(texts: list[str | None]) -> np.ndarray:
    """A row of BITS / 8 bytes for each text."""
    words, begins = batch_words(texts, lower=True)
    out = np.zeros((len(texts), BITS // 8), dtype=np.uint8)
    for k in range(len(texts)):
        own = words[begins[k]:begins[k + 1]]
        if len(own):
            terms, times = np.unique(run_hashes(own, min(2, len(own))), return_counts=True)
            weights = (1 + np.log(times)).astype(np.float32)
            sides = np.stack([terms, mix(terms ^ np.uint64(0xA5A5A5A5A5A5A5A5))], axis=1).view(np.uint8)
            votes = np.zeros(BITS, dtype=np.float64)
            for at in range(0, len(terms), 4096):  # long texts in parts, for bounded memory
                votes += weights[at:at + 4096] @ np.unpackbits(sides[at:at + 4096], axis=1).astype(np.float32)
            out[k] = np.packbits(2 * votes > weights.sum(dtype=np.float64))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bits of two arrays of fingerprints, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def near_fingerprints(prints: DataFrame, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Pairs (a, b, distance) of different hexadecimal fingerprints at most ``radius`` bits apart.

    Of ``blocks`` blocks at least ``blocks - radius`` agree in such a pair. There is one table for
    each choice of so many blocks, which are brought to the front as its key, so no pair is missed.
    Repeated fingerprints count once.
    """
    if not 0 <= radius < blocks:
        raise ValueError("there must be more blocks than the radius")
    digits = BITS // 4
    cuts = [digits * i // blocks for i in range(blocks + 1)]
    keys = [F.concat(F.lit(f"{n}:"), *[F.substring("fingerprint", cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in chosen])
            for n, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    table = prints.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    half = lambda side, at: F.conv(F.substring(side, at, digits // 2), 16, -10).cast("long")
    distance = sum((F.bit_count(half("a", at).bitwiseXOR(half("b", at))) for at in (1, digits // 2 + 1)), F.lit(0))
    left, right = table.withColumnRenamed("fingerprint", "a"), table.withColumnRenamed("fingerprint", "b")
    return (left.join(right, "key").where(F.col("a") < F.col("b")).where(distance <= radius)
            .select("a", "b", distance.cast("int").alias("distance")).distinct())
