"""Mix sources to target weights by capped water-filling.

The mixture holds as many words as the corpus. Every source gets a share by its weight, no
source is repeated more than ``max_epochs`` times, and what a capped source leaves is shared
among the others by weight. A source's target becomes whole passes over all its documents plus
one partial pass over its documents in a seeded order.

Only ids, sources and word counts are shuffled. The partial pass needs running word counts
within a source; they are built in two steps, over hash buckets and then within each bucket, so
that a source holding most of the corpus is spread over many tasks.

Defined cases: a null text has no words; a null source is a source of its own and comes last;
sources without words get a target of 0; rows repeated under one id are mixed as separate
documents; other columns are ignored, whatever their names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating, to the sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", "source_size", (F.pmod(place - 1, F.lit(cycle)) + 1).cast("double").alias("weight"))


def source_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Target words of each source, from (source, source_size, weight), one row per source.

    Filling the sources in order of cap per weight, a source is capped when its cap is below its
    share of what the sources before it have left. The first that is not fixes the level for
    itself and all after it, which is where repeated clamping and resharing ends.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    filled = (
        sources.select("source", "source_size", "weight", cap.alias("cap"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
        .withColumn("place", F.row_number().over(by_cap))
    )
    free = F.when(F.col("cap") > F.col("weight") * F.col("level"), F.col("place"))
    level = F.min_by("level", free).over(everything)
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return filled.select("source", "source_size", target.alias("target"))


def plan_mixture(documents: DataFrame, max_epochs: int = 3, seed: int = 17, keep_rows: bool = False) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target and taken, all in words.

    ``taken`` counts repetitions; in each source at most one document is taken for a part of its
    words. ``keep_rows`` adds the whole input row as the struct ``row``.
    """
    sized = documents.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id")).alias("draw"),
        *([F.struct(*[documents[c] for c in documents.columns]).alias("row")] if keep_rows else []),
    )
    if not keep_rows:
        sized = sized.checkpoint()
    buckets = max(1, math.isqrt(documents.count()))
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("draw", 20), F.lit(buckets)))

    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(cyclic_weights(parts.groupBy("source").agg(F.sum("words").alias("source_size"))), max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_bucket"))
    offsets = (
        parts.alias("p").join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
        .select(F.col("p.source").alias("part_source"), F.col("p.bucket").alias("part_bucket"), "before_bucket", "source_size", "target")
    )
    within = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    wanted = F.round("target").cast("long") - F.col("passes") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - F.col("before_bucket") - F.col("before")))
    return (
        sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("bucket") == F.col("part_bucket")))
        .withColumn("passes", passes.cast("long"))
        .withColumn("wanted", wanted)
        .select("doc_id", "source", "size", "source_size", "target",
                (F.col("passes") * F.col("size") + part).cast("long").alias("taken"), *(["row"] if keep_rows else []))
    )


def sample_mixture(documents: DataFrame, max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mixed corpus with the columns of ``documents``, a row for each repetition.

    Documents stay whole: the one that a source's target cuts is repeated once more if at least
    half of its words are wanted. Documents without words are kept once.
    """
    plan = plan_mixture(documents, max_epochs, seed, keep_rows=True)
    copies = F.when(F.col("size") == 0, 1).otherwise(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int")
    return plan.select("row", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")
