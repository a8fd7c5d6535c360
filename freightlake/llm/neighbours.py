"""Each document beside the one that follows it in descending order of doc_id.

Documents are cut into ranges of ids, one task for each. A range also gets the first document of
the next, and the last range the first document of all, so each text crosses the network once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.words import text_groups

LOWEST = -(1 << 63)


def range_bounds(places: DataFrame, ranges: int) -> np.ndarray:
    """At most ``ranges - 1`` values that cut the column ``place`` into ranges of about as many rows."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = places.agg(F.percentile_approx("place", shares, 20 * ranges)).first()[0] if shares else None
    return np.unique(np.array(cuts or [], dtype=np.int64))


def range_of(bounds: np.ndarray) -> Callable:
    """A function of a column that numbers the ranges between the bounds."""

    @F.pandas_udf("int")
    def number(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, place.to_numpy(), side="left").astype(np.int32))

    return number


def with_next_document(documents: DataFrame, work: Callable[[pa.Array, list[str], list[str]], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to doc_ids, texts and the next documents' texts, some rows at a time.

    Null texts arrive as empty ones. Documents without an id come last; rows that share an id are
    ordered by their text. A lone document follows itself.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("place"))
    bounds = range_bounds(rows, ranges)
    firsts = {r[0]: r[1] for r in rows.groupBy(range_of(bounds)("place").alias("part")).agg(F.max("place")).collect()}  # a row for each range
    order = sorted(firsts, reverse=True)
    wanted_by = pd.DataFrame({"first": [firsts[p] for p in order], "part": [order[i - 1] for i in range(len(order))]})

    @F.pandas_udf("array<int>")
    def ranges_of(place: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, place.to_numpy(), side="left")
        also = dict(zip(wanted_by["first"], wanted_by["part"], strict=True))
        return pd.Series([[int(o)] if p not in also else [int(o), int(also[p])] for o, p in zip(own, place, strict=True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        for batch in batches:
            for part in text_groups(batch, "text"):
                ids, texts = part.column("doc_id"), part.column("text").to_pylist()
                guest = part.column("guest").to_pylist()
                if held:
                    ids, texts, guest = pa.concat_arrays([held[0], ids]), [held[1], *texts], [0, *guest]
                own = guest.index(1) if 1 in guest else len(guest) - 1
                if own:
                    yield work(ids[:own], texts[:own], texts[1:own + 1])
                if 1 in guest:
                    return
                held = ids[own:], texts[own]

    placed = rows.select("doc_id", "text", "place", F.posexplode(ranges_of("place")).alias("guest", "part"))
    return (
        placed.repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("guest", F.desc("place"), F.desc("text"))
        .select("doc_id", "text", "guest").mapInArrow(run, schema)
    )
