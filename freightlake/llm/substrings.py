"""Removal of long passages that an earlier document has too.

Runs of 12 words are the edges of a De Bruijn graph over the corpus. Of each window of 50 words only
the edge with the least hash is an anchor, so equal windows have equal anchors and about one word in
twenty starts one. Anchors that occur in several documents are joined back to where they occur, and
neighbouring ones compact into the stretches of a document that may repeat. There every window is
verified: its 128-bit hash and coordinates meet those of its other occurrences, and the windows that
also start in a document with a smaller doc_id compact into the spans to remove.

Defined cases: null texts have no words; texts under 50 words stay whole; documents without an id
are neither searched nor changed; a passage repeated only inside one document stays; other columns
are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlake.llm.words import batch_words, mix, run_hashes, text_groups

WINDOW, EDGE = 50, 12


def anchors(words: np.ndarray) -> np.ndarray:
    """For every window of a text the position of its anchor."""
    edges = run_hashes(words, EDGE)
    width = WINDOW - EDGE + 1
    if len(edges) < width:
        return np.empty(0, dtype=np.int64)
    return np.lib.stride_tricks.sliding_window_view(edges, width).argmin(axis=1) + np.arange(len(edges) - width + 1)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_groups(batch, "text"):
            words, begins = batch_words(part.column("text").to_pylist(), lower=False)
            ids, places, edges = [], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), begins, begins[1:], strict=False):
                own = np.unique(anchors(words[a:b]))
                ids += [doc_id] * len(own)
                places.append(own)
                if len(own):
                    edges.append(run_hashes(words[a:b], EDGE)[own])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(edges).view(np.int64)), pa.array(ids, pa.int64()), pa.array(np.concatenate(places), pa.int32())], ["edge", "doc_id", "place"])


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows at repeated anchors. Those that an earlier document of the same batch has are settled here, as spans.

    All others go on, also those that the same document has again: an earlier document may be in another batch.
    """
    for batch in batches:
        for part in text_groups(batch, "text"):
            part = part.take(pa.array(np.argsort(part.column("doc_id").to_numpy(), kind="stable")))
            words, begins = batch_words(part.column("text").to_pylist(), lower=False)
            keys, others, starts, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
            for places, a, b in zip(part.column("places").to_pylist(), begins, begins[1:], strict=False):
                anchor = anchors(words[a:b])
                repeated = np.zeros(b - a + 1, dtype=bool)
                repeated[[p for p in places if p < b - a]] = True
                at = np.flatnonzero(repeated[anchor])
                sizes.append(len(at))
                if len(at):
                    keys.append(run_hashes(words[a:b], WINDOW, 0)[at])
                    others.append(run_hashes(words[a:b], WINDOW, 1)[at])
                    starts.append(at)
            key, other, start = np.concatenate(keys), np.concatenate(others), np.concatenate(starts)
            doc = np.repeat(part.column("doc_id").to_numpy(), sizes)
            order = np.argsort(key, kind="stable")
            fresh = np.r_[True, (key[order][1:] != key[order][:-1]) | (other[order][1:] != other[order][:-1])][:len(order)]
            first = np.empty(len(order), dtype=np.int64)
            first[order] = order[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
            settled = doc[first] < doc
            left = ~settled
            # Neighbouring settled windows are one span, under a key of its own.
            s = np.flatnonzero(settled)
            head = np.r_[True, (doc[s][1:] != doc[s][:-1]) | (start[s][1:] != start[s][:-1] + 1)][:len(s)]
            last = np.r_[np.flatnonzero(head)[1:], len(s)] - 1 if len(s) else np.empty(0, np.int64)
            heads = s[head]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.r_[key[left], mix(doc[heads].view(np.uint64) + (start[heads].view(np.uint64) << np.uint64(40)))].view(np.int64)),
                pa.array(np.r_[other[left], np.zeros(len(heads), np.uint64)].view(np.int64)),
                pa.array(np.r_[doc[left], doc[heads]]),
                pa.array(np.r_[start[left], start[heads]], pa.int32()), pa.array(np.r_[start[left], start[s[last]]], pa.int32()),
                pa.array(np.r_[np.zeros(left.sum(), bool), np.ones(len(heads), bool)]),
            ], ["key", "other", "doc_id", "start", "last", "settled"])


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_groups(batch, "text"):
            n_words, n_removed, texts = [], [], []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
                words = (text or "").encode("utf-8").split()
                n_words.append(len(words))
                kept, at = [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    kept += words[at:span["start"]] if span["start"] > at else []
                    at = max(at, min(span["last"] + WINDOW, len(words)))
                kept += words[at:]
                n_removed.append(len(words) - len(kept))
                texts.append(b" ".join(kept).decode())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and kept (the words that stay, joined by one space) of every document.

    A word goes if it lies in a window of 50 words that also starts in a document with a smaller
    doc_id. Windows are judged on the input, not on what is left of it.
    """
    every = documents.select("doc_id", "text")
    if dict(every.dtypes)["doc_id"] != "bigint":
        every = every.withColumn("doc_id", F.col("doc_id").cast("long"))
    texts = every.where("doc_id is not null")  # joined twice in the same way, so that they are shuffled once
    found = texts.mapInArrow(_anchor_rows, "edge long, doc_id long, place int")
    repeated = found.groupBy("edge").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").select(F.col("edge").alias("known"))
    stretches = found.join(repeated, F.col("edge") == F.col("known")).groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list("place").alias("places"))
    windows = texts.join(stretches, F.col("doc_id") == F.col("owner")).select("doc_id", "text", "places").mapInArrow(
        _window_rows, "key long, other long, doc_id long, start int, last int, settled boolean")
    earliest = windows.withColumn("earliest", F.min("doc_id").over(Window.partitionBy("key", "other")))
    spans = (
        earliest.where("settled or earliest < doc_id").groupBy(F.col("doc_id").alias("owner"))
        .agg(F.collect_list(F.struct("start", "last")).alias("spans"))
    )
    unsearched = every.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<start: int, last: int>>"))
    return texts.join(spans, F.col("doc_id") == F.col("owner"), "left").select("doc_id", "text", "spans").union(unsearched).mapInArrow(
        _keep_words, "doc_id long, n_words long, n_removed long, kept string")
