"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts, up to four bytes long, counted over the training documents. A
byte is predicted from its longest context. If it never followed there, the model pays for an escape
(method C: as likely as the context has different successors), excludes those successors, and tries
the context without its oldest byte; past the empty context all remaining bytes are equally likely.

The trie is never gathered in one place. Documents are cut into blocks by ranges of ids; each block
asks for just the contexts and words that it has, and gets their values back. Beside it runs a smoothed word model.

Defined cases: a null text is an empty one, of which only the end is predicted; without training
documents every byte costs the same; repeated rows get a row each; other columns are ignored,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.neighbours import range_bounds, range_of
from freightlake.llm.storage import saved
from freightlake.llm.words import batch_words, text_groups

ORDER = 4
BLOCK_BYTES, SLICE_BYTES = 16 << 20, 1 << 20
PAD, END = 0xFE, 0xFF  # two bytes that UTF-8 never uses
END_WORD = np.uint64(0x1D)
WORD = np.uint64(1 << 63)  # marks the hash of a word; keys of contexts are small positive numbers


def context_keys(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts and their ends with the ORDER bytes before it, as one number, and where each text starts."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    buf = np.frombuffer(b"".join(bytes([PAD]) * ORDER + r + bytes([END]) for r in raw), dtype=np.uint8)
    keys = np.zeros(max(len(buf) - ORDER, 0), dtype=np.int64)
    for i in range(ORDER + 1):
        keys <<= 8
        keys |= buf[i:len(buf) - ORDER + i]
    return keys[buf[ORDER:] != PAD], np.cumsum([0] + [len(r) + 1 for r in raw])


class Values:
    """Values by key, looked up in bulk: a table finds most keys at once and a sorted list the others."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]
        self.shift = np.uint64(64 - max(4, int(np.ceil(np.log2(len(keys) + 1))) + 2))
        self.table = np.zeros(1 << (64 - int(self.shift)), dtype=np.int32)
        self.table[self._slot(self.keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self.table[self._slot(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys, keys[missed])
        return self.values[at]


def trie_scores(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Log10 probability of the last byte of each key after the others.

    ``keys`` must hold all keys that share their last three bytes but one with any of them, those
    asked for having a count of 0 if training lacks them; ``pairs`` counts all pairs of bytes.
    """
    levels: list[tuple] = []  # from the longest context down: count of the byte, total and kinds of its context, context, all by key
    for length in range(ORDER, -1, -1):
        if length > 1:
            own, index = np.unique(keys & ((1 << 8 * (length + 1)) - 1), return_inverse=True)
            seen = np.bincount(index, counts)
            context, of = np.unique(own >> 8, return_inverse=True)
            total, kinds = np.bincount(of, seen), np.bincount(of, seen > 0)
            levels.append((seen[index], total[of][index], kinds[of][index], of[index], index))
        else:
            table = pairs if length else pairs.sum(axis=0, keepdims=True)
            context, last = (keys >> 8) & 0xFF if length else np.zeros(len(keys), np.int64), keys & 0xFF
            levels.append((table[context, last], table.sum(axis=1)[context], (table > 0).sum(axis=1)[context], context, context * 256 + last))
    score, open_, out_total, out_kinds = np.zeros(len(keys)), np.ones(len(keys), bool), np.zeros(len(keys)), np.zeros(len(keys))
    for place, (seen, total, kinds, context, successor) in enumerate(levels):
        total, kinds = total - out_total, kinds - out_kinds  # without what longer contexts have excluded
        hit, known = open_ & (seen > 0), total + kinds > 0
        score[hit] += np.log10(seen[hit] / (total + kinds)[hit])
        open_ = open_ & ~hit
        left = open_ & known
        score[left] += np.log10(kinds[left] / (total + kinds)[left])
        if place < ORDER:  # counts in the next shorter context of all bytes that followed here
            shorter = levels[place + 1][0]
            first = np.unique(successor, return_index=True)[1]
            first = first[seen[first] > 0]
            out_total = np.bincount(context[first], shorter[first], minlength=int(context.max(initial=0)) + 1)[context]
            out_kinds = levels[place][2]
        else:
            out_kinds = levels[place][2]
    score[open_] -= np.log10(256 - out_kinds[open_])
    return score


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts and words of each block, and how often its training documents have them."""
    held: dict[int, list] = {}
    for batch in batches:
        for part in text_groups(batch, "text", SLICE_BYTES):
            blocks = part.column("block").to_numpy()
            for block in np.unique(blocks).tolist():
                own = part.filter(pa.array(blocks == block))
                texts, train = own.column("text").to_pylist(), ~own.column("held_out").to_numpy(zero_copy_only=False)
                grams, starts = context_keys(texts)
                words, begins = batch_words(texts, lower=True)
                ends = np.full(len(texts), END_WORD)
                keys = np.r_[grams, (np.r_[words, ends] | WORD).view(np.int64)]
                weights = np.r_[np.repeat(train, np.diff(starts)), np.repeat(train, np.diff(begins)), train]
                held.setdefault(block, []).append(_summed(keys, weights))
        for block in [b for b, parts in held.items() if len(parts) > 16]:
            held[block] = [_summed(*map(np.concatenate, zip(*held[block], strict=True)))]
    for block, parts in held.items():
        keys, counts = _summed(*map(np.concatenate, zip(*parts, strict=True)))
        for at in range(0, len(keys), 100_000):
            some = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), block), pa.int32()), pa.array(some), pa.array(counts[at:at + 100_000])], ["block", "key", "n"])


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    own, index = np.unique(keys, return_inverse=True)
    return own, np.bincount(index, counts, minlength=len(own)).astype(np.int64)


def score_documents(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Scores of all documents by models of those whose crc32(doc_id as text) isn't divisible by ``folds``.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that training has),
    train_tokens, base_score (word model) and score (PPM), both log10 probabilities of the text.
    """
    place = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = range_bounds(documents.select(place.alias("place")), size // BLOCK_BYTES + 1)
    blocks = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)).alias("held_out"),
        range_of(bounds)(place).alias("block"))
    asked = saved(blocks.mapInArrow(_counts, "block int, key long, n long"), "ppm-counts")
    counts = asked.groupBy("key").agg(F.sum("n").alias("n"))
    grams, words = counts.where("key >= 0"), counts.where("key < 0 and n > 0")
    train_tokens, vocabulary = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = np.zeros((256, 256), dtype=np.int64)
    for pair, n in grams.groupBy(F.col("key").bitwiseAND(0xFFFF)).agg(F.sum("n")).collect():  # 65,536 rows at most
        pairs[pair >> 8, pair & 0xFF] = n

    def scores(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        return pa.table({"key": keys, "value": trie_scores(keys, table["n"].to_numpy(), pairs)})

    # Contexts that end in the same two bytes share every longer context, so they are scored together.
    ending = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(64)).alias("ending")
    values = grams.select("key", "n", ending).groupBy("ending").applyInArrow(scores, "key long, value double").union(
        words.select("key", F.col("n").cast("double")))
    answers = asked.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        key, value = known["key"].to_numpy(), known["value"].to_numpy()
        trie = Values(key[key >= 0], value[key >= 0])
        word_keys, word_counts = np.r_[key[key < 0], 0], np.r_[value[key < 0], 0.0]
        order = np.argsort(word_keys)
        word_keys, word_counts = word_keys[order], word_counts[order]
        out = []
        for batch in texts.to_batches():
            for part in text_groups(batch, "text", SLICE_BYTES):
                own = part.column("text").to_pylist()
                grams, starts = context_keys(own)
                words, begins = batch_words(own, lower=True)
                tokens = (np.insert(words, begins[1:], END_WORD) | WORD).view(np.int64)
                firsts = begins[:-1] + np.arange(len(own))
                at = np.minimum(np.searchsorted(word_keys, tokens), len(word_keys) - 1)
                times = np.where(word_keys[at] == tokens, word_counts[at], 0.0)
                logs = np.log10((times + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))
                out.append(pa.table({
                    "doc_id": part.column("doc_id"), "held_out": part.column("held_out"), "n_tokens": np.diff(begins) + 1,
                    "n_known": np.add.reduceat((times > 0).astype(np.int64), firsts), "train_tokens": np.full(len(own), train_tokens),
                    "base_score": np.add.reduceat(logs, firsts), "score": np.add.reduceat(trie[grams], starts[:-1]),
                }))
        return pa.concat_tables(out)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
