"""Quality classifier: random-indexing word vectors, pooled per document, and a small network.

Every term has a sparse random index vector. A term's word vector is the sum of the index vectors of
the terms around it and its own; rare words share the vector of their shape (letters, capitals,
digits and signs in their places), so made-up words still say what kind of text they stand in. A
document is the mean of its word vectors, over all words and over distinct ones, with the shares of
distinct words, word pairs and lines. A network of two layers turns that into a probability, whose
temperature is fitted on labelled documents that the network hasn't seen.

The model is fitted on a bounded sample of labelled documents (``SAMPLE`` of them, none over
``SAMPLE_BYTES``) and scoring reads all texts whole, without a shuffle.

Defined cases: null and empty texts get the score of a text without words; without labelled
documents every score is 0.5; rows without a quality label aren't learned from.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightlake.llm.words import mix, word_hashes

SAMPLE, SAMPLE_BYTES = 5000, 1 << 16
TERMS, WIDTH, NONZERO, AROUND = 20_000, 64, 8, 2
HIDDEN, EPOCHS = 24, 300
LEAST_SCORE = 0.3
_SHAPES = bytes(
    c if c in b" \t\n\r\x0b\x0c" else ord("A") if 65 <= c <= 90 else ord("0") if 48 <= c <= 57 else ord("a") if 97 <= c <= 122 or c > 127 else c
    for c in range(256))


@dataclass(frozen=True)
class Model:
    keys: np.ndarray  # sorted hashes of known words and shapes
    vectors: np.ndarray  # their vectors, and last that of unknown terms
    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _find_terms(words: np.ndarray, shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found = _find(keys, words)
    return np.where(found == len(keys), _find(keys, shapes), found)


def _terms(data: bytes, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Known terms of a text, by number, and the hashes of its words."""
    words, shapes = word_hashes(data)[1], mix(word_hashes(data.translate(_SHAPES))[1] + np.uint64(1))
    return _find_terms(words, shapes, keys), words


def _distinct(values: np.ndarray) -> float:
    return len(np.unique(values)) / max(len(values), 1)


def _pool(text: str | None, keys: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    data = (text or "").encode("utf-8", "surrogatepass")
    terms, words = _terms(data, keys)
    out = np.zeros(2 * WIDTH + 4)
    if len(terms):
        out[:WIDTH] = np.bincount(terms, minlength=len(vectors)) @ vectors / len(terms) if len(terms) > len(vectors) else vectors[terms].mean(axis=0)
        first = np.unique(words, return_index=True)[1]
        out[WIDTH:2 * WIDTH] = vectors[terms[first]].mean(axis=0)
        lines = data.split(b"\n")
        out[2 * WIDTH:] = len(first) / len(terms), _distinct(words[1:] + mix(words[:-1])), len(set(lines)) / len(lines), np.log1p(len(terms)) / 10
    return out


def word_vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and shapes of the texts, by hash, and their vectors."""
    words, shapes = [], []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        words.append(word_hashes(data)[1])
        shapes.append(mix(word_hashes(data.translate(_SHAPES))[1] + np.uint64(1)))
    found, times = np.unique(np.concatenate([*words, *shapes]), return_counts=True)
    keys = np.sort(found[np.argsort(-times, kind="stable")[:TERMS]][: max(1, int((times > 2).sum()))])
    draw = np.random.Generator(np.random.PCG64(3))
    index = np.zeros((len(keys) + 1, WIDTH), dtype=np.float32)
    for row in index:
        row[draw.choice(WIDTH, NONZERO, replace=False)] = draw.choice([-1, 1], NONZERO)
    sums = np.zeros((len(keys) + 1, WIDTH))
    terms = np.concatenate([np.r_[_find_terms(w, s, keys), [-1] * AROUND] for w, s in zip(words, shapes, strict=True)]).astype(np.int64)
    for step in range(1, AROUND + 1):
        a, b = terms[:-step], terms[step:]
        both = (a >= 0) & (b >= 0)
        for own, other in ((a[both], b[both]), (b[both], a[both])):
            for d in range(WIDTH):
                sums[:, d] += np.bincount(own, index[other, d], minlength=len(sums))
    unit = lambda m: m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 1e-9)
    return keys, unit(unit(sums) + unit(index)).astype(np.float32)


def _network(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ layers[0] + layers[1])
    return hidden, hidden @ layers[2] + layers[3]


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(texts: list[str], labels: np.ndarray) -> Model | None:
    """Fit on texts and their labels (0 or 1); a fifth of them sets the temperature."""
    if not len(texts):
        return None
    keys, vectors = word_vectors(texts)
    pooled = np.array([_pool(t, keys, vectors) for t in texts])
    mean, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    x, y = (pooled - mean) / spread, np.asarray(labels, dtype=float)
    aside = np.arange(len(x)) % 5 == 0 if len(x) >= 20 else np.zeros(len(x), bool)
    draw = np.random.Generator(np.random.PCG64(11))
    layers = [draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    momentum, scale = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    own, target = x[~aside], y[~aside]
    for step in range(1, EPOCHS + 1):
        hidden, logits = _network(own, tuple(layers))
        error = (_probability(logits) - target) / len(own)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [own.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2], error.sum()]
        for i, slope in enumerate(slopes):  # Adam
            momentum[i] = 0.9 * momentum[i] + 0.1 * slope
            scale[i] = 0.999 * scale[i] + 0.001 * slope**2
            layers[i] = layers[i] - 0.01 * (momentum[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.999**step)) + 1e-8)
    checked = aside if aside.any() else ~aside
    logits, truth = _network(x[checked], tuple(layers))[1], y[checked]
    loss = lambda t: -np.mean(np.log(np.where(truth == 1, _probability(logits / t), 1 - _probability(logits / t)) + 1e-12))
    return Model(keys, vectors, mean, spread, tuple(layers), float(min(np.geomspace(0.5, 8, 40), key=loss)))


def learn_quality(documents: DataFrame, labels: DataFrame, folds: int = 5) -> Model | None:
    """Fit on a sample of the labelled documents whose crc32(doc_id as text) isn't divisible by ``folds``."""
    sample = (
        labels.select(F.col("doc_id").alias("labelled"), F.col("quality").cast("int").alias("quality"))
        .where(F.col("quality").isin(0, 1) & (F.crc32(F.col("labelled").cast("string")) % folds != 0))
        .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE)
    )
    rows = (  # the sample has SAMPLE ids at most
        documents.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
        .join(F.broadcast(sample), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "quality").collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit([r["text"] for r in rows], np.array([r["quality"] for r in rows]))


def quality_score(documents: DataFrame, model: Model | None) -> Callable[[Column], Column]:
    """A function of the text that gives the probability of good quality."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        pooled = np.array([_pool(t, model.keys, model.vectors) for t in texts]).reshape(len(texts), -1)
        return pd.Series(_probability(_network((pooled - model.mean) / model.spread, model.layers)[1] / model.temperature))

    return score


def classify(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, score and predicted (1 for a score of at least LEAST_SCORE) of every document."""
    score = quality_score(documents, learn_quality(documents, labels, folds))
    return documents.select(
        "doc_id", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False)).alias("held_out"), score(F.col("text")).alias("score"),
    ).withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    score = quality_score(documents, learn_quality(documents, labels))
    return documents.where(score(documents["text"]) >= LEAST_SCORE)
