"""The operators of this subpackage applied to the tables of one folder, one function per result."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm import bpe, centroids, chat, divergence, embeddings, minhash, mixing, quality, rules, scoring, secrets, simhash, substrings
from freightlake.llm.neighbours import with_next_document
from freightlake.llm.storage import saved


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document, at most three times its size."""
    return mixing.plan_mixture(_documents(spark, sf_dir)).select("doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in each document: counts by kind, all spans, and a digest of them."""
    found = secrets.secret_spans(_documents(spark, sf_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    spans = secrets.span_text(F.col("spans"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of each document under the byte-level vocabulary in TOKENIZER_DIR, with digests of the ids and of what they decode to."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return bpe.encode_documents(_documents(spark, sf_dir), ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def edit_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How alike the fingerprints are of each document, of an edited copy, and of the next document.

    The edited copy has its last half replaced by the beginning of the next document in descending
    order of doc_id, so its likeness shows how well fingerprints tell edits from other texts.
    """

    def compare(ids: pa.Array, texts: list[str], following: list[str]) -> pa.RecordBatch:
        edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, following, strict=True)]
        chain = simhash.fingerprints([*texts, following[-1]])  # each text follows the one before it
        changed = simhash.fingerprints(edited)
        own = chain[:-1]
        return pa.RecordBatch.from_arrays([
            ids, pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([p.tobytes().hex() for p in own]), pa.array([p.tobytes().hex() for p in changed]),
            pa.array(simhash.likeness(own, changed)), pa.array(simhash.likeness(own, chain[1:])),
        ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_document(
        _documents(spark, sf_dir), compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicates of each document by its runs of five words, and the one document kept of each component."""
    return minhash.near_duplicates(_documents(spark, sf_dir))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage too, and a digest of the rest."""
    return substrings.remove_repeated_passages(_documents(spark, sf_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links of each vector to others of its label at a cosine of 0.98 or more, and the one vector kept of each component."""
    return embeddings.link_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of each document under a byte model and a word model learned from nine tenths of the documents."""
    return scoring.score_documents(_documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from labelled documents outside the held-out fifth."""
    return quality.classify(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def formatted_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conversations with their roles repaired at the least cost, rendered for training."""
    return chat.format_conversations(spark.read.parquet(f"{sf_dir}/conversations.parquet"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and failed rules of each document, and whether the policy for prose keeps it."""
    ledger = saved(rules.rule_ledger(_documents(spark, sf_dir)), "rule-ledger")
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", rules.rejected(rules.BASE).alias("base_failed"),
                         (~rules.rejected(rules.PROSE)).alias("kept"), "n_lines", "n_capitals", "failures")


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nearest of 40 centroids of each embedding after five rounds of k-means, with distances and inertia."""
    return centroids.with_inertia(*centroids.cluster_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source is from every other of its language, and the terms that set it apart most."""
    return divergence.audit_sources(_documents(spark, sf_dir))
