"""Quality rules with a ledger of failure bits.

Every rule is evaluated once on a document. The ledger keeps the measurements and a number whose bit
``i`` is set if rule ``i`` failed. Policies are named, versioned choices of rules: their verdicts,
and what each rule removes that no other does, follow from the ledger's bits without reading a
text again. Everything runs on Spark's own functions, within the row, so no text is shuffled.

Windows of words are told apart by 64-bit hashes; two different windows of one text of 20,000 words
share a hash with a chance of about one in 10**11.

Defined cases: a null text is an empty one and has no words; repeated documents get a row each; other
columns are ignored, whatever their names. A text takes memory of some 20 times its size while its
windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5


def _let(value: Column, work: Callable[[Column], Column]) -> Column:
    """``work`` of a value that is worked out once, also where ``work`` uses it inside other lambdas."""
    return F.get(F.transform(F.array(value), work), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Number of words in windows that a text has twice or more."""
    windows = _let(F.transform(words, lambda word: F.xxhash64(word)), lambda own: F.transform(
        F.slice(own, 1, F.size(own) - WINDOW + 1), lambda first, i: F.xxhash64(first, *[F.get(own, i + k) for k in range(1, WINDOW)])))

    def covered(starts: Column) -> Column:
        widths = F.transform(starts, lambda s, i: F.least(F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(widths, F.lit(0), lambda total, n: total + n)

    def repeated(ordered: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(ordered, i)["hash"] == w["hash"], F.lit(False))
        return F.transform(F.filter(ordered, lambda w, i: same(w, i + 1) | same(w, F.when(i > 0, i - 1))), lambda w: w["start"])

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        some = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(some, _let(F.sort_array(_let(ordered, repeated)), covered)).otherwise(0)

    return F.when(F.size(words) >= WINDOW, _let(windows, count)).otherwise(0)


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the measurements that the rules need, one row per document."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    line_counts = _let(lines, lambda own: F.struct(F.size(own).alias("all"), F.size(F.array_distinct(own)).alias("distinct")))
    word_counts = _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda words: F.struct(
        F.size(words).alias("all"), _repeated_words(words).alias("repeated")))
    measured = documents.select(
        "doc_id", word_counts.alias("words"), line_counts.alias("lines"),
        (F.length(text) - F.regexp_count(text, F.lit(SPACE))).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.col("words.all"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"), "n_capitals": F.col("n_capitals"),
        "n_lines": F.col("lines.all"), "n_dup_lines": F.col("lines.all") - F.col("lines.distinct"), "n_repeat_words": F.col("words.repeated"),
    }
    return measured.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


@dataclass(frozen=True)
class Rule:
    """A condition on the measurements, as SQL, under which a document fails."""

    name: str
    fails: str


# A rule's place is its bit in stored ledgers: add new rules at the end and keep old ones.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_words", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("capitals", "2 * n_capitals > word_chars"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    name: str
    version: int
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        places = {r.name: i for i, r in enumerate(rules)}
        return sum(1 << places[name] for name in set(self.rules))


BASE = Policy("base", 1, ("few_words", "repeated_words"))
PROSE = Policy("prose", 1, tuple(r.name for r in RULES))


def rule_ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measurements of each document and ``failures``, the bits of the rules that it fails."""
    bits = [F.when(F.expr(f"({rule.fails})"), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(rules)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(documents).withColumn("failures", failures)


def rejected(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """Whether a ledger's row fails a rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) != 0


def ablations(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, PROSE), rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of each policy removes: policy, version, rule, n_failed, n_only and n_rejected.

    ``n_failed`` documents fail the rule, ``n_only`` of them no other rule of the policy, so they
    would stay without it; ``n_rejected`` fail any. The ledger is counted once by its bits; policies
    are compared over the distinct sets of failures only.
    """
    sets = ledger.groupBy("failures").agg(F.count("*").alias("n"))
    choices = [F.struct(F.lit(p.name).alias("policy"), F.lit(p.version).alias("version"), F.lit(r.name).alias("rule"),
                        F.lit(1 << i).cast("long").alias("bit"), F.lit(p.mask(rules)).cast("long").alias("mask"))
               for p in policies for i, r in enumerate(rules) if r.name in p.rules]
    failed = F.col("failures").bitwiseAND(F.col("mask"))
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0)).alias
    return (
        sets.select("failures", "n", F.inline(F.array(*choices)))
        .groupBy("policy", "version", "rule")
        .agg(total(failed.bitwiseAND(F.col("bit")) != 0)("n_failed"), total(failed == F.col("bit"))("n_only"), total(failed != 0)("n_rejected"))
    )
