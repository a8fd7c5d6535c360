"""Secret scans over a ledger of content-addressed blobs.

A text is addressed by the SHA-256 of its content, so every version of every document that holds
the same text is one blob. The ledger, an append-only Parquet table in a folder shared by the
cluster, has a row for each blob and set of rule versions that were scanned, with the spans found.
A scan reads only blobs that lack some rule version, and findings reach the documents by a join on
the content address. Everything runs on Spark's own functions.

Defined cases: a null text is an empty one; repeated documents get a row each; other columns are
ignored, whatever their names. Positions count code points and ends are exclusive.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.session import shared_dir


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A run of characters is matched from its start and whole, so its least length can stand in the
# pattern. That does not hold for assignments, where a short value still uses up its text.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<start: long, place: int, kind: string, end: long>>"


def address(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def new_ledger(spark: SparkSession) -> str:
    """An empty ledger in a new folder of the cluster's shared storage."""
    path = f"{shared_dir(spark)}/secret-ledger-{uuid.uuid4().hex}"
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(path)
    return path


def shared_ledger(spark: SparkSession) -> str:
    """The ledger that all runs on this cluster share, so that a text is scanned once however often it returns."""
    path = f"{(spark.conf.get('spark.checkpoint.dir', None) or shared_dir(spark)).rstrip('/')}/secret-ledger"
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(path)
    return path


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def _matches(text: Column, place: int, rule: Rule) -> Column:
    """Per match: its rule, its number, the length of the text between it and the last one, its own, and if it counts."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )
    rows = F.transform(F.filter(found, lambda m: m["length"].isNotNull()), lambda m, i: F.struct(
        F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), i.alias("number"),
        m["gap"].alias("gap"), m["length"].alias("length"), (m["value"] >= rule.least).alias("counts")))
    return F.when(text.rlike(rule.pattern), rows)


def scan_new_blobs(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of the documents' texts and append it in one write."""
    spark = documents.sparkSession
    seen = read_ledger(spark, ledger).select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    every = F.array(*[F.lit(r.key) for r in rules])
    blobs = (
        documents.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("blob").agg(F.first("text").alias("text"))
        .join(seen, "blob", "left")
        .withColumn("rules", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("rules") > 0)
    )
    due = [F.when(F.array_contains("rules", r.key), _matches(F.col("text"), i, r)) for i, r in enumerate(rules)]
    none = F.array().cast("array<struct<place: int, kind: string, number: int, gap: int, length: int, counts: boolean>>")
    matches = blobs.select("blob", "rules", F.explode_outer(F.concat(*[F.coalesce(m, none) for m in due])).alias("m")).select("blob", "rules", "m.*")
    so_far = Window.partitionBy("blob", "place").orderBy("number")
    span = F.when(F.col("counts"), F.struct((F.col("end") - F.col("length")).alias("start"), "place", "kind", "end"))
    (
        matches.withColumn("end", F.sum(F.col("gap").cast("long") + F.col("length")).over(so_far))
        .groupBy("blob").agg(F.first("rules").alias("rules"), F.sort_array(F.collect_list(span)).alias("spans"))
        .write.mode("append").parquet(ledger)
    )


def secret_spans(documents: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of each document by start, then rule: doc_id, spans (start, place, kind, end).

    Without a ledger the shared one is used.
    """
    spark = documents.sparkSession
    ledger = ledger or shared_ledger(spark)
    scan_new_blobs(documents, ledger, rules)
    paths = documents.select("doc_id", address(F.col("text")).alias("blob"))
    return paths.join(_current_findings(spark, ledger, rules), "blob", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast("array<struct<start: long, place: int, kind: string, end: long>>")).alias("spans"))


def _current_findings(spark: SparkSession, ledger: str, rules: tuple[Rule, ...]) -> DataFrame:
    """Blobs with findings under the given rule versions, one row each."""
    wanted = F.array(*[F.lit(r.key) for r in rules])
    places = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    kinds = F.transform(F.array_intersect("rules", wanted), lambda k: F.substring_index(k, "@", 1))
    return (
        read_ledger(spark, ledger)
        .select("blob", F.explode(F.filter("spans", lambda s: F.array_contains(kinds, s["kind"]))).alias("s"))
        .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct(
            F.col("s.start").alias("start"), places[F.col("s.kind")].alias("place"), F.col("s.kind").alias("kind"), F.col("s.end").alias("end")))).alias("spans"))
    )


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _masked(text: Column, rule: Rule, marker: str) -> Column:
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    return F.array_join(F.transform(pieces, lambda p: F.concat(
        p["gap"], F.when(F.length(p["value"]) >= rule.least, F.lit(marker)).otherwise(F.coalesce(p["match"], F.lit(""))))), "")


def _merged(spans: Column) -> Column:
    """Spans, in order, with those that overlap joined into one."""
    none = F.array().cast("array<struct<start: long, end: long>>")

    def add(found: Column, span: Column) -> Column:
        last = F.try_element_at(found, F.lit(-1))
        own = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(found) == 0) | (last["end"] <= span["start"])
        return F.when(apart, F.concat(found, F.array(own))).otherwise(F.concat(F.slice(found, 1, F.size(found) - 1), F.array(joined)))

    return F.aggregate(spans, none, add)


def _covered(text: Column, spans: Column, marker: str) -> Column:
    """The text with a marker in place of each span; spans are in order and don't overlap."""
    before = lambda i: F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
    part = lambda start, length: F.substr(text, (start + 1).cast("int"), length.cast("int"))
    pieces = F.transform(spans, lambda s, i: F.concat(part(before(i), s["start"] - before(i)), F.lit(marker)))
    end = F.element_at(spans, -1)["end"]
    return F.concat(F.array_join(pieces, ""), part(end, F.length(text) - end))


def redact_secrets(documents: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, marker: str = "<secret>") -> DataFrame:
    """The documents with every found secret replaced by ``marker``; texts without one are untouched.

    Findings that overlap are replaced as one. The columns of the input are returned, ``n_chars``
    following the text where there is one.
    """
    spark = documents.sparkSession
    ledger = ledger or shared_ledger(spark)
    scan_new_blobs(documents, ledger, rules)
    dirty = _current_findings(spark, ledger, rules).select("blob", _merged(F.col("spans")).alias("found"), F.size("spans").alias("n"))
    text = F.col("row.text")
    for rule in rules:  # quicker than cutting the text at each span, and the same while no findings overlap
        text = _masked(text, rule, marker)
    overlap = F.size("found") < F.col("n")
    text = F.when(overlap, _covered(F.col("row.text"), F.col("found"), marker)).otherwise(text)
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), address(F.col("text")).alias("blob"))
    masked = rows.join(dirty, "blob", "left").select("row", F.when(F.col("found").isNotNull(), text).otherwise(F.col("row.text")).alias("masked"))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.col("masked").eqNullSafe(F.col("row.text")), F.col("row.n_chars"))
               .otherwise(F.length("masked").cast("long"))} if "n_chars" in documents.columns else {"text": F.col("masked")}
    return masked.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in documents.columns])
