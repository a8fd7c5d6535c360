"""Layer jobs: mirror the sources, build the cleaned layer and the star schema, run the
acceptance suites, publish to the warehouse, and the scheduled refresh of them all.

Each job writes a new run of its layer and publishes it only after its own checks
pass (see :mod:`freightlake.sources.lake`). Only counts and verdict rows come back to
the driver.
"""

from __future__ import annotations

import hashlib
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from freightlake.operators import checks as V
from freightlake.operators import conform as C
from freightlake.operators import kpis as K
from freightlake.operators.addresses import resolve_destinations
from freightlake.operators.deliveries import delivery_periods
from freightlake.operators.dimensions import dim_vehicle
from freightlake.plans.reports import key_resolution_checks
from freightlake.plans.star import DIMENSIONS, FACTS, Cleaned, Star
from freightlake.session import shared_dir
from freightlake.settings import DEFAULT, Settings
from freightlake.sources import lake as L
from freightlake.sources.schemas import SOURCE_TABLES
from freightlake.sources.tables import read_table
from freightlake.sources.warehouse import ParquetWarehouse, in_years
from freightlake.streaming.incremental import DailyMirror, DeliveryCurrent, replay_delivery_feed

RAW, CLEAN, GOLD = "raw", "clean", "gold"


class StageFailed(RuntimeError):
    """A stage's own checks did not pass; its run was not published."""


def lake_root(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> str:
    """Lake folder for one source: the given one, or a folder under the shared
    checkpoint location keyed by the source folder."""
    if lake_dir:
        return lake_dir
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/freightlake/{key}"


def published_table(frame: DataFrame, source_dir: str, lake_dir: str | None, name: str, partition: str) -> DataFrame:
    """The frame as a newly published table of the lake, which replaces the one before it."""
    spark = frame.sparkSession
    root, run_id = lake_root(spark, source_dir, lake_dir), L.new_run_id()
    L.write_observed(frame, L.run_path(root, name, run_id, name), partition_col=partition)
    L.publish(spark, root, name, run_id, [name], {name: frame.schema})
    return L.read_run(spark, root, name, run_id, name, frame.schema)


def _now() -> datetime:
    return datetime.now(timezone.utc)


# ------------------------------------------------------------------ raw layer

def mirror_sources(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                   parallelism: int = 4) -> DataFrame:
    """Mirror the twelve source tables into a new raw run with lineage columns.

    Source rows are counted by an observation on the write itself (no second scan);
    lake rows by reading the written files back. Any mismatch fails the run before it
    is published. Returns (table, source_rows, lake_rows, matched).
    """
    root = lake_root(spark, source_dir, lake_dir)
    run_id, started = L.new_run_id(), time.time()
    instant = _now().replace(tzinfo=None)

    def mirror_one(name: str) -> tuple[str, int, int]:
        obs = Observation(f"mirror_{name}_{run_id}")
        src = L.stamp_lineage(read_table(spark, source_dir, name), name, instant)
        path = L.run_path(root, RAW, run_id, name)
        lake_rows = L.write_table(src.observe(obs, F.count(F.lit(1)).alias("rows")), path)
        return name, int(obs.get["rows"]), lake_rows

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(mirror_one, SOURCE_TABLES))
    rows = [(n, s, w, s == w) for n, s, w in counts]
    ok = all(r[3] for r in rows)
    if ok:
        L.publish(spark, root, RAW, run_id, list(SOURCE_TABLES))
    L.append_manifest(spark, root, "mirror", {
        "run_id": run_id, "started_at": instant, "seconds": round(time.time() - started, 3),
        "counts": {n: {"source": s, "lake": w} for n, s, w, _ in rows}, "passed": ok})
    if not ok:
        raise StageFailed(f"mirror {run_id}: count mismatch {[r for r in rows if not r[3]]}")
    return spark.createDataFrame(rows, "table string, source_rows bigint, lake_rows bigint, "
                                       "matched boolean")


def stored_layer(spark: SparkSession, root: str, layer: str) -> dict[str, DataFrame] | None:
    """Tables of the current run of a layer, or None before its first."""
    cur = L.current_run(spark, root, layer)
    if cur is None:
        return None
    run_id, tables = cur
    schemas = L.published_schemas(spark, root, layer)
    return {t: L.read_run(spark, root, layer, run_id, t, schemas.get(t)) for t in tables}


def raw_layer(spark: SparkSession, source_dir: str, lake_dir: str | None = None
              ) -> dict[str, DataFrame]:
    root = lake_root(spark, source_dir, lake_dir)
    layer = stored_layer(spark, root, RAW)
    if layer is None:
        mirror_sources(spark, source_dir, lake_dir)
        layer = stored_layer(spark, root, RAW)
    return layer


# ------------------------------------------------------------------ cleaned layer

def conform_silver(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                   expected: dict[str, int] | None = None,
                   settings: Settings = DEFAULT, parallelism: int = 8) -> DataFrame:
    """Build the cleaned layer from the current raw run and audit every rule.

    Tables are written to a new, unpublished run; each rule's measure is taken from the
    written tables and compared with its optional expected value; the run is published
    only when every rule passes. Returns (rule, table, measure, expected, passed).
    """
    root = lake_root(spark, source_dir, lake_dir)
    raw = raw_layer(spark, source_dir, lake_dir)
    run_id, started = L.new_run_id(), time.time()
    dead = C.dead_columns(raw["sku"])
    cleaned = C.conform_tables(raw, settings, dead)

    # Row-level rule measures are observed on the writes; the distinct-item measure of
    # the ledger rule needs its own aggregate over the written table.
    observed_measures = {
        table: (rule, measure()) for rule, (table, measure) in C.RULE_MEASURES.items()
        if rule != "flag_unreconciled_ledger"}

    def write_one(name: str) -> tuple[str, int, dict]:
        extra = {"m": observed_measures[name][1]} if name in observed_measures else None
        got = L.write_observed(cleaned[name], L.run_path(root, CLEAN, run_id, name), extra)
        return name, raw[name].count(), got

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        sizes = list(pool.map(write_one, cleaned))
    counts = {n: int(g["rows"]) for n, _, g in sizes}
    lost = {n: (r, int(g["rows"])) for n, r, g in sizes}
    measures = [(observed_measures[n][0], n, int(g["m"])) for n, _, g in sizes
                if n in observed_measures]
    moves = L.read_run(spark, root, CLEAN, run_id, "stock_move")
    ledger_rule = C.RULE_MEASURES["flag_unreconciled_ledger"]
    measures.append(("flag_unreconciled_ledger", "stock_move",
                     int(moves.agg(ledger_rule[1]().alias("m")).first()["m"])))
    order = list(C.RULE_MEASURES)
    measures.sort(key=lambda m: order.index(m[0]))
    measures.append(("drop_dead_columns", "sku", len(dead)))
    expected = expected or {}
    rows = [(r, t, m, expected.get(r), expected.get(r) is None or expected.get(r) == m)
            for r, t, m in measures]
    kept = all(a == b for a, b in lost.values())
    ok = kept and all(r[4] for r in rows)
    if ok:
        L.publish(spark, root, CLEAN, run_id, list(cleaned))
    L.append_manifest(spark, root, "conform", {
        "run_id": run_id, "seconds": round(time.time() - started, 3), "rows": counts,
        "rows_kept": kept, "measures": {r[0]: r[2] for r in rows}, "dead_columns": dead,
        "passed": ok})
    if not ok:
        raise StageFailed(f"conform {run_id}: rules {[r for r in rows if not r[4]]}, kept={kept}")
    return spark.createDataFrame(rows, "rule string, table string, measure bigint, "
                                       "expected bigint, passed boolean")


def clean_layer(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                settings: Settings = DEFAULT) -> Cleaned:
    root = lake_root(spark, source_dir, lake_dir)
    layer = stored_layer(spark, root, CLEAN)
    if layer is None:
        conform_silver(spark, source_dir, lake_dir, settings=settings)
        layer = stored_layer(spark, root, CLEAN)
    return Cleaned(layer, settings, already_clean=True)


# ------------------------------------------------------------------ star schema

def build_gold(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
               settings: Settings = DEFAULT, parallelism: int = 8) -> DataFrame:
    """Write every dimension and fact of the star schema as a new gold run.

    Dimensions are written first and the facts use the written vehicle dimension; the
    per-order shipping roll-up feeds three facts, so it is persisted for the build.
    Independent tables are written by concurrent jobs so that small tables do not
    wait on each other.
    Facts are partitioned by year; a new run replaces the whole fact, so stale years
    disappear from the published layer. Returns (table, kind, rows, partitions).
    """
    root = lake_root(spark, source_dir, lake_dir)
    star = Star(spark, clean_layer(spark, source_dir, lake_dir, settings))
    run_id, started = L.new_run_id(), time.time()
    earlier = stored_layer(spark, root, GOLD)
    if earlier:  # fact years published before keep pointing at the same vehicle types
        star.__dict__["dim_vehicle"] = dim_vehicle(star.c["manifest_order"], earlier["dim_vehicle"])

    def write_dim(name: str) -> tuple:
        got = L.write_observed(getattr(star, name), L.run_path(root, GOLD, run_id, name))
        return name, "dimension", int(got["rows"]), None

    def write_fact(name: str) -> tuple:
        got = L.write_observed(getattr(star, name), L.run_path(root, GOLD, run_id, name),
                               partition_col="year")
        return name, "fact", int(got["rows"]), int(got["partitions"])

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        out = list(pool.map(write_dim, DIMENSIONS))
    star.__dict__["dim_vehicle"] = L.read_run(spark, root, GOLD, run_id, "dim_vehicle")
    shipping = star.shipping.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            out += list(pool.map(write_fact, FACTS))
    finally:
        shipping.unpersist()
    L.publish(spark, root, GOLD, run_id, [r[0] for r in out],
              {r[0]: getattr(star, r[0]).schema for r in out})
    L.append_manifest(spark, root, "gold", {
        "run_id": run_id, "seconds": round(time.time() - started, 3),
        "tables": {r[0]: {"rows": r[2], "partitions": r[3]} for r in out}})
    return spark.createDataFrame(out, "table string, kind string, rows bigint, partitions int")


def gold_layer(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
               settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    root = lake_root(spark, source_dir, lake_dir)
    layer = stored_layer(spark, root, GOLD)
    if layer is None:
        build_gold(spark, source_dir, lake_dir, settings)
        layer = stored_layer(spark, root, GOLD)
    return layer


def _written_fact(spark: SparkSession, source_dir: str, lake_dir: str | None, name: str) -> DataFrame:
    return published_table(getattr(Star.from_sources(spark, source_dir), name), source_dir, lake_dir, name, "year")


def fact_tracking(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Order-line fact with delivery outcome, measures and quality flags, written by year."""
    return _written_fact(spark, source_dir, lake_dir, "fact_tracking")


def fact_stock_snapshot(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stock snapshot fact with owner, values and storage cost, written by year."""
    return _written_fact(spark, source_dir, lake_dir, "fact_stock_snapshot")


def fact_outbound(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Outbound movement fact with handling and pickup days of the order, written by year."""
    return _written_fact(spark, source_dir, lake_dir, "fact_outbound")


def fact_freight(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Freight invoice fact with weight band, price target and carrier, written by year."""
    return _written_fact(spark, source_dir, lake_dir, "fact_freight")


def fact_margin(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Contribution margin per billed transport operation and per return cost, written by year."""
    return _written_fact(spark, source_dir, lake_dir, "fact_margin")


# ------------------------------------------------------------------ acceptance suites

SUITE_SCHEMA = "suite string, check string, year int, observed double, low double, " \
               "high double, passed boolean"


def source_suite(spark: SparkSession, tables: dict[str, DataFrame],
                 bands: list[tuple] | None = None, settings: Settings = DEFAULT) -> DataFrame:
    metrics = V.source_metrics(tables, settings)
    res = V.band_check(metrics, V.bands_frame(spark, bands or V.SOURCE_BANDS))
    return res.select(F.lit("sources").alias("suite"), "check", "year", "observed", "low",
                      "high", "passed")


def validate_sources(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                     bands: list[tuple] | None = None, strict: bool = False) -> DataFrame:
    """Source acceptance suite over the current raw run; the verdict goes to the
    manifest. Returns one row per band with ``passed``; with ``strict`` a miss raises
    :class:`StageFailed`, for schedulers."""
    root = lake_root(spark, source_dir, lake_dir)
    res = source_suite(spark, raw_layer(spark, source_dir, lake_dir), bands)
    rows = res.collect()
    L.append_manifest(spark, root, "validate_sources", {
        "at": _now(), "failed": [(r["check"], r["year"]) for r in rows if not r["passed"]],
        "passed": all(r["passed"] for r in rows)})
    if strict and (missed := [(r["check"], r["year"]) for r in rows if not r["passed"]]):
        raise StageFailed(f"validate_sources: {missed}")
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def gold_suite(spark: SparkSession, gold: dict[str, DataFrame], cleaned: Cleaned,
               settings: Settings = DEFAULT, otif_bands: list[tuple] | None = None) -> DataFrame:
    """Conservation, key resolution, indicator bands and partition checks of the star."""

    class _Written:
        pass

    st = _Written()
    for name, df in gold.items():
        setattr(st, name, df)
    cons = V.conservation_checks(st.fact_tracking, st.fact_stock_snapshot, st.fact_freight,
                                 st.fact_margin, cleaned["order_line"], cleaned["order_head"],
                                 cleaned["stock_snapshot"], cleaned["freight_invoice"])
    keys = V.key_resolution(key_resolution_checks(st))
    bands = spark.createDataFrame(otif_bands or V.GOLD_OTIF_BANDS, "year int, low double, high double")
    otif = V.gold_otif_check(K.otif_by_promise_year(st.fact_tracking, st.dim_date), bands)
    margin = V.gold_margin_check(st.fact_margin)
    parts = V.partition_checks(st.fact_tracking, st.fact_margin, cleaned.cost_entry)
    null_d = F.lit(None).cast("double")
    return (cons.select(F.lit("conservation").alias("suite"), "check",
                        F.lit(None).cast("int").alias("year"), F.col("gold").alias("observed"),
                        F.col("source").alias("low"), F.col("source").alias("high"), "passed")
            .unionByName(keys.select(F.lit("key_resolution").alias("suite"), "check",
                                     F.lit(None).cast("int").alias("year"),
                                     F.col("rate").alias("observed"), F.lit(1.0).alias("low"),
                                     F.lit(1.0).alias("high"), "passed"))
            .unionByName(otif.select(F.lit("indicator").alias("suite"),
                                     F.lit("otif_by_promise_year").alias("check"), "year",
                                     "observed", "low", "high", "passed"))
            .unionByName(margin.select(F.lit("indicator").alias("suite"),
                                       F.lit("transport_margin").alias("check"),
                                       F.lit(None).cast("int").alias("year"), "observed", "low",
                                       "high", "passed"))
            .unionByName(parts.select(F.lit("partition").alias("suite"), "check",
                                      F.lit(None).cast("int").alias("year"),
                                      F.col("observed").cast("double"),
                                      F.col("expected").cast("double").alias("low"),
                                      F.col("expected").cast("double").alias("high"), "passed"))
            .select("suite", "check", "year", F.col("observed").cast("double"),
                    F.coalesce(F.col("low").cast("double"), null_d).alias("low"),
                    F.col("high").cast("double"), "passed"))


def validate_gold(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                  settings: Settings = DEFAULT, otif_bands: list[tuple] | None = None,
                  accepted: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Star-schema acceptance suite over the current gold run and its cleaned layer.

    Checks named in ``accepted`` are reported as they come out but don't fail the suite:
    gaps that the sources are known to have, such as orders without lines. With ``strict``
    any other miss raises :class:`StageFailed`.
    """
    root = lake_root(spark, source_dir, lake_dir)
    gold = gold_layer(spark, source_dir, lake_dir, settings)
    cleaned = clean_layer(spark, source_dir, lake_dir, settings)
    rows = gold_suite(spark, gold, cleaned, settings, otif_bands).collect()
    missed = [(r["suite"], r["check"], r["year"]) for r in rows
              if not r["passed"] and r["check"] not in accepted]
    L.append_manifest(spark, root, "validate_gold", {
        "at": _now(), "failed": missed, "accepted": accepted, "passed": not missed})
    if strict and missed:
        raise StageFailed(f"validate_gold: {missed}")
    return spark.createDataFrame(rows, SUITE_SCHEMA)


# ------------------------------------------------------------------ warehouse

def publish_warehouse(spark: SparkSession, source_dir: str, years: list[int] | None = None,
                      lake_dir: str | None = None, target_dir: str | None = None,
                      resume_load: str | None = None) -> DataFrame:
    """Publish the current gold run: dimensions whole, the selected fact years swapped in.

    Years default to those of the lake; all others stay as they are in the warehouse. A year that is
    named but has left the lake is emptied there. With ``resume_load`` the facts
    and years that load already swapped in are skipped, so a stopped load resumes with
    the unfinished ones. Returns (fact, year, lake_rows, target_rows, matched) for the years
    that the lake has and fails on any mismatch.
    """
    root = lake_root(spark, source_dir, lake_dir)
    gold = gold_layer(spark, source_dir, lake_dir)
    return swap_in_years(spark, root, target_dir, {n: gold[n] for n in DIMENSIONS}, {n: gold[n] for n in FACTS},
                         years, resume_load, empty_missing=True)


def swap_in_years(spark: SparkSession, root: str, target_dir: str | None, dimensions: dict[str, DataFrame],
                  facts: dict[str, DataFrame], years: list[int] | None, resume_load: str | None = None,
                  empty_missing: bool = False) -> DataFrame:
    """Replace dimensions and the selected years of facts in the warehouse and reconcile the rows.

    A selected year that a fact lacks is left alone, or emptied if ``empty_missing`` is set."""
    wh = ParquetWarehouse(spark, target_dir or f"{root}/warehouse")
    load_id, started = resume_load or L.new_run_id(), time.time()
    for name, df in dimensions.items():
        wh.replace_dimension(name, df, load_id)
    rows, emptied = [], {}
    for fact, df in facts.items():
        counts = lambda rows: {r["year"]: r["count"] for r in rows.groupBy("year").count().collect()}
        lake = {y: n for y, n in counts(df).items() if years is None or y in years}
        done = wh.loaded(fact, load_id) if resume_load else set()
        if todo := [y for y in lake if y not in done]:
            wh.replace_years(fact, df, todo, load_id)
        if empty_missing and (gone := [y for y in years or () if y not in lake and y in wh.years(fact)]):
            wh.empty_years(fact, gone, load_id)
            emptied[fact] = gone
        target = counts(wh.read_fact(fact, df.schema).filter(in_years(lake)))
        rows += [(fact, y, lake[y], target.get(y, 0), lake[y] == target.get(y, 0)) for y in sorted(lake, key=lambda y: (y is None, y))]
    ok = all(r[4] for r in rows)
    L.append_manifest(spark, root, "publish", {
        "load_id": load_id, "seconds": round(time.time() - started, 3), "years": years, "emptied": emptied,
        "rows": {f"{r[0]}/{r[1]}": r[3] for r in rows}, "passed": ok})
    if not ok:
        raise StageFailed(f"publish {load_id}: {[r for r in rows if not r[4]]}")
    return spark.createDataFrame(rows, "fact string, year int, lake_rows bigint, "
                                       "target_rows bigint, matched boolean")


# ------------------------------------------------------------------ scheduled refresh

def refresh_all(spark: SparkSession, source_dir: str, years: list[int] | None = None,
                lake_dir: str | None = None, target_dir: str | None = None,
                bands: list[tuple] | None = None, otif_bands: list[tuple] | None = None,
                accepted: tuple[str, ...] = ()) -> DataFrame:
    """Mirror, conform, build, validate and publish, stopping at the first failed stage.

    ``bands``, ``otif_bands`` and ``accepted`` go to the two acceptance suites.
    Returns one row per stage that ran: (stage, passed, seconds, detail).
    """
    report: list[tuple] = []

    def stage(name, fn, assess):
        t = time.time()
        try:
            res = fn()
            ok, detail = assess(res)
        except StageFailed as e:
            ok, detail = False, str(e)
        report.append((name, ok, round(time.time() - t, 3), detail))
        return ok

    def all_passed(col):
        def assess(df):
            bad = df.filter(~F.col(col)).collect()
            return not bad, f"{len(bad)} failed" if bad else "ok"
        return assess

    steps = [
        ("mirror", lambda: mirror_sources(spark, source_dir, lake_dir), all_passed("matched")),
        ("conform", lambda: conform_silver(spark, source_dir, lake_dir), all_passed("passed")),
        ("build", lambda: build_gold(spark, source_dir, lake_dir), lambda df: (True, "ok")),
        ("validate_sources", lambda: validate_sources(spark, source_dir, lake_dir, bands),
         all_passed("passed")),
        ("validate_gold", lambda: validate_gold(spark, source_dir, lake_dir, otif_bands=otif_bands,
                                                accepted=accepted)
         .filter(~F.col("check").isin(*accepted)), all_passed("passed")),
        ("publish", lambda: publish_warehouse(spark, source_dir, years, lake_dir, target_dir),
         all_passed("matched")),
    ]
    for name, fn, assess in steps:
        if not stage(name, fn, assess):
            break
    return spark.createDataFrame(report, "stage string, passed boolean, seconds double, "
                                         "detail string")


# ------------------------------------------------------------------ incremental and streaming

def merge_delivery_feed(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                        period: str = "year") -> DataFrame:
    """Replay the delivery change feed into the current delivery table, one batch per
    period of ``updated_at``; already merged batches are skipped on a rerun."""
    return replay_delivery_feed(_delivery_table(spark, source_dir, lake_dir), read_table(spark, source_dir, "delivery"), period)


def delivery_history(spark: SparkSession, source_dir: str, lake_dir: str | None = None,
                     period: str = "year") -> DataFrame:
    """Periods of every order's delivery record: what was promised when, and what came of it.

    All versions are kept in a table of the lake, into which new and late ones are merged."""
    versions = _delivery_table(spark, source_dir, lake_dir, every_version=True)
    return delivery_periods(replay_delivery_feed(versions, read_table(spark, source_dir, "delivery"), period))


def _delivery_table(spark: SparkSession, source_dir: str, lake_dir: str | None, every_version: bool = False) -> DeliveryCurrent:
    root = lake_root(spark, source_dir, lake_dir)
    if every_version:
        return DeliveryCurrent(spark, f"{root}/delivery_versions", combine=DataFrame.distinct)
    return DeliveryCurrent(spark, f"{root}/delivery_current")


def compact_lake(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Compact the tables that are loaded in steps, after taking in what their sources have.

    Returns (table, rows, files_before, files_after); files are those that a reader opens, the entry
    of the commit log included."""
    merge_delivery_feed(spark, source_dir, lake_dir)
    delivery_history(spark, source_dir, lake_dir)
    events = _loaded_mirror(spark, source_dir, lake_dir)
    versions = _delivery_table(spark, source_dir, lake_dir, every_version=True)
    tables = [("merge_delivery_feed", _delivery_table(spark, source_dir, lake_dir), DeliveryCurrent.current),
              ("delivery_history", versions, lambda table: delivery_periods(table.current())),
              ("mirror_phase_events_incremental", events, DailyMirror.table)]
    rows = []
    for name, table, read in tables:
        before = len(read(table).inputFiles())
        table.compact()
        after = read(table)
        rows.append((name, after.count(), before + 1, len(after.inputFiles()) + 1))
    return spark.createDataFrame(rows, "table string, rows bigint, files_before bigint, files_after bigint")


def resolve_destination(spark: SparkSession, source_dir: str, lake_dir: str | None = None) -> DataFrame:
    """The destination city of every order, filled in from the typed address where it is missing.

    Orders without a city, and those whose address names another city than the stored one, are
    written to the table ``destination_review`` of the lake for someone to look at."""
    resolved = resolve_destinations(read_table(spark, source_dir, "order_head"), read_table(spark, source_dir, "city"))
    published_table(resolved.filter("conflict or source = 'UNRESOLVED'"), source_dir, lake_dir, "destination_review", "source")
    return resolved.drop("city", "state")


def mirror_phase_events_incremental(spark: SparkSession, source_dir: str,
                                    lake_dir: str | None = None,
                                    max_days: int | None = None) -> DataFrame:
    """Load the pending days of phase events into the append-only mirror; return it."""
    return _loaded_mirror(spark, source_dir, lake_dir, max_days).table()


def _loaded_mirror(spark: SparkSession, source_dir: str, lake_dir: str | None,
                   max_days: int | None = None) -> DailyMirror:
    mirror = DailyMirror(spark, f"{lake_root(spark, source_dir, lake_dir)}/phase_events_mirror")
    mirror.load(read_table(spark, source_dir, "order_phase"), max_days=max_days)
    return mirror


def stream_current_phase(spark: SparkSession, source_dir: str,
                         lake_dir: str | None = None) -> DataFrame:
    """Stream the phase events and return the current phase per order.

    The stream follows the event mirror, which only ever gains files, and not the extract,
    which is replaced under the same names.
    """
    from freightlake.streaming.current_phase import run_current_phase_stream
    mirror = _loaded_mirror(spark, source_dir, lake_dir)
    return run_current_phase_stream(spark, mirror.data_path,
                                    f"{lake_root(spark, source_dir, lake_dir)}/current_phase_stream",
                                    max_files_per_trigger=1000)


def stream_stock_balance(spark: SparkSession, source_dir: str,
                         lake_dir: str | None = None) -> DataFrame:
    """Stream the stock movements and return the balance per item and warehouse.

    The stream follows an append-only mirror of the movements, which is loaded first."""
    from freightlake.streaming.stock_balance import run_stock_balance_stream
    root = lake_root(spark, source_dir, lake_dir)
    mirror = DailyMirror(spark, f"{root}/stock_moves_mirror", "stock_move", "move_id", "moved_at", days_per_batch=1200)
    mirror.load(read_table(spark, source_dir, "stock_move"))
    return run_stock_balance_stream(spark, mirror.data_path, f"{root}/stock_balance_stream")
