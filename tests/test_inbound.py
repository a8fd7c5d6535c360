"""Inbound reports against the same questions put to DuckDB, and planted gaps in the fixed dimensions."""

import duckdb
from pyspark.sql import functions as F

from freightlake.plans import inbound
from freightlake.sources.tables import read_table
from tests.test_second_runs import source_with

QUESTIONS = {
    "no_show_rate": """select year(booked_at), count(*), count(*) filter (status = 'NO_SHOW'),
        100.0 * count(*) filter (status = 'NO_SHOW') / count(*) from '{d}/appointment.parquet' where kind = 'INBOUND' group by 1""",
    "dim_supplier": "select row_number() over (order by supplier), supplier from (select distinct supplier from '{d}/appointment.parquet' where supplier is not null)",
    "expiry_audit": """select count(*), count(*) filter (e > date '2040-01-01'), count(*) filter (e < date '2026-09-01') from
        (select min(expiry_date) e from '{d}/receipt_line.parquet' where lot_code is not null and expiry_date is not null group by sku_id, lot_code)""",
    "dim_warehouse": """with w as (select warehouse_id from '{d}/stock_move.parquet' union select warehouse_id from '{d}/stock_snapshot.parquet'
            union select warehouse_id from '{d}/appointment.parquet' union select warehouse_id from '{d}/receipt_line.parquet'),
        m as (select warehouse_id, min(moved_at)::date a, max(moved_at)::date b from '{d}/stock_move.parquet' group by 1),
        s as (select warehouse_id, count(distinct sku_id) n from '{d}/stock_snapshot.parquet'
            where balance > 0 and snapshot_date = (select max(snapshot_date) from '{d}/stock_snapshot.parquet') group by 1)
        select w.warehouse_id, a, b, coalesce(n, 0) from w left join m using (warehouse_id) left join s using (warehouse_id)""",
    "latest_parameter": "select max_by(value, effective_from) from '{d}/setting.parquet' where kind = 'PARAMETER' and key = 'cost_per_m3'",
}


def test_reports_match_plain_sql(spark, sf001):
    for name, question in QUESTIONS.items():
        found = sorted(map(tuple, getattr(inbound, name)(spark, sf001).collect()))
        assert found == sorted(duckdb.sql(question.format(d=sf001)).fetchall()), name


def test_facts_keep_the_grain_of_their_tables(spark, sf001):
    count = lambda question: duckdb.sql(question.format(d=sf001)).fetchall()[0][0]
    assert inbound.fact_receiving(spark, sf001).count() == count("select count(*) from '{d}/receipt_line.parquet'")
    assert inbound.fact_appointment(spark, sf001).count() == count("select count(*) from '{d}/appointment.parquet' where kind = 'INBOUND'")
    assert inbound.fact_stocktake(spark, sf001).count() == count("select count(*) from '{d}/appointment.parquet' where kind = 'STOCKTAKE'")
    assert inbound.phase_duration_vs_sla(spark, sf001).count() > 0
    trucks = inbound.inbound_kpis(spark, sf001).agg(F.sum("appointments"), F.sum("no_shows")).first()
    assert tuple(trucks) == (count("select count(*) from '{d}/appointment.parquet' where kind = 'INBOUND'"),
                             count("select count(*) from '{d}/appointment.parquet' where kind = 'INBOUND' and status = 'NO_SHOW'"))
    kpis = inbound.expiry_and_stocktake_kpis(spark, sf001).groupBy("measure").agg(F.sum("n").alias("n"))
    assert {r["measure"]: r["n"] for r in kpis.collect()}["stocktakes_by_status"] == count("select count(*) from '{d}/appointment.parquet' where kind = 'STOCKTAKE'")
    assert inbound.expired_in_stock(spark, sf001).first()["items"] > 0


def test_planted_gap_shows_up(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "order_phase")
    planted = source_with(spark, sf0001, f"{scratch}/planted", order_phase=events.unionByName(events.limit(1).withColumn("phase", F.lit("???"))))
    gaps = {(r["check"], r["value"]): r["occurrences"] for r in inbound.dimension_gaps(spark, planted).collect()}
    assert gaps["phase", "???"] == 1 and any(check == "date" for check, _ in gaps)
