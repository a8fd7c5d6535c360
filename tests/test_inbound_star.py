"""Stored inbound and storage facts, promises and derived movements against the same questions put to DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from freightlake.plans import inbound, inbound_star, reports, storage
from freightlake.plans.layers import stored_layer
from freightlake.sources.tables import read_table
from freightlake.sources.warehouse import ParquetWarehouse
from tests.compare import assert_same, rows_of, spark_rows
from tests.test_second_runs import source_with

ROWS_BY_YEAR = {
    "fact_receiving": "select year(received_on), count(*) from '{d}/receipt_line.parquet' semi join '{d}/sku.parquet' using (sku_id) semi join '{d}/appointment.parquet' using (appointment_id) group by 1",
    "fact_appointment": "select year(booked_at), count(*) from '{d}/appointment.parquet' where kind = 'INBOUND' group by 1",
    "fact_expiry": """select year(expiry_date), count(*) from (select distinct sku_id, lot_code, expiry_date from '{d}/receipt_line.parquet'
        semi join '{d}/sku.parquet' using (sku_id) where lot_code is not null) group by 1""",
    "fact_stocktake": "select year(started_at), count(*) from '{d}/appointment.parquet' where kind = 'STOCKTAKE' group by 1",
    "fact_storage_billing": "select year(billing_month), count(*) from '{d}/storage_invoice.parquet' group by 1",
    "fact_storage_margin": "select year(billing_month), count(*) from '{d}/storage_invoice.parquet' group by 1",
}
VALUES = {
    "fact_receiving": ("sum(value), sum(m3), sum(days_to_receipt), count(supplier_key), count(distinct received_key)", """select sum(quantity * unit_price),
        sum(quantity * (case when height_cm > 0 and width_cm > 0 and length_cm > 0 then height_cm * width_cm * length_cm / 1e6 end)),
        sum(received_on - transported_on), count(supplier), count(distinct received_on)
        from '{d}/receipt_line.parquet' join '{d}/sku.parquet' using (sku_id) join '{d}/appointment.parquet' using (appointment_id)"""),
    "fact_appointment": ("sum(packages), sum(gross_weight_kg), sum(booked_m3), count_if(web_booked), count_if(no_show), count(arrived_key), sum(minutes_late)",
                         """select sum(packages), sum(gross_weight_kg), sum(m3), count_if(web_booked), count_if(status = 'NO_SHOW'), count(arrived_at),
        sum(epoch(arrived_at) - epoch(expected_at)) / 60 from '{d}/appointment.parquet' where kind = 'INBOUND'"""),
    "fact_stocktake": ("sum(duration_days), count_if(completed), count(started_key)", """select sum(epoch(finished_at) - epoch(started_at)) / 86400, count_if(status = 'DONE'),
        count(started_at) from '{d}/appointment.parquet' where kind = 'STOCKTAKE'"""),
    "fact_storage_margin": ("sum(revenue), sum(margin)", """select sum(billed_amount), sum(billed_amount * (1 - tax) - mean_m3 * cost) from '{d}/storage_invoice.parquet',
        (select max_by(value, effective_from) filter (key = 'revenue_tax_rate') tax, max_by(value, effective_from) filter (key = 'cost_per_m3') cost from '{d}/setting.parquet')"""),
}


def ask(question, source_dir):
    return rows_of(duckdb.sql(question.format(d=source_dir)).fetchall())


def test_facts_are_stored_and_published_by_year(spark, odd, scratch):
    found = inbound_star.publish_inbound_facts(spark, odd, None, scratch).collect()
    assert all(r["matched"] for r in found)
    stored = stored_layer(spark, scratch, inbound_star.LAYER)
    for fact, question in ROWS_BY_YEAR.items():
        assert rows_of((r["year"], r["target_rows"]) for r in found if r["fact"] == fact) == ask(question, odd), fact
    for fact, (measures, question) in VALUES.items():
        assert_same(spark_rows(stored[fact].agg(*[F.expr(m) for m in measures.split(", ")]))[1], ask(question, odd), rel=1e-6)
    keys = stored["fact_appointment"].join(stored["dim_supplier"], "supplier_key")
    assert keys.count() == stored["fact_appointment"].filter("supplier_key is not null").count() > 0
    left = inbound.expiring_stock(spark, odd).filter("lot_code is not null").join(read_table(spark, odd, "sku"), "sku_id", "left_semi")
    assert stored["fact_expiry"].agg(F.sum("units_left")).first()[0] == left.agg(F.sum("units")).first()[0]

    store = ParquetWarehouse(spark, f"{scratch}/warehouse")
    schema = stored["fact_appointment"].schema
    before = store.read_fact("fact_appointment", schema).groupBy("year").count().collect()
    trucks = spark.read.parquet(f"{odd}/appointment.parquet")
    fewer = source_with(spark, odd, f"{scratch}/fewer", appointment=trucks.filter("year(booked_at) <> 2023"))
    inbound_star.publish_inbound_facts(spark, fewer, [2022, 2023], scratch)
    assert sorted(store.read_fact("fact_appointment", schema).groupBy("year").count().collect()) == sorted(before)


def test_units_left_add_up_to_the_balance(spark, sf001):
    balance = duckdb.sql(f"""select sum(b) from (select sum(balance) b from '{sf001}/stock_snapshot.parquet'
        where snapshot_date = (select max(snapshot_date) from '{sf001}/stock_snapshot.parquet') group by sku_id) where b > 0""").fetchall()[0][0]
    unknown = inbound.stock_aging(spark, sf001).filter("band = 'UNKNOWN'").agg(F.coalesce(F.sum("units"), F.lit(0))).first()[0]
    lots = inbound.expiry_and_stocktake_kpis(spark, sf001).filter("measure = 'lots_by_days_to_expiry'")
    assert lots.agg(F.sum("quantity")).first()[0] == balance - unknown
    expired = inbound.expiring_stock(spark, sf001).filter("expired").agg(F.sum("units")).first()[0]
    assert lots.filter("band = 'EXPIRED'").first()["quantity"] == expired


def test_promises_follow_the_agreed_levels(spark, odd):
    expected = ask("""select order_id, d, d - 1 from (
        select order_id, requested_at::date + (2 + coalesce(t.transit_days, 4) +
            case when hour(requested_at) > coalesce(h.cutoff_hour, 12) then coalesce(h.days_after_cutoff, 2) else coalesce(h.days_before_cutoff, 1) end)::int as d
        from '{d}/order_head.parquet' o left join '{d}/city.parquet' c on c.city_id = o.dest_city_id
        left join (from '{d}/setting.parquet' where kind = 'HANDLING_SLA') h on h.customer_id = o.customer_id
        left join (from '{d}/setting.parquet' where kind = 'TRANSIT_SLA') t on t.state = c.state and t.mode = case when o.mode in ('AIR', 'ROAD_FTL') then o.mode else 'ROAD_LTL' end)""", odd)
    assert_same(spark_rows(reports.promised_date(spark, odd))[1], expected)


def test_movements_of_both_directions(spark, odd):
    found = reports.derive_stock_movements(spark, odd)
    received = found.filter("move_type = 'IN'").select("source_line_id", "receipt_id", "sku_id", "quantity", "moved_at")
    assert_same(spark_rows(received)[1], ask("""select receipt_line_id, receipt_id, sku_id, quantity, coalesce(arrived_at, received_on::timestamp)
        from '{d}/receipt_line.parquet' left join '{d}/appointment.parquet' using (appointment_id)""", odd))
    issued = found.filter("move_type = 'OUT'").select("source_line_id", "quantity", "moved_at")
    assert_same(spark_rows(issued)[1], ask("""select line_id, -quantity, docked from '{d}/order_line.parquet' semi join '{d}/order_head.parquet' using (order_id)
        join (select order_id, min(entered_at) docked from '{d}/order_phase.parquet' where phase = 'DSP' group by 1) using (order_id)
        semi join '{d}/stock_snapshot.parquet' using (sku_id)""", odd))


def test_indicators(spark, odd):
    found = inbound.inbound_kpis(spark, odd).agg(F.sum("received_value"), F.sum("m3"), F.sum("receipts"), F.sum("with_incident")).first()
    trucks = "from '{d}/receipt_line.parquet' join (from '{d}/appointment.parquet' where kind = 'INBOUND') using (appointment_id)"
    value, receipts = ask(f"select sum(quantity * unit_price), count(distinct (appointment_id, receipt_id)) {trucks} left join '{{d}}/sku.parquet' using (sku_id)", odd)[0]
    assert abs(float(found[0]) - float(value)) < 0.01 and found[2] == receipts
    means = inbound.inbound_kpis(spark, odd).filter("mean_days_to_receipt is not null").select("supplier", "month", "mean_days_to_receipt")
    assert_same(spark_rows(means)[1], ask(f"""select supplier, date_trunc('month', booked_at), avg(received_on - transported_on) {trucks}
        group by 1, 2 having avg(received_on - transported_on) is not null""", odd))
    assert rows_of(inbound.expired_in_stock(spark, odd).collect()) == ask("""select count(distinct sku_id) from
        (select sku_id from '{d}/receipt_line.parquet' where lot_code is not null group by sku_id, lot_code having min(expiry_date) < date '2026-09-01')
        join (select sku_id from '{d}/stock_snapshot.parquet' where snapshot_date = (select max(snapshot_date) from '{d}/stock_snapshot.parquet')
              group by 1 having sum(balance) > 0) using (sku_id)""", odd)
    margin = storage.source_storage_margin(spark, odd).first()
    assert margin["ratio"] == pytest.approx(ask("""select (b - b * tax - m3 * cost) / b from (select sum(billed_amount)::double b from '{d}/storage_invoice.parquet'),
        (select sum(m3_used)::double m3 from '{d}/stock_snapshot.parquet'), (select max_by(value, effective_from) filter (key = 'revenue_tax_rate')::double tax,
         max_by(value, effective_from) filter (key = 'cost_per_m3')::double cost from '{d}/setting.parquet')""", odd)[0][0])
