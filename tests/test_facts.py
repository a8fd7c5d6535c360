"""Grain and measures of the facts on hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

from freightlake.operators import conform as C
from freightlake.operators import dimensions as D
from freightlake.operators import facts as FX
from freightlake.operators import kpis as K
from freightlake.operators.deliveries import clean_current_deliveries
from freightlake.sources.schemas import SCHEMAS


def _order(i, customer=10, mode="ROAD_LTL", req=datetime(2024, 3, 1, 9)):
    return (i, customer, None, "API", None, None, None, None, None, 1, mode, "STORE", None,
            False, False, False, None, Decimal("100.00"), req, "DLV")


def _line(line, order, sku=1, qty=1):
    return (line, order, sku, None, qty, Decimal("1.00"), Decimal("1.00"))


def _sku(spark):
    return spark.createDataFrame(
        [(1, 10, "A", None, "d", None, None, None, None, None, None, None, Decimal("10.00"),
          Decimal("10.00"), Decimal("10.00"), Decimal("2.000"), 1, Decimal("5.00"), True)],
        SCHEMAS["sku"])


def test_otif_counts_orders_once_by_promise_year(spark):
    orders = spark.createDataFrame([_order(1), _order(2), _order(3)], SCHEMAS["order_head"])
    orders = orders.withColumn("broken_timeline", orders.order_id < 0)
    lines = spark.createDataFrame([_line(1, 1), _line(2, 1), _line(3, 1), _line(4, 2), _line(5, 3)],
                                  SCHEMAS["order_line"])
    dl = spark.createDataFrame(
        [(1, date(2024, 3, 10), None, None, None, datetime(2024, 3, 10, 18), None, True, None,
          datetime(2024, 3, 10, 19)),
         (2, date(2024, 3, 10), None, None, None, datetime(2024, 3, 12, 8), None, True, "late",
          datetime(2024, 3, 12, 9)),
         (3, date(2024, 3, 10), None, None, None, None, None, False, None, datetime(2024, 3, 5))],
        SCHEMAS["delivery"])
    manifests = spark.createDataFrame([], SCHEMAS["manifest_order"])
    ship = FX.shipping_keys(manifests)
    ft = FX.fact_tracking(lines, orders, _sku(spark), clean_current_deliveries(dl), ship)
    assert ft.count() == 5
    rows = {r["line_id"]: r for r in ft.collect()}
    assert rows[4]["days_late"] == 2 and rows[4]["on_time"] is False
    assert rows[5]["days_late"] == 0 and rows[5]["on_time"] is None and not rows[5]["delivered"]
    assert rows[1]["weight_kg"] == Decimal("2.000")
    assert rows[1]["m3"] == Decimal("0.001000000000")
    res = K.otif_by_promise_year(ft, D.dim_date(spark)).collect()
    assert [(r["year"], r["delivered_orders"], r["on_time_orders"], r["otif"]) for r in res] == \
        [(2024, 2, 1, 0.5)]


def test_margin_charges_whole_order_cost_to_each_invoice(spark):
    orders = spark.createDataFrame([_order(1)], SCHEMAS["order_head"])
    inv = spark.createDataFrame(
        [(i, 10, 1, "ROAD_LTL", "STORE", Decimal("100.00"), Decimal("93.00"), Decimal("35.000"),
          i == 2, date(2024, 3, 15), None, date(2024, 3, 1)) for i in (1, 2)],
        SCHEMAS["freight_invoice"])
    costs = spark.createDataFrame(
        [(1, 10, "FREIGHT_COST", 1, Decimal("20.00"), date(2024, 3, 1), date(2024, 3, 15), None),
         (2, 10, "FREIGHT_COST", 1, Decimal("10.00"), date(2024, 3, 1), date(2024, 3, 15), None),
         (3, 10, "RETURN_REDELIVERY", 1, Decimal("40.00"), date(2055, 8, 1), date(2055, 9, 2), None)],
        SCHEMAS["cost_entry"])
    ship = FX.shipping_keys(spark.createDataFrame([], SCHEMAS["manifest_order"]))
    fm = FX.fact_margin(inv, C.quarantine_cost_period(costs), orders, ship)
    rows = {(r["return_cost"], r["source_id"]): r for r in fm.collect()}
    assert len(rows) == 3
    for i in (1, 2):
        r = rows[(False, i)]
        assert r["variable_cost"] == Decimal("30.00")
        assert r["revenue_tax"] == Decimal("6.730000") and r["icms"] == Decimal("7.00")
        assert r["margin"] == Decimal("100.00") - Decimal("6.73") - Decimal("7.00") - Decimal("30.00")
        assert r["year"] == 2024
    ret = rows[(True, 3)]
    assert ret["year"] == -1 and ret["billing_month_key"] == -1 and ret["invoice_key"] == -1
    assert ret["revenue"] == Decimal("0.00") and ret["margin"] == Decimal("-40.000000")


def test_weight_band_boundaries(spark):
    df = spark.createDataFrame([(Decimal(w) if w is not None else None,) for w in
                                ["0", "29.999", "30", "999.999", "1000", "-1", None]],
                               "w decimal(12,3)")
    got = [r[0] for r in df.select(D.weight_band_key(df.w)).collect()]
    assert got == [1, 1, 2, 4, 5, None, None]


def test_freight_targets_are_rounded_half_up(spark):
    rows = {(r["commercial_region"], r["dest_type"]): (r["target_key"], r["target_per_kg"])
            for r in D.dim_freight_target(spark).collect()}
    assert len(rows) == 24
    assert rows[("SP_CAPITAL", "STORE")] == (1, Decimal("1.035"))
    assert rows[("NORTH_CENTER", "REP")] == (24, Decimal("3.360"))
