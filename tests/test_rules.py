"""Boundary cases of the cleaning rules on small hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

from freightlake.operators import conform as C
from freightlake.operators import phases as P
from freightlake.operators import stock as S
from freightlake.operators.deliveries import current_deliveries, quarantine_delivery_date
from freightlake.sources.schemas import SCHEMAS


def _delivery(spark, rows):
    full = [(o, None, None, None, None, at, None, True, None, upd) for o, at, upd in rows]
    return spark.createDataFrame(full, SCHEMAS["delivery"])


def test_delivery_window_edges(spark):
    rows = [(1, datetime(2027, 12, 31, 23, 59), datetime(2028, 1, 1)),
            (2, datetime(2028, 1, 1, 0, 0), datetime(2028, 1, 2)),
            (3, datetime(1899, 12, 30), datetime(2020, 1, 1)),
            (4, None, datetime(2020, 1, 1)),
            (5, datetime(2019, 1, 1, 0, 0), datetime(2020, 1, 1))]
    out = {r["order_id"]: r for r in quarantine_delivery_date(_delivery(spark, rows)).collect()}
    assert out[1]["delivered_at"] == datetime(2027, 12, 31, 23, 59) and not out[1]["invalid_delivery_date"]
    assert out[2]["delivered_at"] is None and out[2]["invalid_delivery_date"]
    assert out[2]["delivered_at_original"] == datetime(2028, 1, 1)
    assert out[3]["delivered_at"] is None and out[3]["invalid_delivery_date"]
    assert out[4]["delivered_at"] is None and out[4]["invalid_delivery_date"] is False
    assert out[5]["delivered_at"] is not None and not out[5]["invalid_delivery_date"]


def test_current_record_takes_latest_version_and_collapses_repeats(spark):
    rows = [(1, datetime(2020, 1, 5), datetime(2020, 1, 5)),
            (1, None, datetime(2020, 1, 1)),
            (1, datetime(2020, 1, 5), datetime(2020, 1, 5)),
            (2, None, datetime(2020, 2, 1))]
    out = {r["order_id"]: r for r in current_deliveries(_delivery(spark, rows)).collect()}
    assert len(out) == 2 and out[1]["delivered_at"] == datetime(2020, 1, 5)


def test_cost_period_nulls_both_dates_only_on_month(spark):
    rows = [(1, 10, "LABOR", None, Decimal("1.00"), date(2024, 1, 1), date(2055, 9, 12), None),
            (2, 10, "RETURN_REDELIVERY", 5, Decimal("2.00"), date(2055, 8, 1), date(2055, 9, 12), None),
            (3, 10, "LABOR", None, Decimal("3.00"), date(1900, 1, 1), date(2020, 1, 1), None)]
    df = spark.createDataFrame(rows, SCHEMAS["cost_entry"])
    out = {r["cost_id"]: r for r in C.quarantine_cost_period(df).collect()}
    assert out[1]["billing_month"] == date(2024, 1, 1) and out[1]["posted_on"] == date(2055, 9, 12)
    assert not out[1]["invalid_period"]
    for k in (2, 3):
        assert out[k]["billing_month"] is None and out[k]["posted_on"] is None and out[k]["invalid_period"]
    assert out[3]["posted_on_original"] == date(2020, 1, 1)


def test_token_freight_is_inclusive_and_exact(spark):
    rows = [(i, 1, 1, "ROAD_LTL", "STORE", Decimal(g), Decimal(g), Decimal("1.000"), False,
             date(2020, 1, 1), None, date(2020, 1, 1))
            for i, g in enumerate(["0.01", "0.05", "0.06", "0.00"])]
    df = spark.createDataFrame(rows, SCHEMAS["freight_invoice"])
    flags = {r["gross_freight"]: r["token_freight"] for r in C.flag_token_freight(df).collect()}
    assert flags == {Decimal("0.01"): True, Decimal("0.05"): True, Decimal("0.06"): False,
                     Decimal("0.00"): True}


def _events(spark, rows):
    full = [(e, o, p, at, None, None, at) for e, o, p, at in rows]
    return spark.createDataFrame(full, SCHEMAS["order_phase"])


def test_sequence_rules(spark):
    t = datetime
    rows = [
        # order 1: DSP entered before CNF -> one violation at DSP; repeated row counted once
        (1, 1, "OPN", t(2020, 1, 1)), (2, 1, "CNF", t(2020, 1, 3)), (3, 1, "DSP", t(2020, 1, 2)),
        (3, 1, "DSP", t(2020, 1, 2)),
        # order 2: equal times pass, skipped phases pass, far-future DLV in order passes
        (4, 2, "OPN", t(2020, 1, 1)), (5, 2, "CHK", t(2020, 1, 1)), (6, 2, "DLV", t(2098, 8, 22)),
        # order 3: 1899 sentinel at DLV violates
        (7, 3, "OPN", t(2020, 1, 1)), (8, 3, "DLV", t(1899, 12, 30)),
    ]
    ev = _events(spark, rows)
    got = {r["phase"]: (r["violations"], r["orders"]) for r in P.sequence_violations(ev).collect()}
    assert got == {"DSP": (1, 1), "DLV": (1, 1)}
    heads = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "order_id bigint")
    flags = {r["order_id"]: r["broken_timeline"] for r in P.flag_broken_timeline(heads, ev).collect()}
    assert flags == {1: True, 2: False, 3: True, 4: False}


def test_phase_intervals_close_delivered_at_entry(spark):
    t = datetime
    rows = [(1, 1, "OPN", t(2020, 1, 1)), (2, 1, "DLV", t(2020, 1, 4)),
            (3, 2, "OPN", t(2020, 1, 1)), (4, 2, "CHK", t(2020, 1, 2)), (4, 2, "CHK", t(2020, 1, 2))]
    out = {r["event_id"]: r["derived_exit"] for r in P.phase_intervals(_events(spark, rows)).collect()}
    assert out == {1: t(2020, 1, 4), 2: t(2020, 1, 4), 3: t(2020, 1, 2), 4: None}


def test_dead_columns_need_no_value_at_all(spark):
    df = spark.createDataFrame([(1, None, "", None), (2, None, None, "x")],
                               "id bigint, a string, b string, c string")
    assert C.dead_columns(df) == ["a"]
    assert C.drop_dead_columns(df).columns == ["id", "b", "c"]
    empty = spark.createDataFrame([], "id bigint, a string")
    assert C.drop_dead_columns(empty).columns == ["id", "a"]


def test_unreconciled_ledger_flags_every_move_of_a_divergent_item(spark):
    moves = spark.createDataFrame(
        [(1, 100, 1, "IN", 10, datetime(2020, 1, 1), None, 1, None),
         (2, 100, 2, "OUT", -3, datetime(2020, 2, 1), 9, None, None),
         (3, 200, 1, "IN", 5, datetime(2020, 1, 1), None, 2, None),
         (4, 300, 1, "IN", 7, datetime(2020, 1, 1), None, 3, None)], SCHEMAS["stock_move"])
    snaps = spark.createDataFrame(
        [(1, date(2026, 9, 1), 100, 1, 4, Decimal("1"), Decimal("1"), Decimal("0"), 0),
         (2, date(2026, 9, 1), 100, 2, 4, Decimal("1"), Decimal("1"), Decimal("0"), 0),
         (3, date(2026, 9, 1), 200, 1, 5, Decimal("1"), Decimal("1"), Decimal("0"), 0),
         (4, date(2026, 8, 1), 300, 1, 1, Decimal("1"), Decimal("1"), Decimal("0"), 0)],
        SCHEMAS["stock_snapshot"])
    flags = {r["move_id"]: r["unreconciled"] for r in S.flag_unreconciled_ledger(moves, snaps).collect()}
    # item 100: ledger 7 vs snapshot 8 (two warehouses); item 200 equal; item 300 absent
    # from the latest snapshot, so never flagged.
    assert flags == {1: True, 2: True, 3: False, 4: False}


def test_expiry_quarantine_flag_is_three_valued(spark):
    lots = spark.createDataFrame([("L1", date(2039, 12, 31)), ("L2", date(2040, 1, 1)),
                                  ("L3", date(2055, 1, 1)), ("L4", None)],
                                 "lot_code string, expiry_date date")
    out = {r["lot_code"]: r for r in C.quarantine_expiry_date(lots).collect()}
    assert out["L1"]["expiry_date"] == date(2039, 12, 31) and out["L1"]["invalid_expiry_date"] is False
    assert out["L2"]["expiry_date"] == date(2040, 1, 1) and out["L2"]["invalid_expiry_date"] is False
    assert out["L3"]["expiry_date"] is None and out["L3"]["invalid_expiry_date"] is True
    assert out["L3"]["expiry_date_original"] == date(2055, 1, 1)
    assert out["L4"]["invalid_expiry_date"] is None


def test_latest_parameter_ignores_the_fact_date(spark):
    from freightlake.operators.facts import latest_parameter
    params = spark.createDataFrame(
        [("tax", Decimal("0.0600"), date(2020, 1, 1)), ("tax", Decimal("0.0673"), date(2024, 8, 1)),
         ("cost", Decimal("25.0000"), date(2020, 1, 1))],
        "key string, value decimal(10,4), effective_from date")
    assert latest_parameter(params, "tax").first()["value"] == Decimal("0.0673")
    assert latest_parameter(params, "missing").first()["value"] is None
