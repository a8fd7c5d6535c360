"""The findings catalogue agrees with the individual audits; the constraint audit counts
planted violations exactly."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from freightlake.operators import quality as Q
from freightlake.plans import reports
from freightlake.sources.schemas import SCHEMAS, SOURCE_TABLES


def _one(df, col):
    return df.first()[col]


def test_findings_match_the_audits(spark, odd):
    found = {r["code"]: r["measure"] for r in reports.findings_catalog(spark, odd).collect()}
    assert found["tax_id_format"] == {r["check"]: r["n"] for r in
                               reports.domain_violations(spark, odd).collect()}["tax_id_not_14_digits"]
    assert found["missing_price"] == _one(reports.missing_value_rate(spark, odd), "missing")
    assert found["dead_columns"] == 4
    implausible = reports.implausible_dates(spark, odd).agg(F.sum("n")).first()[0] or 0
    assert found["delivery_date"] == implausible
    attribution = reports.violation_attribution(spark, odd).first()
    assert found["broken_timeline"] == attribution["orders_out_of_order"]
    assert found["broken_timeline_by_date"] == attribution["with_implausible_date"]
    assert found["negative_ledger"] == _one(reports.negative_balances(spark, odd), "negative")
    assert found["unreconciled_ledger"] == _one(reports.ledger_vs_snapshot(spark, odd), "divergent")
    assert found["token_freight"] == _one(reports.token_amount_impact(spark, odd), "token")
    invalid = reports.quarantine_cost_period(spark, odd).filter("invalid_period").count()
    assert found["cost_period"] == invalid


def _empty(spark, name):
    return spark.createDataFrame([], SCHEMAS[name])


def test_constraint_audit_counts_planted_violations(spark):
    tables = {n: _empty(spark, n) for n in SOURCE_TABLES}
    city = [(1, "A", "SP", "SE", "SP_CAPITAL", None), (1, "B", "SP", "SE", "SP_INTERIOR", None),
            (2, "A", "SP", "XX", None, None)]
    tables["city"] = spark.createDataFrame(city, SCHEMAS["city"])
    party = [(10, "C1", "L", "T", "1", "CUSTOMER", "MICRO", None, None, None, date(2020, 1, 1),
              None, True, 99),
             (11, "C1", None, "T", "2", "OTHER", None, None, None, None, date(2020, 1, 1),
              None, True, 1)]
    tables["party"] = spark.createDataFrame(party, SCHEMAS["party"])
    got = {(r["table"], r["constraint"]): r["n"] for r in Q.constraint_audit(tables).collect()}
    assert got[("city", "primary_key(city_id)")] == 1
    assert got[("city", "unique(name,state)")] == 1
    assert got[("city", "domain(geo_region)")] == 1
    assert got[("city", "domain(commercial_region)")] == 0
    assert got[("party", "not_null(legal_name)")] == 1
    assert got[("party", "unique(code)")] == 1
    assert got[("party", "domain(party_type)")] == 1
    assert got[("party", "foreign_key(home_city_id->city.city_id)")] == 1
    assert got[("order_head", "not_null(order_id)")] == 0
    kinds = {k for (_, c), k in zip(got, [r["kind"] for r in Q.constraint_audit(tables).collect()])}
    assert kinds <= {"not_null", "primary_key", "unique", "foreign_key", "domain"}
