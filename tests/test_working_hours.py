"""Working hours in closed form against a minute-by-minute count."""

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from freightlake.functions.columns import weekdays_between, working_hours


def _brute(a: datetime, b: datetime, lo=8, hi=18) -> float:
    if b <= a:
        return 0.0
    minutes, t = 0, a
    while t < b:
        if t.weekday() < 5 and lo <= t.hour < hi:
            minutes += 1
        t += timedelta(minutes=1)
    return minutes / 60.0


_ts = st.datetimes(min_value=datetime(2024, 1, 1), max_value=datetime(2024, 3, 1)).map(
    lambda d: d.replace(second=0, microsecond=0))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(_ts, st.integers(min_value=0, max_value=20 * 24 * 60)),
                min_size=1, max_size=8))
def test_working_hours_match_minute_count(spark, pairs):
    rows = [(a, a + timedelta(minutes=m)) for a, m in pairs]
    df = spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
    got = [r[0] for r in df.select(working_hours("s", "e")).collect()]
    for (a, b), g in zip(rows, got):
        assert abs(g - _brute(a, b)) < 1e-6, (a, b, g, _brute(a, b))


def test_weekdays_between_counts_inclusive_ranges(spark):
    start = datetime(2024, 1, 1).date()
    rows = [(start + timedelta(days=i), start + timedelta(days=i + n))
            for i in range(7) for n in range(-1, 16)]
    df = spark.createDataFrame(rows, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between(F.col("a"), F.col("b"))).collect()]
    for (a, b), g in zip(rows, got):
        exact = sum(1 for k in range((b - a).days + 1) if (a + timedelta(days=k)).weekday() < 5)
        assert g == exact, (a, b, g, exact)


def test_reversed_and_null_intervals(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 2, 10), datetime(2024, 1, 2, 9)),
                                (None, datetime(2024, 1, 2, 9))], "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(working_hours("s", "e")).collect()] == [0.0, None]


def test_phase_sla_report_is_consistent(spark, sf001):
    from freightlake.constants import PHASES
    from freightlake.operators import kpis as K
    from freightlake.operators import phases as P
    from freightlake.plans.star import Star
    st = Star.from_sources(spark, sf001)
    intervals = P.phase_intervals(st.c["order_phase"])
    # Service levels made up for the test: 8 working hours target, 24 limit, every phase.
    sla = spark.createDataFrame([(code, 8.0, 24.0) for code, _, _, _ in PHASES],
                                "phase string, target_hours double, limit_hours double")
    got = {r["phase"]: r for r in K.phase_duration_vs_sla(intervals, st.c.order_head, sla).collect()}
    quant = {r["phase"]: r for r in K.phase_duration_quantiles(
        K.phase_hours(intervals, st.c.order_head)).collect()}
    assert set(got) == set(quant)
    for phase, r in got.items():
        assert r["events"] == quant[phase]["events"]
        assert r["mean_working_hours"] <= quant[phase]["mean_hours"] + 1e-9
        assert 0 <= r["within_target_pct"] <= r["within_limit_pct"] <= 100
