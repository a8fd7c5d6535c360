"""Every report with reference SQL returns the same rows as that SQL, on two data sets:
a regular scale and a small copy with nulls, repeated rows and repeated keys."""

import pytest

from freightlake.plans import inbound, layers, reports
from freightlake.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck_connection

NAMES = reference_sql_names()


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, which, name):
    source_dir = request.getfixturevalue(which)
    job = next(getattr(m, name) for m in (reports, inbound, layers) if hasattr(m, name))
    df = job(spark, source_dir)
    cols, actual = spark_rows(df)
    ecols, expected = duck_rows(duck_connection(source_dir), reference_sql(name))
    assert cols == ecols
    assert_same(actual, expected)
