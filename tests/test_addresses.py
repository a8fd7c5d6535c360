"""Cities named by typed addresses; the addresses are made up for the test."""

import pytest

from freightlake.operators.addresses import resolve_destinations
from freightlake.plans import layers


def test_typed_addresses(spark):
    city = spark.createDataFrame([(1, "São João", "SP"), (2, "Sao Joao", "MG"), (3, "Açu", "RN")], "city_id long, name string, state string")
    typed = [(None, " SÃO   joao", "sp"), (None, "sao joao", " "), (None, "ACU", None), (None, "açu", "SP"), (9, "acu", "rn"), (1, "São João", "MG"),
             (1, "nowhere", None), (None, None, "SP"), (None, "", "")]
    orders = spark.createDataFrame([(i, *t) for i, t in enumerate(typed)], "order_id long, dest_city_id long, city string, state string")
    found = {r["order_id"]: (r["resolved_city_id"], r["source"], r["conflict"]) for r in resolve_destinations(orders, city).collect()}
    none = None, "UNRESOLVED", False
    assert found == {0: (1, "TYPED", False), 1: none, 2: (3, "TYPED", False), 3: none, 4: (3, "TYPED", False), 5: (1, "GIVEN", True),
                     6: (1, "GIVEN", False), 7: none, 8: none}


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_orders_to_review_are_written(spark, request, which, scratch):
    """Also when there are none."""
    resolved = layers.resolve_destination(spark, request.getfixturevalue(which), scratch)
    due = resolved.filter("conflict or source = 'UNRESOLVED'").count()
    run, tables = layers.L.current_run(spark, scratch, "destination_review")
    schema = layers.L.published_schemas(spark, scratch, "destination_review")[tables[0]]
    assert layers.L.read_run(spark, scratch, "destination_review", run, tables[0], schema).count() == due
