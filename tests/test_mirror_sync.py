"""Mirrors without change timestamps. The changed rows are made up."""

import pytest
from pyspark.sql import functions as F

from freightlake.sources.mirror_sync import SyncedMirror
from freightlake.sources.schemas import SCHEMAS
from freightlake.sources.tables import read_table
from tests.compare import spark_rows


def test_mirror_takes_in_inserts_updates_and_deletes(spark, odd, scratch):
    whole = read_table(spark, odd, "party")
    mirror = SyncedMirror(spark, scratch, "party", SCHEMAS["party"])
    assert mirror.rows().count() == 0
    old = whole.filter("party_id % 3 <> 0").withColumns({"segment": F.lit(None).cast("string"), "trade_name": F.concat("trade_name", F.lit(" "))})
    assert mirror.sync(old) == old.count()
    new = whole.filter("party_id % 4 <> 0")
    changed = mirror.sync(new)
    found = {r["row_key"]: r for r in mirror.changes(last=1).collect()}
    before, after = ({r["party_id"]: r for r in rows.collect()} for rows in (old, new))
    assert len(found) == changed and {k for k, r in found.items() if r["change"] == "DELETE"} == before.keys() - after.keys()
    assert {k for k, r in found.items() if r["change"] == "INSERT"} == after.keys() - before.keys()
    for k in before.keys() & after.keys():
        assert found[k]["changed_columns"] == [c for c in whole.columns if before[k][c] != after[k][c]]
    assert spark_rows(mirror.rows().select(*whole.columns))[1] == spark_rows(new)[1]
    assert mirror.sync(new) == 0 and mirror.changes().count() == len(before) + changed



def test_repeated_keys_fail_the_run(spark, odd, scratch):
    party = read_table(spark, odd, "party")
    twice = party.unionByName(party.orderBy("party_id").limit(1))
    mirror = SyncedMirror(spark, scratch, "party", SCHEMAS["party"])
    mirror.sync(twice)
    with pytest.raises(RuntimeError):
        mirror.sync(twice)  # both rows match both
    assert mirror.rows().count() == twice.count()
