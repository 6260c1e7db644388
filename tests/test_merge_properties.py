from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from dimforge.functions.dates import load_ts_literal
from dimforge.operators.merge import empty_target, merge_snapshot

KEY = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.LongType())])
STAMPS = ["20240101000000", "20240201000000", "20240301000000", "20240401000000"]

loads = st.lists(
    st.dictionaries(st.integers(0, 30), st.one_of(st.none(), st.integers(-5, 5)), max_size=12),
    min_size=1,
    max_size=4,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batches=loads)
def test_merge_invariants(spark, batches):
    table = empty_target(spark, "id", KEY)
    max_id = 0
    seen: dict[int, int] = {}
    for stamp, batch in zip(STAMPS, batches):
        rows = spark.createDataFrame(sorted(batch.items()), KEY)
        out = merge_snapshot(table, rows, key="key", attributes=["value"], id_col="id",
                             load_ts=load_ts_literal(stamp), max_id=max_id)
        table = spark.createDataFrame(out.collect(), out.schema)
        got = {r.key: r for r in table.collect()}
        # No key ever disappears, and ids never change.
        assert set(seen) <= set(got)
        assert all(got[k].id == i for k, i in seen.items())
        # Ids are unique and dense; new keys get ids in key order after the old ones.
        ids = sorted(r.id for r in got.values())
        assert ids == list(range(1, len(ids) + 1))
        new = sorted(set(got) - set(seen))
        assert [got[k].id for k in new] == list(range(max_id + 1, max_id + 1 + len(new)))
        # Live keys are exactly the keys of the newest full snapshot, with its values.
        assert {k for k, r in got.items() if r.deleted_at is None} == set(batch)
        assert all(got[k].value == v for k, v in batch.items())
        seen = {k: r.id for k, r in got.items()}
        max_id = len(ids)
