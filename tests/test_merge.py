import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimforge.functions.dates import load_ts_literal
from dimforge.operators import merge
from dimforge.operators.batch import Parent, prepare_batch
from dimforge.operators.keys import Lookup, assign_ids, hot_codes, lookup_keys
from dimforge.operators.merge import empty_target, merge_classify, merge_snapshot
from dimforge.plans.sales import SALES_SPEC

KEY = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType())])


def _apply(spark, target, rows, stamp, max_id, **kw):
    batch = spark.createDataFrame(rows, KEY)
    out = merge_snapshot(target, batch, key="key", attributes=["value"], id_col="id",
                         load_ts=load_ts_literal(stamp), max_id=max_id, **kw)
    return spark.createDataFrame(out.collect(), out.schema)


def _ts(stamp):
    return dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")


def test_lifecycle_update_revive_delete_insert(spark):
    t1, t2, t3 = "20240101000000", "20240201000000", "20240301000000"
    table = empty_target(spark, "id", KEY)
    table = _apply(spark, table, [("a", 1), ("b", 2), ("c", 3)], t1, 0)
    table = _apply(spark, table, [("a", None), ("d", 4)], t2, 3)
    table = _apply(spark, table, [("a", None), ("b", 9), ("e", 5)], t3, 4)
    got = {r.key: (r.id, r.value, r.created_at, r.updated_at, r.deleted_at) for r in table.collect()}
    assert got == {
        "a": (1, None, _ts(t1), _ts(t3), None),
        "b": (2, 9, _ts(t1), _ts(t3), None),
        "c": (3, 3, _ts(t1), None, _ts(t3)),
        "d": (4, 4, _ts(t2), None, _ts(t3)),
        "e": (5, 5, _ts(t3), None, None),
    }


def test_empty_batch_soft_deletes_everything(spark):
    table = _apply(spark, empty_target(spark, "id", KEY), [("a", 1), ("b", 2)], "20240101000000", 0)
    after = _apply(spark, table, [], "20240201000000", 2)
    assert after.count() == 2
    assert after.where(F.col("deleted_at").isNull()).count() == 0


def test_partial_batch_and_rejected_keys_are_left_alone(spark):
    table = _apply(spark, empty_target(spark, "id", KEY), [("a", 1), ("b", 2)], "20240101000000", 0)
    partial = _apply(spark, table, [("a", 5)], "20240201000000", 2, delete_missing=False)
    assert {r.key: r.deleted_at for r in partial.collect()} == {"a": None, "b": None}
    rejected = spark.createDataFrame([("b",)], "key string")
    kept = _apply(spark, table, [("a", 5)], "20240201000000", 2, rejected_keys=rejected)
    row_b = kept.where("key = 'b'").first()
    assert row_b.deleted_at is None and row_b.updated_at is None and row_b.value == 2


def test_ids_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 500).select((F.col("id") * 7919 % 1000).alias("k")).distinct()
    ids_a = {r.k: r.sid for r in assign_ids(keys.repartition(1), ["k"], "sid", 10).collect()}
    ids_b = {r.k: r.sid for r in assign_ids(keys.repartition(13), ["k"], "sid", 10).collect()}
    assert ids_a == ids_b
    assert sorted(ids_a.values()) == list(range(11, 11 + len(ids_a)))
    ordered = [ids_a[k] for k in sorted(ids_a)]
    assert ordered == sorted(ordered)


def test_merge_classify_never_matches_null(spark):
    t = spark.createDataFrame([(1,), (2,), (None,)], "k bigint")
    s = spark.createDataFrame([(2,), (3,), (None,)], "k bigint")
    got = {(r.k, r.side) for r in merge_classify(t, s, "k").collect()}
    assert got == {(1, "target_only"), (2, "both"), (3, "source_only")}


def test_hot_codes_are_dealt_to_several_tasks(spark):
    """Two columns of codes, one half a single code: every row keeps its right ids, and its repeats."""
    rows = [(i % 400, 7 if i % 2 else i, f"n{i % 5}" if i % 3 else "hot") for i in range(4000)] + [(1, None, None), (1, None, None), (2, -5, "none")]
    facts = spark.createDataFrame(rows, "id long, code long, name string")
    codes = spark.createDataFrame([(c, c * 10) for c in range(0, 4001)], "code long, sid long")
    names = spark.createDataFrame([(f"n{i}", i) for i in range(4)] + [("hot", 99)], "name string, nid long")
    lookups = [Lookup("code", codes, "code", "sid", "code_id"), Lookup(F.col("name"), names, "name", "nid", "name_id")]
    assert hot_codes(facts, {"code": F.col("code"), "name": F.col("name")}, 100) == {"code": {7: 2}, "name": {"hot": 2}}
    assert hot_codes(facts, {"code": F.col("code")}, 5000) == {"code": {}}
    by_name = {f"n{i}": i for i in range(4)} | {"hot": 99}
    want = sorted(((*r, None if r[1] in (None, -5) else r[1] * 10, by_name.get(r[2])) for r in rows), key=str)
    for kw in ({"hot_rows": 100}, {"hot_rows": 10_000}):
        assert sorted(map(tuple, lookup_keys(facts, lookups, **kw).collect()), key=str) == want
    small = [Lookup("code", codes, "code", "sid", "code_id", 4001), Lookup("name", names, "name", "nid", "name_id", 5)]
    assert sorted(map(tuple, lookup_keys(facts, small).collect()), key=str) == want
    assert not Lookup("name", names, "name", "nid", "x", 500_000).small(1_000_000) and not lookups[0].small(1_000_000)
    assert lookup_keys(facts.limit(0), lookups, hot_rows=1).count() == 0


def test_batch_of_numbers_is_dealt_like_the_stored_table(spark):
    day, other = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    rows = [
        (1, day, 1, 1, 2, 10), (1, day, 1, 1, 2, 10),  # an exact repeat counts once
        (2, day, 1, 1, 2, 10), (2, day, 1, 1, None, 10),  # differ in a NULL alone
        (3, day, 1, 1, None, 7), (3, day, 1, 1, 7, None),
        (4, day, 1, 1, None, None), (4, day, 1, 1, None, None),
        (5, day, 1, 1, 1, 1), (5, other, 1, 1, 1, 1),
        (6, day, 9, 1, 1, 1),  # no such customer
        (None, day, 1, 1, 1, 1),
    ]
    staged = spark.createDataFrame(rows, "ID long, Fecha date, ClienteID long, ProductoID long, Cantidad long, Total long")
    staged = staged.withColumn("Total", F.col("Total").cast("decimal(14,2)"))
    parents = {
        "dim_customer": Parent(spark.sql("SELECT 1L AS customer_code, 11L AS id_customer"), "id_customer", 1),
        "dim_product": Parent(spark.sql("SELECT 1L AS product_code, 21L AS id_product"), "id_product", 1),
        "dim_date": Parent(spark.sql("SELECT explode(array(20240105, 20240106)) AS date_id"), "date_id", 2),
    }
    batch = prepare_batch(SALES_SPEC.entity("fact_invoices"), staged, parents, "20240201000000", partitions=7)
    assert batch.accepted.rdd.getNumPartitions() == 7
    assert sorted((r.invoice_id, r.quantity, r.total_amount, r.id_customer) for r in batch.accepted.collect()) == [
        (1, 2, 10, 11), (4, None, None, 11)]
    assert {(r.natural_key, r.reason, r.rows) for r in batch.rejects.collect()} == {
        (None, "null_key", 1), ("2", "repeated_key", 2), ("3", "repeated_key", 2), ("5", "repeated_key", 2), ("6", "unresolved_reference", 1)}


def test_new_rows_stay_in_place_while_their_keys_are_numbered(spark, monkeypatch):
    numbered = []
    monkeypatch.setattr(merge, "assign_ids", lambda df, *a: numbered.append(df.columns) or assign_ids(df, *a))
    out = _apply(spark, empty_target(spark, "id", KEY), [("b", 2), ("a", 1), ("c", None)], "20240101000000", 4, partitions=3)
    assert numbered == [["key"]]
    assert {(r.id, r.key, r.value) for r in out.collect()} == {(5, "a", 1), (6, "b", 2), (7, "c", None)}
