import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from dimforge.jobs import context
from dimforge.jobs import duckdb_statements as S
from dimforge.plans.sales import SALES_SPEC, SalesInputs
from dimforge.plans.warehouse import LoadCheckError, LoadStopped, WarehouseLoader
from sample_tables import L1, L2, L3, write_tables


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    return write_tables(spark, folder)


def _load(spark, sample, root, loads=None, **kw):
    inp = SalesInputs(spark, sample)
    wl = WarehouseLoader(spark, SALES_SPEC, root, **kw)
    wl.replay(inp.staged_loads(loads, silver=f"{root}/silver"))
    return wl


@pytest.fixture(scope="module")
def built(spark, sample, tmp_path_factory):
    return _load(spark, sample, str(tmp_path_factory.mktemp("wh")))


def _ts(stamp):
    return dt.datetime.strptime(stamp, "%Y%m%d%H%M%S")


TABLE_SQL = {
    "dim_location": S.DIM_LOCATION_SQL,
    "dim_segment": S.DIM_SEGMENT_SQL,
    "dim_product_category": S.DIM_PRODUCT_CATEGORY_SQL,
    "dim_product": S.DIM_PRODUCT_SQL,
    "dim_customer": S.DIM_CUSTOMER_SQL,
    "fact_invoices": S.FACT_INVOICES_SQL,
    "dim_date": S.CALENDAR_SQL,
}


@pytest.mark.parametrize("name", sorted(TABLE_SQL))
def test_tables_equal_closed_form(built, sample, name):
    assert diff(built.table(name), duck(sample), TABLE_SQL[name]) is None


def test_rejects_equal_closed_form(built, sample):
    assert diff(built.rejects(), duck(sample), S.LOAD_REJECTS_SQL) is None


def test_customer_lifecycle(built):
    rows = {r.customer_code: r for r in built.table("dim_customer").collect()}
    assert sorted(rows) == [1, 2, 3, 5, 6, 7, 8, 9]
    # Code 6 had two versions in the first load, one in the second.
    assert rows[6].created_at == _ts(L2) and rows[6].id_customer == 6
    assert rows[2].deleted_at is None and rows[2].updated_at == _ts(L3)
    assert rows[3].deleted_at == _ts(L3)
    assert rows[5].id_location is None
    assert rows[1].id_segment is None and rows[1].customer_name == "Ana Ruiz"
    assert [rows[c].id_customer for c in (1, 2, 3, 5)] == [1, 2, 3, 4]
    assert rows[8].id_customer < rows[9].id_customer


def test_exact_text_members(built):
    cities = {r.city for r in built.table("dim_location").collect()}
    assert {"Lima", "lima", "Cusco"} <= cities and "C" * 51 not in cities
    segments = {r.segment_name for r in built.table("dim_segment").collect()}
    assert {"Grande", "Grande "} <= segments


def test_fact_rules(built):
    facts = {r.invoice_id: r for r in built.table("fact_invoices").collect()}
    assert 101 not in facts and 102 not in facts and 103 not in facts and 104 not in facts
    assert facts[100].total_amount == pytest.approx(26) and facts[100].deleted_at == _ts(L3)
    assert facts[105].quantity == -1
    assert facts[107].quantity == 5 and facts[107].updated_at == _ts(L3)
    reasons = {(r.natural_key, r.reason) for r in built.rejects().where("table_name = 'fact_invoices'").collect()}
    assert ("103", "repeated_key") in reasons and ("104", "too_large") in reasons
    assert ("102", "unresolved_reference") in reasons and ("101", "unresolved_reference") in reasons
    assert (None, "null_key") in reasons


def test_summary(built):
    got = {r.table_name: (r.rows, r.live_rows, r.deleted_rows) for r in built.summary().collect()}
    assert got["dim_date"] == (1096, 1096, 0)
    assert got["dim_customer"][0] == 8


def test_restart_equals_uninterrupted(spark, sample, built, tmp_path):
    root = str(tmp_path / "restart")
    inp = SalesInputs(spark, sample)
    loads = inp.staged_loads(silver=f"{root}/silver")
    first = WarehouseLoader(spark, SALES_SPEC, root)
    first.replay(loads[:1])
    with pytest.raises(LoadStopped):
        first.replay(loads, stop_after=4)
    assert first.recorded_loads() == {L1}
    again = WarehouseLoader(spark, SALES_SPEC, root)
    again.replay(loads)
    for name in TABLE_SQL:
        a = sorted(map(tuple, again.table(name).collect()), key=repr)
        b = sorted(map(tuple, built.table(name).collect()), key=repr)
        assert a == b, name


def test_failed_check_publishes_nothing(spark, sample, tmp_path, monkeypatch):
    root = str(tmp_path / "fail")
    wl = _load(spark, sample, root, loads=[L1, L2])
    before = {n: v.path for n, v in wl.versions().items()}
    original = WarehouseLoader._merge_entity

    def failing(self, entity, *args):
        if entity.name == "fact_invoices":
            raise LoadCheckError("planted failure")
        return original(self, entity, *args)

    monkeypatch.setattr(WarehouseLoader, "_merge_entity", failing)
    inp = SalesInputs(spark, sample)
    with pytest.raises(LoadCheckError):
        wl.replay(inp.staged_loads([L3]))
    wl.manifest.refresh()
    assert {n: v.path for n, v in wl.versions().items()} == before
    assert wl.recorded_loads() == {L1, L2}


def test_rerun_same_load_only_moves_stamps(spark, sample, tmp_path):
    root = str(tmp_path / "rerun")
    wl = _load(spark, sample, root)
    before = {r.invoice_id: r for r in wl.table("fact_invoices").collect()}
    inp = SalesInputs(spark, sample)
    staged = dict(inp.staged_loads([L3])[0][1])
    wl.apply_load(L3, {"invoices": staged["invoices"]}, only=["fact_invoices"])
    after = {r.invoice_id: r for r in wl.table("fact_invoices").collect()}
    assert before.keys() == after.keys()
    for k, r in after.items():
        b = before[k]
        assert (r.id_fact, r.quantity, r.total_amount, r.deleted_at, r.created_at) == (
            b.id_fact, b.quantity, b.total_amount, b.deleted_at, b.created_at)
        if b.created_at == _ts(L3):
            assert r.updated_at == _ts(L3)


def test_partial_batches_never_delete(spark, sample, tmp_path):
    wl = _load(spark, sample, str(tmp_path / "partial"), delete_missing=False)
    assert wl.table("fact_invoices").where(F.col("deleted_at").isNotNull()).count() == 0


def test_bucketed_storage_gives_same_tables_and_skips_the_stored_shuffle(spark, sample, built, tmp_path):
    wl = _load(spark, sample, str(tmp_path / "bucketed"), buckets=4)
    for name in TABLE_SQL:
        a = sorted(map(tuple, wl.table(name).collect()), key=repr)
        b = sorted(map(tuple, built.table(name).collect()), key=repr)
        assert a == b, name
    fact = wl.table("fact_invoices")
    batch = spark.createDataFrame([(100, 1)], "invoice_id bigint, x int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = fact.join(batch, "invoice_id", "left")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = [line for line in plan.splitlines() if "FileScan" in line and "dimforge_v_" in line][0]
    assert "Bucketed: true" in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_large_tables_have_a_bucket_per_part_of_a_shuffle(spark, sample, monkeypatch):
    rows = SalesInputs(spark, sample).snapshots("invoices").count()
    for most, wanted in ((rows, 1), (rows - 1, 4), (1, rows)):
        monkeypatch.setattr(context, "ROWS_PER_BUCKET", most)
        assert context.buckets(spark, sample)["fact_invoices"] == wanted


def test_pipelined_replay_stops_recording_at_the_failed_load(spark, sample, tmp_path, monkeypatch):
    original = WarehouseLoader._merge_entity

    def failing(self, entity, stamp, *args):
        if entity.name == "fact_invoices" and stamp == L2:
            raise LoadCheckError("planted failure")
        return original(self, entity, stamp, *args)

    monkeypatch.setattr(WarehouseLoader, "_merge_entity", failing)
    root = str(tmp_path / "pipelined-fail")
    inp = SalesInputs(spark, sample)
    wl = WarehouseLoader(spark, SALES_SPEC, root)
    with pytest.raises(LoadCheckError):
        wl.replay(inp.staged_loads())
    wl.manifest.refresh()
    assert wl.recorded_loads() == {L1}
    monkeypatch.setattr(WarehouseLoader, "_merge_entity", original)
    wl.replay(inp.staged_loads())
    assert diff(wl.table("fact_invoices"), duck(sample), S.FACT_INVOICES_SQL) is None
