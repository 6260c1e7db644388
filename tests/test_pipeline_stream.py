import pytest

from compare import diff, duck
from dimforge.jobs import duckdb_statements as S
from dimforge.jobs.landing import load_manifest
from dimforge.plans.pipeline import GOLD, INGEST, STAGING, SalesPipeline
from dimforge.plans.sales import SalesInputs
from dimforge.plans.warehouse import STEP
from sample_tables import L1, L2, L3, write_tables


@pytest.fixture(scope="module")
def sample(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def test_nightly_refresh_is_idempotent(spark, sample, tmp_path):
    pipe = SalesPipeline(SalesInputs(spark, sample), str(tmp_path / "nightly"))
    first = sorted(map(tuple, pipe.refresh().collect()))
    entries = len(pipe.manifest.rows())
    second = sorted(map(tuple, SalesPipeline(SalesInputs(spark, sample), str(tmp_path / "nightly")).refresh().collect()))
    assert first == second
    pipe.manifest.refresh()
    assert len(pipe.manifest.rows()) == entries
    steps = {(r["step"], r["load_date"]) for r in pipe.manifest.rows()}
    for stamp in (L1, L2, L3):
        assert {(INGEST, stamp), (STAGING, stamp), (STEP, stamp), (GOLD, stamp)} <= steps
    con = duck(sample)
    assert diff(pipe.warehouse.table("fact_invoices"), con, S.FACT_INVOICES_SQL) is None


def test_a_changed_value_in_a_landed_load_is_found(spark, sample, tmp_path):
    pipe = SalesPipeline(SalesInputs(spark, sample), str(tmp_path / "landed"))
    pipe.ingest()
    assert pipe.altered_loads().count() == 0
    rows = pipe.landed("products").where(f"load_date = '{L2}'").drop("load_date").collect()
    changed = [(r.ID, r.Nombre, r.Precio, r.Categoria) if r.ID == "11" else tuple(r) for r in rows]
    spark.createDataFrame(changed, "ID string, Nombre string, Categoria string, Precio string").write.mode("overwrite").parquet(f"{pipe.bronze}/products/load_date={L2}")
    assert [tuple(r) for r in pipe.altered_loads().collect()] == [("products", L2, 3, 3)]


def test_only_announced_sources_are_staged(spark, sample, tmp_path):
    controls = spark.read.parquet(f"{sample}/load_controls.parquet").where(f"NOT (source = 'products' AND load_date = '{L2}')")
    for table in ("customer_snapshots", "product_snapshots", "invoice_snapshots"):
        spark.read.parquet(f"{sample}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    controls.write.parquet(f"{tmp_path}/load_controls.parquet")
    staged = {(r.source, r.load_date) for r in load_manifest(spark, str(tmp_path)).collect() if r.step == STAGING}
    assert ("products", L2) not in staged and {("customers", L2), ("products", L1), ("products", L3)} <= staged and len(staged) == 8
