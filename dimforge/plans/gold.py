"""Gold reports over one published warehouse version."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators import analytics as A
from dimforge.operators.running_sums import as_facts, monthly_sums, signed_changes, with_changes
from dimforge.plans.manifest import Manifest
from dimforge.plans.warehouse import Version, WarehouseLoader
from dimforge.sources.files import write_csv, write_observed

GOLD = "gold"
# The running sums that reports are made from; ``db_table`` names the fact version that they hold.
SUMS = "sums"
FACTS = "fact_invoices"
REPORTS = ("top_product_by_quarter", "loyal_customer_trends", "loyal_customer_products", "sales_by_region")


def gold_reports(
    tables: Mapping[str, DataFrame], *, cohort_year: int = 2024, k: int = 5, region_year: int = 2023
) -> dict[str, DataFrame]:
    """The four reports, all computed from the same table versions."""
    f, d = tables["fact_invoices"], tables["dim_date"]
    c, p, loc = tables["dim_customer"], tables["dim_product"], tables["dim_location"]
    return {
        "top_product_by_quarter": A.top_product_by_quarter(f, d, p),
        "loyal_customer_trends": A.loyal_customer_trends(f, d, c, cohort_year, k),
        "loyal_customer_products": A.loyal_customer_products(f, d, c, p, cohort_year, k),
        "sales_by_region": A.sales_by_region(f, d, c, loc, region_year),
    }


def in_report_order(name: str, report: DataFrame) -> DataFrame:
    """A report read back from several files, in the order that it is published in."""
    if name != "sales_by_region":
        return report
    return report.orderBy("month", F.collate("region", "UNICODE_CI"), "region")


def current_sums(warehouse: WarehouseLoader, manifest: Manifest, root: str) -> DataFrame:
    """Monthly sums of the published facts, brought up to date from the last ones kept.

    Only facts that differ between the two versions are added up.  They may be
    any two: after a load that arrived late, the sums follow the corrected facts.
    """
    spark, now = warehouse.spark, warehouse.versions()[FACTS]
    kept = manifest.latest(SUMS).get(FACTS)
    if kept is not None and kept["db_table"] == now.path:
        return spark.read.parquet(kept["path"])
    facts = warehouse.open(FACTS, now)
    if kept is None:
        sums = monthly_sums(facts)
    else:
        before = warehouse.open(FACTS, Version(kept["db_table"], 0, 0, 0, kept["buckets"]))
        sums = with_changes(spark.read.parquet(kept["path"]), signed_changes(before, facts))
    path = f"{root}/sums/{uuid.uuid4().hex[:12]}"
    rows = write_observed(sums, path)["rows"]
    stamp = max(warehouse.recorded_loads())
    manifest.append([{"step": SUMS, "source": FACTS, "load_date": stamp, "record_count": rows, "db_table": now.path, "path": path, "buckets": now.buckets}])
    return spark.read.parquet(path)


def publish_reports(warehouse: WarehouseLoader, manifest: Manifest, root: str, **choice: int) -> list[dict]:
    """Write the reports as Parquet and header CSV from one warehouse version, and record them together.

    Without a published fact table there is nothing to report.
    """
    if FACTS not in warehouse.versions():
        return []
    stamp = max(warehouse.recorded_loads())
    reports = gold_reports(warehouse.tables() | {FACTS: as_facts(current_sums(warehouse, manifest, root))}, **choice)

    def write(item: tuple[str, DataFrame]) -> dict:
        name, report = item
        tag = f"{stamp}-{uuid.uuid4().hex[:12]}"
        path = f"{root}/gold/{name}/{tag}"
        rows = write_observed(report, path)["rows"]
        write_csv(in_report_order(name, warehouse.spark.read.parquet(path)), f"{root}/gold_csv/{name}/{tag}", single_file=True)
        return {"step": GOLD, "source": name, "load_date": stamp, "record_count": rows, "db_table": name, "path": path}

    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        entries = list(pool.map(write, reports.items()))
    manifest.append(entries)
    return entries
