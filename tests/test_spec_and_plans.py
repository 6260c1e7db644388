from dataclasses import replace

import pytest
from dimforge.operators import analytics as A
from dimforge.plans.sales import SALES_SPEC
from dimforge.plans.spec import SpecError


def test_sales_spec_orders_parents_first():
    order = SALES_SPEC.load_order()
    assert order.index("dim_product_category") < order.index("dim_product")
    assert order.index("dim_location") < order.index("dim_customer") < order.index("fact_invoices")


def test_duplicate_table_is_rejected():
    with pytest.raises(SpecError):
        replace(SALES_SPEC, entities=SALES_SPEC.entities + SALES_SPEC.entities[:1]).validate()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans_have_no_python_or_cartesian_work(spark, tmp_root):
    fact = spark.createDataFrame(
        [(1, 1, 1, 20230105, 2, 10.0, None)],
        "id_fact bigint, id_customer bigint, id_product bigint, id_date int, quantity int, total_amount double,"
        " deleted_at timestamp",
    ).selectExpr("*", "CAST(total_amount AS DECIMAL(14,2)) AS amt").drop("total_amount") \
        .withColumnRenamed("amt", "total_amount")
    fact.write.parquet(f"{tmp_root}/fact")
    fact = spark.read.parquet(f"{tmp_root}/fact")
    cal = spark.createDataFrame([(20230105, 2023, 1, 1)], "date_id int, year smallint, month tinyint, quarter tinyint")
    cust = spark.createDataFrame([(1, 7, "Ana", 1)], "id_customer bigint, customer_code bigint, customer_name string,"
                                 " id_location bigint")
    loc = spark.createDataFrame([(1, "Lima")], "id_location bigint, city string")
    prod = spark.createDataFrame([(1, "Pala")], "id_product bigint, product_name string")
    for df in (
        A.sales_by_region(fact, cal, cust, loc, 2023),
        A.top_product_by_quarter(fact, cal, prod),
        A.loyal_customer_trends(fact, cal, cust, 2023, 5),
    ):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan
    year_plan = A.year_filter(fact, 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in year_plan and "id_date" in year_plan.split("PushedFilters")[1][:200]


def test_recommended_settings_scale_with_input():
    from dimforge.session import recommended_settings

    small = recommended_settings(50 * 1024**2, 8)
    large = recommended_settings(100 * 1024**4, 4000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) >= 250_000
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
