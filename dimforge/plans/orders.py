"""The order warehouse of a trading business: orders by customer, segment, nation and region."""

from __future__ import annotations

from dimforge.plans.spec import Attribute, Entity, ExpressionKey, Lookup, Source, WarehouseSpec

# Source name, table it is read from, and the columns used with their types.
_SOURCES = {
    "region": {"r_regionkey": "int", "r_name": "string"},
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "customer": {"c_custkey": "bigint", "c_name": "string", "c_nationkey": "int", "c_mktsegment": "string"},
    "orders": {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp", "o_totalprice": "double"},
}
# Types that the keys need; the sources are typed already.
_KEYS = {"int", "bigint"}

ORDERS_SPEC = WarehouseSpec(
    sources={
        name: Source(name, f"{name}_stg", tuple(columns), tuple(columns)[:1], {c: t for c, t in columns.items() if t in _KEYS})
        for name, columns in _SOURCES.items()
    },
    entities=(
        Entity("regions", "entity", "region", Attribute("r_regionkey", "region_code"), "id_region", attributes=(Attribute("r_name", "region_name"),)),
        Entity(
            "nations", "entity", "nation", Attribute("n_nationkey", "nation_code"), "id_nation",
            attributes=(Attribute("n_name", "nation_name"),),
            lookups=(Lookup("n_regionkey", "id_region", "regions", "region_code", required=False),),
        ),
        Entity("segments", "lookup", "customer", Attribute("c_mktsegment", "segment_name"), "id_segment"),
        Entity(
            "customers", "entity", "customer", Attribute("c_custkey", "customer_code"), "id_customer",
            attributes=(Attribute("c_name", "customer_name"),),
            lookups=(
                Lookup("c_nationkey", "id_nation", "nations", "nation_code", required=False),
                Lookup("c_mktsegment", "id_segment", "segments", "segment_name", required=False),
            ),
        ),
        Entity(
            "order_facts", "entity", "orders", Attribute("o_orderkey", "order_code"), "id_fact",
            attributes=(Attribute("o_totalprice", "total_amount"),),
            lookups=(Lookup("o_custkey", "id_customer", "customers", "customer_code"),),
            expressions=(ExpressionKey("id_date", "year(o_orderdate) * 10000 + month(o_orderdate) * 100 + day(o_orderdate)"),),
        ),
    ),
)
