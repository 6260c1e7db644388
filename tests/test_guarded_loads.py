"""A snapshot that lacks too many stored keys is held back until it is released."""

from dimforge.plans.sales import SALES_SPEC, SalesInputs
from dimforge.plans.warehouse import WarehouseLoader
from sample_tables import L1, L2, L3, write_tables


def contents(loader):
    return {name: sorted(map(str, df.collect())) for name, df in loader.tables().items()}


def test_held_loads_change_nothing_until_released(spark, tmp_path):
    loads = SalesInputs(spark, write_tables(spark, str(tmp_path / "raw"))).staged_loads(silver=str(tmp_path / "silver"))
    guarded = WarehouseLoader(spark, SALES_SPEC, str(tmp_path / "guarded"), max_missing_share=0.35)
    guarded.replay(loads)
    # Of the customers 1, 2, 3, 5 and 7, the second load lacks 2 and 5, the third 3 and 5.
    compared = {(r.source, r.load_date): (r.stored_keys, r.missing_keys, r.held) for r in guarded.comparisons().collect()}
    assert compared == {
        ("customers", L1): (0, 0, False), ("customers", L2): (5, 2, True), ("customers", L3): (5, 2, True),
        ("products", L1): (0, 0, False), ("products", L2): (2, 0, False), ("products", L3): (3, 0, False),
        ("invoices", L1): (0, 0, False), ("invoices", L2): (2, 0, False), ("invoices", L3): (3, 1, False),
    }
    never = WarehouseLoader(spark, SALES_SPEC, str(tmp_path / "never"))
    never.replay([(stamp, {s: df for s, df in staged.items() if stamp == L1 or s != "customers"}) for stamp, staged in loads])
    assert contents(guarded) == contents(never)

    written = len(guarded.manifest.rows())
    guarded.replay(loads)
    assert len(guarded.manifest.rows()) == written

    for stamp in (L2, L3):
        guarded.release("customers", stamp)
    guarded.replay(loads)
    whole = WarehouseLoader(spark, SALES_SPEC, str(tmp_path / "whole"))
    whole.replay(loads)
    assert contents(guarded) == contents(whole)
    assert guarded.comparisons().count() == 9 and not guarded.held()
