"""Jobs over the given tables against DuckDB statements of the same results."""

import os

import pytest

from compare import diff
from dimforge.jobs import reports as RP


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_region_report_order(spark, small):
    rows = RP.report_sort(spark, small).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    months = [r.month for r in sorted(rows, key=lambda r: r.position)]
    assert months == sorted(months)
