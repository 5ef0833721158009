"""Order, cart and revenue queries against their SQL statements."""

from __future__ import annotations

import pytest

from posy.plans import orders as o
from tests.oracle import assert_matches_sql

CASES = [
    (o.active_months, o.ACTIVE_MONTHS_SQL),
    (o.units_per_product, o.UNITS_PER_PRODUCT_SQL),
    (o.bill_lines_all, o.BILL_LINES_ALL_SQL),
    (o.bill_lines, o.BILL_LINES_SQL),
    (o.material_demand_products, o.MATERIAL_DEMAND_PRODUCTS_SQL),
    (o.material_demand_custom, o.MATERIAL_DEMAND_CUSTOM_SQL),
    (o.open_carts, o.OPEN_CARTS_SQL),
    (o.customer_value, o.CUSTOMER_VALUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_dashboard_summary_agrees_with_its_result_sets(spark, sf001):
    sets = o.admin_dashboard_sets(spark, sf001)
    summary = {r.result_set: (r.rows, r.value) for r in o.admin_dashboard(spark, sf001).collect()}
    assert set(summary) == set(sets)
    for name, df in sets.items():
        assert summary[name][0] == df.count()
    units = sum(r.total_amount for r in sets["units_per_product"].collect())
    assert summary["units_per_product"][1] == units
    assert summary["active_months"][1] is None


@pytest.mark.parametrize("name", ["revenue_by_month_custom", "revenue_by_month_products", "revenue_total_custom",
                                  "revenue_total_products"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_dashboard_revenue_sets_equal_the_standalone_queries(spark, request, folder, name):
    from tests.oracle import normalized
    path = request.getfixturevalue(folder)
    got = o.admin_dashboard_sets(spark, path)[name]
    want = getattr(o, name)(spark, path)
    assert got.columns == want.columns
    assert normalized(map(tuple, got.collect())) == normalized(map(tuple, want.collect()))
