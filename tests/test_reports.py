"""Sales reports against SQL over the same tables, and over a made-up shop worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from posy.plans import catalog, reports
from posy.sources.tables import ShopTables
from tests.oracle import assert_matches_sql

CASES = [
    (reports.bought_together, reports.BOUGHT_TOGETHER_SQL),
    (reports.customer_cohorts, reports.CUSTOMER_COHORTS_SQL),
    (reports.sales_by_facet, reports.SALES_BY_FACET_SQL),
    (catalog.payment_methods, catalog.PAYMENT_METHODS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, odd, query, sql):
    for folder in (sf001, odd):
        assert_matches_sql(query(spark, folder), sql, folder)


def shop(spark):
    """Made-up orders: u buys a and b twice (a year apart), v buys a, b and c once; product d is hidden."""
    bills = [("1", "u", dt.datetime(2023, 12, 31)), ("2", "u", dt.datetime(2024, 12, 1)), ("3", "v", dt.datetime(2023, 12, 1))]
    lines = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "b"), ("2", "a"), ("3", "a"), ("3", "b"), ("3", "c"), ("3", "d"),
             (None, "c")]
    return ShopTables.from_rows(spark, {
        "bunch_flowers": [{"id_bflower": p, "name_code": p.upper(), "status_flowers": int(p != "d"), "typef_id": 7}
                          for p in "abcd"],
        "facets": [{"id": 7, "type_name": "Roses"}],
        "bill_flower": [{"id_bill_flower": b, "user_customers_id": u, "status": 1, "status_send": 1, "create_up": at}
                        for b, u, at in bills],
        "bill_detail_flower": [{"id_detail_flower": str(i), "bill_id_flower": b, "id_bflower": p, "amount": 2}
                               for i, (b, p) in enumerate(lines)]})


def test_bought_together_by_hand(spark):
    rows = reports.bought_together(spark, shop(spark)).select("id_bflower", "rank", "related_id", "orders").collect()
    assert sorted(map(tuple, rows)) == [("a", 1, "b", 3), ("a", 2, "c", 1), ("b", 1, "a", 3), ("b", 2, "c", 1),
                                        ("c", 1, "a", 1), ("c", 2, "b", 1)]


def test_cohorts_by_hand(spark):
    rows = reports.customer_cohorts(spark, shop(spark)).collect()
    assert sorted(map(tuple, rows)) == [("2023-12", 0, 2, 2, 2), ("2023-12", 12, 1, 1, 2)]


def test_sales_by_facet_by_hand(spark):
    rows = reports.sales_by_facet(spark, shop(spark)).where("facet IN ('type', 'style')").collect()
    assert sorted(map(tuple, rows)) == [("2023-12", "style", None, None, 14, None), ("2023-12", "type", 7, "Roses", 14, None),
                                        ("2024-12", "style", None, None, 4, None), ("2024-12", "type", 7, "Roses", 4, None)]
