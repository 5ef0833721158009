"""Change jobs from the request log against their SQL statements."""

from __future__ import annotations

import pytest

from posy.plans import accounts, carts, checkout, deletes, fulfilment
from tests.oracle import assert_matches_sql

CASES = [
    (carts.cart_add_batch, carts.CART_ADD_BATCH_SQL),
    (carts.cart_line_updates, carts.CART_LINE_UPDATES_SQL),
    (carts.cart_line_deletes, carts.CART_LINE_DELETES_SQL),
    (accounts.register_customers, accounts.REGISTER_CUSTOMERS_SQL),
    (accounts.duplicate_live_emails, accounts.DUPLICATE_LIVE_EMAILS_SQL),
    (fulfilment.update_bill_payment, fulfilment.UPDATE_BILL_PAYMENT_SQL),
    (fulfilment.deplete_stock, fulfilment.DEPLETE_STOCK_SQL),
    (fulfilment.deplete_stock_with_accessories, fulfilment.DEPLETE_STOCK_WITH_ACCESSORIES_SQL),
    (deletes.admin_soft_deletes, deletes.ADMIN_SOFT_DELETES_SQL),
    (deletes.soft_delete_cascade, deletes.SOFT_DELETE_CASCADE_SQL),
    (fulfilment.fulfil_bills, fulfilment.FULFIL_BILLS_SQL),
    (fulfilment.stock_tiers_after_fulfilment, fulfilment.STOCK_TIERS_AFTER_FULFILMENT_SQL),
    (checkout.checkout_products, checkout.CHECKOUT_PRODUCTS_SQL),
    (checkout.checkout_custom, checkout.CHECKOUT_CUSTOM_SQL),
    (fulfilment.pending_material_demand, fulfilment.PENDING_MATERIAL_DEMAND_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)
