"""Names of the shop's queries and change jobs, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from posy.plans import (accounts, carts, catalog, change_feed, checkout, customers, deletes, fulfilment, integrity,
                        materials, orders, pricing, replay, reports, service, staff_edits)
from posy.streaming import abandoned, jobs as streams

# Every query of (spark, tables) returning a DataFrame, by name.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "storefront_catalog": catalog.storefront_catalog,
    "catalog_home": catalog.catalog_home,
    "catalog_related": catalog.catalog_related,
    "catalog_by_occasion": catalog.catalog_by_occasion,
    "catalog_by_size": catalog.catalog_by_size,
    "catalog_by_type": catalog.catalog_by_type,
    "facet_row_counts": catalog.facet_row_counts,
    "catalog_count": catalog.catalog_count,
    "best_sellers": catalog.best_sellers,
    "best_seller_row_count": catalog.best_seller_row_count,
    "best_sellers_paid": catalog.best_sellers_paid,
    "best_sellers_paid_approx": catalog.best_sellers_paid_approx,
    "product_images": catalog.product_images,
    "product_detail": catalog.product_detail,
    "product_record": catalog.product_record,
    "product_live_images": catalog.product_live_images,
    "product_components": catalog.product_components,
    "product_admin_list": catalog.product_admin_list,
    "products_per_type": catalog.products_per_type,
    "facet_options": catalog.facet_options,
    "stock_tiers_flowers": materials.stock_tiers_flowers,
    "stock_tiers_paper": materials.stock_tiers_paper,
    "stock_tiers_paper_money": materials.stock_tiers_paper_money,
    "stock_tiers_accessories": materials.stock_tiers_accessories,
    "stock_tiers_products": materials.stock_tiers_products,
    "flowers_available": materials.flowers_available,
    "paper_available": materials.paper_available,
    "paper_money_available": materials.paper_money_available,
    "accessories_list": materials.accessories_list,
    "preorder_materials": materials.preorder_materials,
    "material_options": materials.material_options,
    "flower_catalog": materials.flower_catalog,
    "flower_home_teaser": materials.flower_home_teaser,
    "customer_list": materials.customer_list,
    "bill_totals": orders.bill_totals,
    "revenue_by_month_custom": orders.revenue_by_month_custom,
    "revenue_by_month_products": orders.revenue_by_month_products,
    "revenue_total_custom": orders.revenue_total_custom,
    "revenue_total_products": orders.revenue_total_products,
    "active_months": orders.active_months,
    "monthly_revenue_by_kind": orders.monthly_revenue_by_kind,
    "units_per_product": orders.units_per_product,
    "admin_dashboard": orders.admin_dashboard,
    "preorder_kpis": orders.preorder_kpis,
    "order_kpis": orders.order_kpis,
    "order_list": orders.order_list,
    "preorder_list": orders.preorder_list,
    "bill_lines": orders.bill_lines,
    "bill_lines_all": orders.bill_lines_all,
    "material_demand_products": orders.material_demand_products,
    "material_demand_custom": orders.material_demand_custom,
    "open_carts": orders.open_carts,
    "order_tracking": orders.order_tracking,
    "preorder_tracking": orders.preorder_tracking,
    "customer_value": orders.customer_value,
    "bought_together": reports.bought_together,
    "customer_cohorts": reports.customer_cohorts,
    "sales_by_facet": reports.sales_by_facet,
    "payment_methods": catalog.payment_methods,
    "cart_add_batch": carts.cart_add_batch,
    "cart_line_updates": carts.cart_line_updates,
    "cart_line_deletes": carts.cart_line_deletes,
    "checkout_products": checkout.checkout_products,
    "checkout_custom": checkout.checkout_custom,
    "register_customers": accounts.register_customers,
    "duplicate_live_emails": accounts.duplicate_live_emails,
    "update_bill_payment": fulfilment.update_bill_payment,
    "fulfil_bills": fulfilment.fulfil_bills,
    "deplete_stock": fulfilment.deplete_stock,
    "deplete_stock_with_accessories": fulfilment.deplete_stock_with_accessories,
    "stock_tiers_after_fulfilment": fulfilment.stock_tiers_after_fulfilment,
    "pending_material_demand": fulfilment.pending_material_demand,
    "admin_soft_deletes": deletes.admin_soft_deletes,
    "soft_delete_cascade": deletes.soft_delete_cascade,
    "order_edits": staff_edits.order_edits,
    "catalog_edits": staff_edits.catalog_edits,
    "load_shop_tables": integrity.load_shop_tables,
    "dangling_references": integrity.dangling_references,
    "stock_allocation": fulfilment.stock_allocation,
    "price_in_force": pricing.price_in_force,
    "staff_change_feed": change_feed.staff_change_feed,
    "fulfilment_times": service.fulfilment_times,
    "buyers_by_period": customers.buyers_by_period,
    "customer_directory": customers.customer_directory,
    "linked_accounts": customers.linked_accounts,
    "replay_requests": replay.replay_requests,
    "requests_stream_ingest": streams.requests_stream_ingest,
    "cart_stream": streams.cart_stream,
    "revenue_by_month_stream": streams.revenue_by_month_stream,
    "daily_sales_stream": streams.daily_sales_stream,
    "abandoned_carts_stream": abandoned.abandoned_carts_stream,
}

def _cart_adds(spark, tables, keep=None):
    r = carts.apply_cart_adds(spark, tables, keep=keep)
    return {"summary": r.summary, "bill_flower": r.bill_flower, "bill_detail_flower": r.bill_detail_flower,
            "_quarantine": r.quarantine}


def _line_updates(spark, tables, keep=None):
    changed, lines = carts.apply_cart_line_updates(spark, tables)
    return {"summary": changed, "bill_detail_flower": lines}


def _line_deletes(spark, tables, keep=None):
    removed, lines = carts.apply_cart_line_deletes(spark, tables)
    return {"summary": removed, "bill_detail_flower": lines}


def _checkout(apply):
    def run(spark, tables, keep=None):
        r = apply(spark, tables, keep=keep)
        out = {"summary": r.summary, "send_flowers": r.send_flowers, "bill_flower": r.bill_flower,
               "bill_detail_flower": r.bill_detail_flower}
        if r.quarantine is not None:
            out["_quarantine"] = r.quarantine
        if r.detail_flowers is not None:
            out["detail_flowers"] = r.detail_flowers
        return out
    return run


def _registrations(spark, tables, keep=None):
    r = accounts.apply_registrations(spark, tables, keep=keep)
    return {"summary": r.accepted, "_rejected": r.rejected, "user_customers": r.user_customers}


def _bill_payments(spark, tables, keep=None):
    changed, bills = fulfilment.apply_bill_payments(spark, tables)
    return {"summary": changed, "bill_flower": bills}


def _fulfilment(spark, tables, keep=None):
    r = fulfilment.apply_fulfilment(spark, tables, keep=keep)
    return {"summary": r.summary, "bill_flower": r.bill_flower, **r.materials}


def _deplete(accessories):
    def run(spark, tables, keep=None):
        return {"summary": (fulfilment.deplete_stock_with_accessories if accessories
                            else fulfilment.deplete_stock)(spark, tables),
                **fulfilment.apply_deplete_stock(spark, tables, accessories)}
    return run


def _admin_deletes(spark, tables, keep=None):
    r = deletes.apply_admin_soft_deletes(spark, tables)
    return {"summary": r.summary, **r.tables}


def _cascade(spark, tables, keep=None):
    r = deletes.apply_soft_delete_cascade(spark, tables)
    return {"summary": r.summary, **r.tables}


def _staff_edits(apply):
    def run(spark, tables, keep=None):
        r = apply(spark, tables, keep=keep)
        return {"summary": r.summary, "_quarantine": r.quarantine, **r.tables}
    return run


# Change jobs: name -> function of (spark, tables, keep=None) giving the tables to write.  ``keep`` is
# applied to the part that several outputs share (the command line persists it while writing).
CHANGE_JOBS: dict[str, Callable[[SparkSession, str], dict[str, DataFrame]]] = {
    "cart_add_batch": _cart_adds,
    "cart_line_updates": _line_updates,
    "cart_line_deletes": _line_deletes,
    "checkout_products": _checkout(checkout.apply_checkout_products),
    "checkout_custom": _checkout(checkout.apply_checkout_custom),
    "register_customers": _registrations,
    "update_bill_payment": _bill_payments,
    "fulfil_bills": _fulfilment,
    "deplete_stock": _deplete(False),
    "deplete_stock_with_accessories": _deplete(True),
    "admin_soft_deletes": _admin_deletes,
    "soft_delete_cascade": _cascade,
    "order_edits": _staff_edits(staff_edits.apply_order_edits),
    "catalog_edits": _staff_edits(staff_edits.apply_catalog_edits),
}
