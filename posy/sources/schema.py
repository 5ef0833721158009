"""Declared schemas of the shop tables.

Every job reads its inputs with these schemas instead of inferring them, so a
changed export is caught at read time rather than producing silently different
types downstream.  Ids of catalog rows, accounts, bills, lines and bundles are
text (uuid style); material and facet ids are long, with 0 meaning "none".
Money is DECIMAL(18,2); times are timestamps without a zone.
"""

from __future__ import annotations

import re

SHOP_SCHEMAS: dict[str, str] = {
    "bunch_flowers": (
        "id_bflower STRING, name_code STRING, price DECIMAL(18,2), description STRING, "
        "typef_id BIGINT, scalar_id BIGINT, id_style BIGINT, chance_id BIGINT, "
        "id_flower BIGINT, paper_id BIGINT, paper_m_id BIGINT, acc_id BIGINT, "
        "status_flowers INT, delete_up TIMESTAMP_NTZ"),
    "image_all": "id_image STRING, url_image STRING, id_bflower STRING, delete_at TIMESTAMP_NTZ",
    "user_customers": (
        "id_uc STRING, email STRING, fname STRING, lname STRING, nname STRING, tel STRING, "
        "role INT, delete_up TIMESTAMP_NTZ"),
    "send_flowers": (
        "id_send_flowers STRING, fname STRING, lname STRING, nname STRING, tel STRING, "
        "txt_address STRING, street STRING, district STRING, subdistrict STRING, province STRING, "
        "zip_code STRING, code_send STRING, date_send TIMESTAMP_NTZ, delete_up TIMESTAMP_NTZ"),
    "bill_flower": (
        "id_bill_flower STRING, txt_id_order STRING, user_customers_id STRING, status INT, "
        "status_send INT, url_payment STRING, total_payment DECIMAL(18,2), send_flowers_id STRING, "
        "comment STRING, create_up TIMESTAMP_NTZ, delete_up TIMESTAMP_NTZ"),
    "bill_detail_flower": (
        "id_detail_flower STRING, bill_id_flower STRING, id_bflower STRING, id_create_bflower STRING, "
        "amount INT, price DECIMAL(18,2), txt_send_flower STRING, delete_up TIMESTAMP_NTZ"),
    "detail_flowers": (
        "id_df STRING, flower_id BIGINT, paper_id BIGINT, pm_id BIGINT, acc_id BIGINT, "
        "create_up TIMESTAMP_NTZ, delete_up TIMESTAMP_NTZ"),
    "flowers": (
        "id_flower BIGINT, name STRING, meaning STRING, color_id BIGINT, ratio_flower INT, "
        "amount_flower INT, price_flower DECIMAL(18,2), url_image STRING, status_flowers INT, "
        "delete_up TIMESTAMP_NTZ"),
    "paper": (
        "id_paper BIGINT, name_paper STRING, price_paper DECIMAL(18,2), img_paper STRING, "
        "amount_paper INT, ratio_paper INT, status_paper INT, delete_up TIMESTAMP_NTZ"),
    "paper_money": (
        "id_pm BIGINT, name_pm STRING, price_pm DECIMAL(18,2), img_pm STRING, amount_pm INT, "
        "ratio_pm INT, status_paper_money INT, delete_at TIMESTAMP_NTZ"),
    "accessories": (
        "id_acc BIGINT, name_acc STRING, price_acc DECIMAL(18,2), img_acc STRING, amount_acc INT, "
        "status_acc INT, delete_at TIMESTAMP_NTZ"),
    "facets": (
        "id BIGINT, type_name STRING, type_status INT, type_delete_up TIMESTAMP_NTZ, chance_name STRING, "
        "chance_status INT, chance_delete_up TIMESTAMP_NTZ, style_name STRING, style_status INT, "
        "style_delete_up TIMESTAMP_NTZ, scalar_name STRING, scalar_status INT, scalar_delete_up TIMESTAMP_NTZ, "
        "color_name STRING, color_delete_up TIMESTAMP_NTZ"),
    "payment": "id BIGINT, name_bank STRING, image STRING, delete_up TIMESTAMP_NTZ",
    "shop_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, user_id STRING, body STRING"),
    "staff_edits": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, user_id STRING, body STRING"),
}

# The eleven tables that requests change.
EXPORTED_TABLES = [
    "bunch_flowers", "image_all", "user_customers", "send_flowers", "bill_flower",
    "bill_detail_flower", "detail_flowers", "flowers", "paper", "paper_money", "accessories",
]

# Soft-delete column of each table: three tables use delete_at, the rest delete_up.
DELETED_COL: dict[str, str] = {
    "bunch_flowers": "delete_up", "image_all": "delete_at", "user_customers": "delete_up",
    "send_flowers": "delete_up", "bill_flower": "delete_up", "bill_detail_flower": "delete_up",
    "detail_flowers": "delete_up", "flowers": "delete_up", "paper": "delete_up",
    "paper_money": "delete_at", "accessories": "delete_at",
}

# Key column of each table (its first column).
KEY_COL: dict[str, str] = {name: SHOP_SCHEMAS[name].split(" ", 1)[0] for name in SHOP_SCHEMAS}


def column_names(table: str) -> list[str]:
    """Column names of ``table`` in declared order."""
    parts = re.split(r",(?![^()]*\))", SHOP_SCHEMAS[table])
    return [part.strip().split(" ", 1)[0] for part in parts]
