"""Customer accounts: sign-ups from the request log and email conflicts.

Emails are compared by ``email_key``: trimmed of surrounding white space and
lower-cased, so " Ann@Shop.example" and "ann@shop.example" are one address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import email_key
from posy.operators.changes import first_per_key, insert_rows, stable_id
from posy.sources.requests import PARSED_REQUESTS_SQL_CTE, field, parsed_requests
from posy.sources.tables import ShopTables


def _given(col: F.Column) -> F.Column:
    """A request field, null when absent (missing, null or the empty string)."""
    return F.when(col != F.lit(""), col)


@dataclass
class RegistrationResult:
    accepted: DataFrame
    rejected: DataFrame
    user_customers: DataFrame


def apply_registrations(spark: SparkSession, tables, keep=None) -> RegistrationResult:
    """Accept sign-ups whose email no live account holds; the earliest request per email wins."""
    t = ShopTables.of(spark, tables)
    parsed = parsed_requests(t.shop_requests.where(F.col("route") == "/register")).where(F.col("is_valid"))
    reqs = parsed.select("request_id", "received_at", _given(field("$.email")).alias("email"),
                         _given(field("$.fname")).alias("fname"), _given(field("$.lname")).alias("lname"),
                         _given(field("$.tel")).alias("tel")).withColumn("email_key", email_key("email"))
    if keep is not None:
        reqs = keep(reqs)
    winners = first_per_key(reqs, ["email_key"], ["received_at", "request_id"])
    taken = (t.user_customers.where(F.col("delete_up").isNull())
             .select(email_key("email").alias("_key")).distinct())
    accepted = (winners.join(taken, winners["email_key"] == taken["_key"], "left_anti")
                .select("email_key", "request_id", "email", "fname", "lname", "tel"))
    held = winners.join(taken, winners["email_key"] == taken["_key"], "left_semi")
    rejected = (reqs.join(winners.select("email_key", F.col("request_id").alias("_win")), "email_key")
                .where(F.col("request_id") != F.col("_win"))
                .select("request_id", "email_key", F.lit("a newer request for this email").alias("reason"))
                .unionByName(held.select("request_id", "email_key",
                                         F.lit("email held by a live account").alias("reason"))))
    new_accounts = accepted.select(stable_id(F.lit("account"), "request_id").alias("id_uc"), "email", "fname",
                                   "lname", "tel")
    return RegistrationResult(
        accepted=accepted, rejected=rejected,
        user_customers=insert_rows(t.user_customers, new_accounts, defaults={"role": 0}))


def register_customers(spark: SparkSession, tables) -> DataFrame:
    """Accepted sign-ups: one row per new email with the winning request's fields."""
    return apply_registrations(spark, tables).accepted


REGISTER_CUSTOMERS_SQL = "WITH " + PARSED_REQUESTS_SQL_CTE + r""",
g AS (SELECT request_id, received_at, NULLIF(j->>'email', '') AS email, NULLIF(j->>'fname', '') AS fname,
             NULLIF(j->>'lname', '') AS lname, NULLIF(j->>'tel', '') AS tel
      FROM req WHERE route = '/register' AND is_valid),
k AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM g),
w AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY email_key ORDER BY received_at, request_id) AS rn FROM k),
taken AS (SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key FROM user_customers
          WHERE delete_up IS NULL)
SELECT email_key, request_id, email, fname, lname, tel FROM w
WHERE rn = 1 AND email_key NOT IN (SELECT email_key FROM taken WHERE email_key IS NOT NULL)
"""


def duplicate_live_emails(spark: SparkSession, tables) -> DataFrame:
    """Emails (compared by email_key) held by two or more live accounts."""
    t = ShopTables.of(spark, tables)
    return (t.user_customers.where(F.col("delete_up").isNull())
            .groupBy(email_key("email").alias("email_key"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.min("id_uc").alias("first_id"))
            .where(F.col("accounts") >= 2))


DUPLICATE_LIVE_EMAILS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_key, COUNT(*) AS accounts, MIN(id_uc) AS first_id
FROM user_customers WHERE delete_up IS NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""
