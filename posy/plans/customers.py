"""Customers as people: their directory, accounts of one person, and buyers over any range of months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from posy.functions.columns import email_key, live, month_of, strip
from posy.operators.changes import last_per_key
from posy.operators.groups import linked_groups
from posy.operators.running import running
from posy.sources.tables import ShopTables, new_folder, stored

#: Letters of a phone number that tell people apart, whatever prefix it is written with.
PHONE_DIGITS = 8
#: Edits by which two names of one phone's owner may differ.
NAME_EDITS = 2
#: Sketches of 2 ** 16 cells: a standard error of 0.4 %, at most 64 KB a day.
SKETCH_SIZE = 16

SUMMARY = "day date, orders long, customers binary, since date"


def customer_directory(spark: SparkSession, tables) -> DataFrame:
    """Every live customer with their position in Thai dictionary order, by first name, last name and id.

    Case and surrounding white space don't matter.  Names are dealt into ranges of that order, so no
    task sorts the whole directory.
    """
    t = ShopTables.of(spark, tables)

    def sorted_as(name: str) -> Column:
        return F.collate(F.coalesce(strip(name), F.lit("")), "th_CI")

    customers = t.user_customers.where(live("user_customers") & (F.col("role") == 0)).select(
        F.col("id_uc").alias("id"), "fname", "lname", sorted_as("fname").alias("first"), sorted_as("lname").alias("last"),
        F.lit(1).cast("bigint").alias("one"))
    placed = running(customers, [], ["first", "last", "id"], totals=["one"])
    return placed.select((F.col("one_before") + 1).alias("position"), "id", "fname", "lname")


def _similar_names(names: DataFrame) -> DataFrame:
    """Links between rows (``phone, name, a``) of one phone whose names differ by ``NAME_EDITS`` or fewer.

    A name is cut into one part more than there may be edits, so a similar name holds one of its parts
    unchanged, moved by no more places than there are edits.  Only names that share such a part are
    compared, which keeps a number that very many people give from pairing all of them.
    """
    several = names.groupBy("phone").agg(F.count("*").alias("n")).where("n > 1").select("phone")
    names = names.join(several, "phone", "left_semi").withColumn("size", F.length("name"))
    part = F.explode(F.sequence(F.lit(0), F.lit(NAME_EDITS))).alias("part")
    start = F.floor(F.col("part") * F.col("length") / (NAME_EDITS + 1)).cast("int")
    width = F.floor((F.col("part") + 1) * F.col("length") / (NAME_EDITS + 1)).cast("int") - start
    parts = (names.select("phone", "name", "a", F.col("size").alias("length"), part)
             .withColumn("text", F.substring("name", start + 1, width)))
    places = F.explode(F.sequence(F.greatest(start - NAME_EDITS, F.lit(0)),
                                  F.least(start + NAME_EDITS, F.col("size") - width))).alias("place")
    # The longer name looks for parts of names as long as itself or shorter.
    lengths = F.explode(F.sequence(F.greatest(F.col("size") - NAME_EDITS, F.lit(0)), F.col("size"))).alias("length")
    looked_for = (names.select("*", lengths).select("*", part).select("*", places)
                  .select("phone", "length", "part", F.substring("name", F.col("place") + 1, width).alias("text"),
                          F.col("name").alias("other"), F.col("a").alias("b")).distinct())
    return (parts.join(looked_for, ["phone", "length", "part", "text"])
            .where((F.col("a") != F.col("b")) & (F.levenshtein("name", "other") <= NAME_EDITS)).select("a", "b"))


def same_people(accounts: DataFrame) -> DataFrame:
    """``id_uc, person, accounts`` for each account that shares its owner with another.

    Two accounts are one person's if their emails are equal, or if their phones are and their names
    nearly so; such links chain.  ``person`` is the smallest id of the group, ``accounts`` its size.
    A blank email, or a phone of fewer than ``PHONE_DIGITS`` digits, links nothing.
    """
    digits = F.regexp_replace("tel", "[^0-9]", "")
    name = F.lower(F.concat(F.coalesce("fname", F.lit("")), F.lit(" "), F.coalesce("lname", F.lit(""))))
    known = stored(accounts.select(
        "id_uc", F.when(email_key("email") != "", email_key("email")).alias("email"),
        F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS))).alias("phone"), name.alias("name")),
        "accounts")

    def shared(*keys: str) -> tuple[DataFrame, DataFrame]:
        """The least account of each key, and links from the others to it."""
        given = known.where(F.col(keys[0]).isNotNull())
        least = given.groupBy(*keys).agg(F.min("id_uc").alias("a"))
        return least, given.join(least, list(keys)).select("a", F.col("id_uc").alias("b"))

    _, by_email = shared("email")
    names, by_name = shared("phone", "name")
    people = linked_groups(by_email.union(by_name).union(_similar_names(names)))
    sizes = people.groupBy("least").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "least").select(F.col("node").alias("id_uc"), F.col("least").alias("person"), "accounts")


def linked_accounts(spark: SparkSession, tables) -> DataFrame:
    """Live accounts that belong to one person."""
    return same_people(ShopTables.of(spark, tables).user_customers.where(live("user_customers")))


def summarise_days(spark: SparkSession, tables, folder: str, since: dt.date = dt.date(1900, 1, 1)) -> None:
    """Write one summary per day with orders into ``folder``: their number and a sketch of who ordered.

    Only orders from the day ``since`` on are read.  A day's summary replaces those of runs with an
    earlier ``since``, and a run replaces one with the same ``since``, so a job that failed can simply
    run again.  A day that has lost all its orders keeps its last summary.
    """
    orders = ShopTables.of(spark, tables).bill_flower.where(
        live("bill_flower") & (F.col("status") == 1) & (F.col("create_up") >= F.lit(since).cast("timestamp_ntz")))
    days = orders.groupBy(F.col("create_up").cast("date").alias("day")).agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("user_customers_id", F.lit(SKETCH_SIZE)).alias("customers"))
    (days.withColumn("since", F.lit(since)).write.partitionBy("since").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(folder))


def buyers_between(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and different customers of every range of active months, from the day summaries in ``folder``.

    ``customers`` is an estimate; one who ordered in several months of a range counts once.  Each
    range adds one month's sketch to that of the range before it.
    """
    days = last_per_key(spark.read.schema(SUMMARY).parquet(folder), ["day"], ["since"])
    months = (days.groupBy(month_of("day").alias("last_month"))
              .agg(F.sum("orders").alias("n"), F.hll_union_agg("customers").alias("sketch")))
    # One row per month of the calendar, so this window stays small.
    until = Window.orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = months.withColumn("firsts", F.collect_list("last_month").over(until)).select(
        F.explode("firsts").alias("first_month"), "last_month", "n", "sketch")
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranges.select("first_month", "last_month", F.sum("n").over(so_far).alias("orders"),
                         F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("customers"))


def buyers_by_period(spark: SparkSession, tables) -> DataFrame:
    """Orders and different customers of every range of active months."""
    folder = new_folder(spark, "buyers_by_day")
    summarise_days(spark, tables, folder)
    return buyers_between(spark, folder)
