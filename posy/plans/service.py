"""How long customers wait until staff confirm and finish their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.functions.columns import live, month_of
from posy.operators.running import running
from posy.plans.fulfilment import bill_payment_requests
from posy.plans.staff_edits import order_forms, order_writes
from posy.sources.tables import ShopTables, stored

CONFIRMED, DONE = [1], [2, 3]


def state_changes(t: ShopTables) -> DataFrame:
    """``id_bill_flower, at, state`` for each request that set an order's state, from customers' and staff's logs."""
    paid = bill_payment_requests(t).select("id_bill_flower", F.col("received_at").alias("at"), F.col("status_send").alias("state"))
    edited = order_writes(order_forms(t)).where("table_name = 'bill_flower' AND field = 'status_send'")
    return paid.unionByName(edited.select(F.col("id").alias("id_bill_flower"), F.col("received_at").alias("at"),
                                          F.col("value").cast("int").alias("state")))


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys, n, median`` of ``value``: the middle one, or the mean of the middle two.

    Exact without gathering a group: rows are numbered in order over many tasks, and only the middle
    ones are averaged.
    """
    numbered = running(rows.select(*keys, value, F.lit(1).cast("bigint").alias("one")), keys, [value], totals=["one"])
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n"))
    middle = F.col("one_before").isin(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    return numbered.join(sizes, keys).where(middle).groupBy(*keys, "n").agg(F.avg(value).alias("median"))


def fulfilment_times(spark: SparkSession, tables) -> DataFrame:
    """Per month of paid live orders: how many were confirmed and done, and the median hours until then.

    A step counts from its first request at or after the order; an order may be done without having
    been confirmed.
    """
    t = ShopTables.of(spark, tables)
    orders = t.bill_flower.where(live("bill_flower") & (F.col("status") == 1)).select(
        F.col("id_bill_flower").alias("bill"), F.col("create_up").alias("ordered_at"), month_of("create_up").alias("month"))
    changes = state_changes(t).where(F.col("state").isin(CONFIRMED + DONE))
    reached = (changes.join(orders, (F.col("id_bill_flower") == F.col("bill")) & (F.col("at") >= F.col("ordered_at")))
               .groupBy("bill", "month", "ordered_at", F.col("state").isin(DONE).alias("done")).agg(F.min("at").alias("at")))
    waited = (F.col("at") - F.col("ordered_at")).cast("interval second").cast("decimal(18,6)").cast("double") / 3600
    steps = medians(stored(reached.select("month", "done", waited.alias("hours")), "waiting_times"), ["month", "done"], "hours")
    months = orders.groupBy("month").agg(F.count("*").alias("orders"))

    def step(done: bool, column: str):
        return F.max(F.when(F.col("done") == done, F.col(column)))

    found = steps.groupBy("month").agg(step(False, "n").alias("confirmed"), step(True, "n").alias("done"),
                                       step(False, "median").alias("confirm_hours"), step(True, "median").alias("done_hours"))
    return months.join(found, "month", "left").select(
        "month", "orders", F.coalesce("confirmed", F.lit(0)).cast("bigint").alias("confirmed"),
        F.coalesce("done", F.lit(0)).cast("bigint").alias("done"), "confirm_hours", "done_hours")
