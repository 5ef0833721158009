"""The shop's streaming jobs.

* ``requests_stream_ingest``: parse the request log as it arrives into typed
  per-route tables and a quarantine, each request once.
* ``cart_stream``: keep open carts current from the add-to-cart requests.
* ``revenue_by_month_stream``: keep monthly catalog-product revenue current as
  order lines arrive.
* ``daily_sales_stream``: keep daily sales current as bills and their lines arrive.

Repeated deliveries are removed with streaming de-duplication on the request or
line id; that state keeps every id seen (exact, whatever the lateness), which the
session's RocksDB state store holds on disk.  ``files_per_batch`` bounds a micro-batch.  ``dedup_horizon`` bounds it with a
watermark on the event time when the source guarantees a lateness limit.

Each ``start_*`` function returns the running query; the functions named like
the jobs run one to completion over the files present and return the result
table, which equals the batch job over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posy.functions.columns import line_value, month_of
from posy.plans.carts import (CART_ADD_COLUMNS, apply_cart_totals, cart_key_totals, open_bill_per_user,
                              open_cart_lines, parsed_cart_adds, typed_cart_adds)
from posy.sources.requests import parsed_requests_from_once, quarantined_requests, typed_requests
from posy.sources.tables import ShopTables
from posy.streaming.common import all_rows, fresh_run, latest_per_key, start_stream, table_stream, write_batch


def _once(df: DataFrame, key: str, event_time: str, dedup_horizon: str | None) -> DataFrame:
    if dedup_horizon:
        return df.withWatermark(event_time, dedup_horizon).dropDuplicatesWithinWatermark([key])
    return df.dropDuplicates([key])


# ---------------------------------------------------------------- request intake

PARSED_SCHEMA = "request_id BIGINT, received_at TIMESTAMP_NTZ, route STRING, user_id STRING, is_valid BOOLEAN"


def start_requests_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                          available_now: bool = True, trigger_interval: str = "1 minute",
                          dedup_horizon: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Parse the request log arriving in ``source`` into ``out``.

    Per micro-batch: ``out/parsed`` (every request once with is_valid),
    ``out/requests/<route>`` typed valid requests, ``out/requests/_quarantine``.
    """
    requests = _once(table_stream(spark, source, "shop_requests", files_per_batch), "request_id", "received_at", dedup_horizon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_requests_from_once(batch).persist()
        write_batch(parsed.select("request_id", "received_at", "route", "user_id", "is_valid"), batch_id,
                    f"{out}/parsed")
        for name, df in typed_requests(parsed).items():
            write_batch(df, batch_id, f"{out}/requests/{name}")
        write_batch(quarantined_requests(parsed), batch_id, f"{out}/requests/_quarantine")
        parsed.unpersist()

    return start_stream(requests, handle, checkpoint, "append", available_now, trigger_interval)


def read_ingested_requests(spark: SparkSession, out: str) -> DataFrame:
    return all_rows(spark, f"{out}/parsed", PARSED_SCHEMA)


def requests_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Run the request intake stream over the log in ``tables``; return the parsed requests."""
    run = fresh_run(spark, "requests_stream_ingest")
    start_requests_ingest(spark, tables, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_ingested_requests(spark, f"{run}/out")


# ---------------------------------------------------------------- carts

CART_SCHEMA = ("user_id STRING, id_bflower STRING, amount INT, price DECIMAL(18,2), txt_send_flower STRING, "
               "created_bill BOOLEAN")


def cart_start_state(start: ShopTables) -> tuple[DataFrame, DataFrame]:
    """The open bills and their lines at the start of a cart stream, persisted for its micro-batches."""
    open_bills = open_bill_per_user(start.bill_flower).persist()
    return open_bills, open_cart_lines(start, open_bills).persist()


def _parsed_adds(spark: SparkSession, source: str, dedup_horizon: str | None, files_per_batch: int | None) -> DataFrame:
    log = table_stream(spark, source, "shop_requests", files_per_batch).where(F.col("route") == "/add_cart")
    return parsed_cart_adds(_once(log, "request_id", "received_at", dedup_horizon))


def start_cart_quarantine(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                          trigger_interval: str = "1 minute", dedup_horizon: str | None = None,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Write add-to-cart requests that ``start_cart_stream`` can't use to ``out/quarantine``, each once with the reason."""
    unusable = quarantined_requests(_parsed_adds(spark, source, dedup_horizon, files_per_batch))
    return start_stream(unusable, lambda batch, batch_id: write_batch(batch, batch_id, f"{out}/quarantine"), checkpoint, "append",
                        available_now, trigger_interval)


def start_cart_stream(spark: SparkSession, source: str, start_tables, out: str, checkpoint: str,
                      available_now: bool = True, trigger_interval: str = "1 minute",
                      dedup_horizon: str | None = None,
                      start_state: tuple[DataFrame, DataFrame] | None = None,
                      files_per_batch: int | None = None) -> StreamingQuery:
    """Keep per-(user, product) cart lines current from the add-to-cart requests arriving in ``source``.

    The stream holds running totals per key (summed amount, earliest request's
    price and text); each micro-batch applies the updated keys' totals to the
    starting cart tables and records the resulting lines in ``out/cart_lines``.
    The starting state does not change while the stream runs, so the open bills
    and their lines are found once (``cart_start_state``); pass them to release
    them yourself when the stream ends, else they stay cached for the session.
    """
    start = ShopTables.of(spark, start_tables)
    totals = cart_key_totals(typed_cart_adds(_parsed_adds(spark, source, dedup_horizon, files_per_batch)))
    open_bills, cart_lines = start_state if start_state is not None else cart_start_state(start)

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = apply_cart_totals(start, batch, batch="cart-stream", open_bills=open_bills,
                                   cart_lines=cart_lines)
        write_batch(result.summary.select(*CART_ADD_COLUMNS), batch_id, f"{out}/cart_lines")

    return start_stream(totals, handle, checkpoint, "update", available_now, trigger_interval)


def read_cart_lines(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/cart_lines", ["user_id", "id_bflower"], CART_SCHEMA)


def cart_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the cart stream over the request log in ``tables``; return the final cart lines."""
    run = fresh_run(spark, "cart_stream")
    state = cart_start_state(ShopTables.of(spark, tables))
    unusable = start_cart_quarantine(spark, tables, f"{run}/out", f"{run}/quarantine_checkpoint")
    try:
        start_cart_stream(spark, tables, tables, f"{run}/out", f"{run}/checkpoint",
                          start_state=state).awaitTermination()
        unusable.awaitTermination()
    finally:
        for df in state:
            df.unpersist()
    return read_cart_lines(spark, f"{run}/out")


# ---------------------------------------------------------------- daily sales

SALES_SCHEMA = "day DATE, orders BIGINT, units BIGINT, revenue DECIMAL(38,2)"


def start_daily_sales(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                      trigger_interval: str = "1 minute", files_per_batch: int | None = None) -> StreamingQuery:
    """Keep daily sales current while bills and their lines both arrive in ``source``.

    A line meets its bill whichever comes first and however much later the other does, so the
    join keeps every bill and line in its state on disk.  Each micro-batch adds what newly met to
    ``out/orders``, summed per bill in a folder per day, and writes anew to ``out/daily`` only the
    days it touched.
    """
    bills = (table_stream(spark, source, "bill_flower", files_per_batch)
             .where(F.col("delete_up").isNull() & (F.col("status_send") >= 1))
             .select(F.col("id_bill_flower").alias("bill"), F.to_date("create_up").alias("day")).dropDuplicates(["bill"]))
    lines = (table_stream(spark, source, "bill_detail_flower", files_per_batch)
             .where("delete_up IS NULL AND bill_id_flower IS NOT NULL AND (id_bflower IS NOT NULL OR id_create_bflower IS NOT NULL)")
             .select("id_detail_flower", "bill_id_flower", "amount", "price").dropDuplicates(["id_detail_flower"]))
    met = lines.join(bills, F.col("bill_id_flower") == F.col("bill"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        orders = batch.groupBy("day", "bill").agg(F.sum("amount").alias("units"), F.sum(line_value()).alias("revenue")).persist()
        days = [r.day for r in orders.select("day").distinct().collect()]  # one date for each day of trade
        write_batch(orders.repartition("day"), batch_id, f"{out}/orders", "day")
        if days:
            so_far = spark.read.parquet(f"{out}/orders").where(F.col("day").isin(days))
            per_order = so_far.groupBy("day", "bill").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
            write_batch(per_order.groupBy("day").agg(F.count("*").alias("orders"), F.sum("units").alias("units"),
                                                     F.sum("revenue").cast("decimal(38,2)").alias("revenue")), batch_id, f"{out}/daily")
        orders.unpersist()

    return start_stream(met, handle, checkpoint, "append", available_now, trigger_interval)


def read_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/daily", ["day"], SALES_SCHEMA)


def daily_sales_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the daily sales stream over the bills and lines in ``tables``; return the daily table."""
    run = fresh_run(spark, "daily_sales_stream")
    start_daily_sales(spark, tables, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_daily_sales(spark, f"{run}/out")


# ---------------------------------------------------------------- monthly revenue

REVENUE_SCHEMA = "month STRING, total_payment DECIMAL(38,2)"


def start_revenue_by_month(spark: SparkSession, source: str, bills_tables, out: str, checkpoint: str,
                           available_now: bool = True, trigger_interval: str = "1 minute",
                           dedup_horizon: str | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep monthly catalog-product revenue current from order lines arriving in ``source``.

    Lines are joined to the (fixed) bill table; the running sum per month is
    recorded in ``out/revenue`` per micro-batch.
    """
    bills = (ShopTables.of(spark, bills_tables).bill_flower
             .where(F.col("delete_up").isNull() & (F.col("status_send") >= 1))
             .select(F.col("id_bill_flower").alias("_bill"), month_of("create_up").alias("month")))
    lines = table_stream(spark, source, "bill_detail_flower", files_per_batch)
    if dedup_horizon:
        raise ValueError("order lines carry no event time to bound de-duplication with")
    once = lines.dropDuplicates(["id_detail_flower"])
    live = once.where(F.col("delete_up").isNull() & F.col("id_bflower").isNotNull()
                      & F.col("bill_id_flower").isNotNull())
    monthly = (live.join(bills, live["bill_id_flower"] == bills["_bill"], "inner")
               .groupBy("month").agg(F.sum(line_value()).alias("total_payment")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, f"{out}/revenue")

    return start_stream(monthly, handle, checkpoint, "update", available_now, trigger_interval)


def read_monthly_revenue(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/revenue", ["month"], REVENUE_SCHEMA)


def revenue_by_month_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the monthly revenue stream over the order lines in ``tables``; return the monthly table."""
    run = fresh_run(spark, "revenue_by_month_stream")
    start_revenue_by_month(spark, tables, tables, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_monthly_revenue(spark, f"{run}/out")
