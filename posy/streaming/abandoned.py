"""Abandoned carts from the request log read as a stream.

A cart is a run of one customer's add-to-cart requests, each at most ``PATIENCE`` after the one
before and without a checkout in between.  It is abandoned once ``PATIENCE`` has passed since its
last request without a checkout.

Requests arrive late, and a late one can join, split or rescue carts found before.  So each
micro-batch finds anew the carts that its requests can reach: those that end less than ``PATIENCE``
before the customer's first new request, and all later ones.  It reads the requests of these carts
from the months they lie in, not the whole history.

Under ``out`` lie ``events`` (requests that matter, in a folder per month), ``carts`` (each cart as
last found, one without requests if it no longer exists), ``clock`` (the latest time in the log) and
``due`` (what each micro-batch found abandoned for the first time, for the reminders).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posy.functions.columns import month_of
from posy.sources.requests import field, parsed_requests_from_once
from posy.streaming.common import fresh_run, latest_per_key, start_stream, table_stream, write_batch, written_rows

PATIENCE = "INTERVAL 7 DAYS"
ADD, CHECKOUT = "/add_cart", "/payment_insert_bill"
CART_KEY = ["user_id", "started_at", "first_request"]
CARTS_SCHEMA = ("user_id STRING, started_at TIMESTAMP_NTZ, first_request BIGINT, last_at TIMESTAMP_NTZ, requests BIGINT, "
                "products ARRAY<STRING>, bought BOOLEAN")
REPORT = ["user_id", "started_at", "last_at", "requests", "products"]


def cart_events(requests: DataFrame) -> DataFrame:
    """Valid add-to-cart and checkout requests: user_id, at, request_id, product (null for a checkout)."""
    parsed = parsed_requests_from_once(requests.where(F.col("route").isin(ADD, CHECKOUT))).where("is_valid")
    return parsed.select(field("$.user_id").alias("user_id"), F.col("received_at").alias("at"), "request_id",
                         F.when(F.col("route") == ADD, field("$.id_bflower")).alias("product"))


def carts_of(events: DataFrame) -> DataFrame:
    """All carts of ``events`` (each once), with ``bought`` telling whether a checkout followed in time."""
    in_order = Window.partitionBy("user_id").orderBy("at", "request_id")
    event = F.struct("at", F.col("product").isNull().alias("checkout"))
    seen = events.select("*", F.lag(event).over(in_order).alias("before"), F.lead(event).over(in_order).alias("next"))
    starts = F.col("before").isNull() | F.col("before.checkout") | (F.col("at") > F.col("before.at") + F.expr(PATIENCE))
    numbered = (seen.withColumn("cart", F.count(F.when(F.col("product").isNotNull() & starts, True)).over(in_order))
                .where("product IS NOT NULL"))
    place = F.struct("at", "request_id")
    in_time = F.coalesce(F.col("next.checkout") & (F.col("next.at") <= F.col("at") + F.expr(PATIENCE)), F.lit(False))
    return (numbered.groupBy("user_id", "cart")
            .agg(F.min(place).alias("first"), F.max("at").alias("last_at"), F.count("*").alias("requests"),
                 F.sort_array(F.collect_set("product")).alias("products"), F.max_by(in_time, place).alias("bought"))
            .select("user_id", F.col("first.at").alias("started_at"), F.col("first.request_id").alias("first_request"), "last_at",
                    "requests", "products", "bought"))


def _carts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, f"{out}/carts", CART_KEY, CARTS_SCHEMA).where("requests > 0")


def _update_carts(spark: SparkSession, new: DataFrame, batch_id: int, out: str) -> None:
    """Find the carts again that the new events can reach; ``new`` is already in ``out/events``."""
    touched = new.groupBy("user_id").agg(F.min("at").alias("first_new"))
    reached = (_carts(spark, out).join(touched, "user_id").where(F.col("last_at") + F.expr(PATIENCE) >= F.col("first_new"))
               .drop("first_new").persist())
    starts = reached.groupBy("user_id").agg(F.min("started_at").alias("first_cart"))
    since = (touched.join(starts, "user_id", "left")
             .select("user_id", F.least("first_new", "first_cart").alias("since")).persist())
    month = since.agg(month_of(F.min("since"))).first()[0]
    if month:
        # A request delivered twice lies there twice.
        events = (spark.read.schema("user_id STRING, at TIMESTAMP_NTZ, request_id BIGINT, product STRING, month STRING, batch_id BIGINT")
                  .parquet(f"{out}/events").where(F.col("month") >= month)
                  .join(since, "user_id").where("at >= since").select("user_id", "at", "request_id", "product").distinct())
        carts = carts_of(events).persist()
        gone = reached.join(carts, CART_KEY, "left_anti").withColumn("requests", F.lit(0).cast("bigint"))
        write_batch(carts.unionByName(gone), batch_id, f"{out}/carts")
        carts.unpersist()
    since.unpersist()
    reached.unpersist()


def start_abandoned_carts(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True,
                          trigger_interval: str = "1 minute", files_per_batch: int | None = None) -> StreamingQuery:
    """Keep the carts of the request log arriving in ``source`` current, and report abandoned ones as they fall due."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = cart_events(batch).withColumn("month", month_of("at")).persist()
        write_batch(new.repartition("month"), batch_id, f"{out}/events", "month")
        write_batch(batch.agg(F.max("received_at").alias("latest")), batch_id, f"{out}/clock")
        _update_carts(spark, new, batch_id, out)
        told = written_rows(spark, f"{out}/due")
        due = read_abandoned_carts(spark, out)
        if told is not None:
            due = due.join(told.where(F.col("batch_id") < batch_id), REPORT, "left_anti")
        write_batch(due, batch_id, f"{out}/due")
        new.unpersist()
        batch.unpersist()

    return start_stream(table_stream(spark, source, "shop_requests", files_per_batch), handle, checkpoint, "append", available_now,
                        trigger_interval)


def read_abandoned_carts(spark: SparkSession, out: str) -> DataFrame:
    """Carts abandoned as far as the log has come: user_id, started_at, last_at, requests, products."""
    clock = written_rows(spark, f"{out}/clock")
    latest = clock.agg(F.max("latest")).first()[0] if clock is not None else None
    return _carts(spark, out).where(~F.col("bought") & (F.col("last_at") + F.expr(PATIENCE) < F.lit(latest).cast("timestamp_ntz"))).select(*REPORT)


def abandoned_carts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Run the abandoned-cart stream over the request log in ``tables``; return the carts left without a checkout."""
    run = fresh_run(spark, "abandoned_carts_stream")
    start_abandoned_carts(spark, tables, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    return read_abandoned_carts(spark, f"{run}/out")
