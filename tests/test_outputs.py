"""Written outputs: the command line, per-route request tables, and stream outputs."""

from __future__ import annotations

import os

from posy.__main__ import main
from posy.plans import carts
from posy.sources.tables import ShopTables
from posy.streaming import jobs


def test_command_line_run_and_apply(spark, sf0001, scratch):
    assert main(["run", "catalog_count", "--tables", sf0001, "--out", f"{scratch}/count"]) == 0
    assert spark.read.parquet(f"{scratch}/count").collect()[0].total > 0
    assert main(["apply", "cart_line_deletes", "--tables", sf0001, "--out", f"{scratch}/next"]) == 0
    removed = spark.read.parquet(f"{scratch}/next/summary").count()
    before = ShopTables(spark, sf0001).bill_detail_flower
    after = spark.read.parquet(f"{scratch}/next/bill_detail_flower")
    gone = before.join(after.select("id_detail_flower").distinct(), "id_detail_flower", "left_anti")
    assert gone.select("id_detail_flower").distinct().count() == removed


def test_stream_writes_route_tables_like_the_batch(spark, sf001, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    jobs.start_requests_ingest(spark, sf001, out, ckpt).awaitTermination()
    got = spark.read.parquet(f"{out}/requests/add_cart").count()
    assert got == carts.add_cart_requests(ShopTables(spark, sf001).shop_requests).count()
    assert os.path.isdir(f"{out}/requests/_quarantine")


def test_command_line_apply_of_each_change_job(spark, sf0001, scratch):
    from posy.jobs import CHANGE_JOBS
    for name in sorted(CHANGE_JOBS):
        assert main(["apply", name, "--tables", sf0001, "--out", f"{scratch}/{name}"]) == 0
        assert os.path.isdir(f"{scratch}/{name}/summary")
