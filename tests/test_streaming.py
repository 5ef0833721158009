"""Streaming jobs end where the batch jobs do, also across a restart."""

from __future__ import annotations

import os
import shutil

import pytest

from posy.plans.carts import cart_add_batch
from posy.plans.orders import revenue_by_month_products
from posy.streaming import jobs
from tests.oracle import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cart_stream_equals_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = jobs.cart_stream(spark, path)
    assert rows(got.select(*cart_add_batch(spark, path).columns)) == rows(cart_add_batch(spark, path))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_revenue_stream_equals_batch(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = jobs.revenue_by_month_stream(spark, path)
    assert rows(got) == rows(revenue_by_month_products(spark, path))




def test_cart_stream_survives_restart_without_double_counting(spark, sf001, scratch):
    # The log arrives in two halves; the job is stopped after the first and
    # started again on the same checkpoint, and also sees the first half again.
    src = f"{scratch}/src"
    os.makedirs(src)
    staged = f"{scratch}/_staged"
    spark.read.parquet(f"{sf001}/shop_requests.parquet").repartition(4, "request_id").write.parquet(staged)
    files = sorted(f for f in os.listdir(staged) if f.endswith(".parquet"))
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for i, name in enumerate(files[:2]):
        shutil.copy(f"{staged}/{name}", f"{src}/shop_requests_{i}.parquet")
    jobs.start_cart_stream(spark, src, sf001, out, ckpt).awaitTermination()
    for i, name in enumerate(files[2:], start=2):
        shutil.copy(f"{staged}/{name}", f"{src}/shop_requests_{i}.parquet")
    shutil.copy(f"{staged}/{files[0]}", f"{src}/shop_requests_again.parquet")
    jobs.start_cart_stream(spark, src, sf001, out, ckpt).awaitTermination()
    got = jobs.read_cart_lines(spark, out)
    want = cart_add_batch(spark, sf001)
    assert rows(got.select(*want.columns)) == rows(want)
