"""Bulk staff edits on any shop table."""

from __future__ import annotations

import datetime as dt

from posy.plans import edits
from posy.sources.tables import ShopTables

OLD = dt.datetime(2024, 1, 1)
NOW = dt.datetime(2026, 2, 3, 4, 5, 6)


def shop(spark):
    return ShopTables.from_rows(spark, {"paper": [
        {"id_paper": 1, "name_paper": "a", "amount_paper": 5, "ratio_paper": 1, "status_paper": 1},
        {"id_paper": 2, "name_paper": "b", "amount_paper": 5, "ratio_paper": 1, "status_paper": 1, "delete_up": OLD},
        {"id_paper": 3, "name_paper": "c", "amount_paper": 5, "ratio_paper": 1, "status_paper": 1}]})


def test_soft_delete_keys_restamps_without_live_guard(spark):
    keys = spark.createDataFrame([(1,), (2,), (2,), (7,)], "id_paper BIGINT")
    got = {r.id_paper: r.delete_up for r in edits.soft_delete_keys(spark, shop(spark), "paper", keys, NOW).collect()}
    assert got == {1: NOW, 2: NOW, 3: None}


def test_update_keys_respects_the_live_guard_when_asked(spark):
    changes = spark.createDataFrame([(1, "A", 0), (2, "B", 0)], "id_paper BIGINT, name_paper STRING, status_paper INT")
    guarded = {r.id_paper: (r.name_paper, r.status_paper)
               for r in edits.update_keys(spark, shop(spark), "paper", changes).collect()}
    assert guarded == {1: ("A", 0), 2: ("b", 1), 3: ("c", 1)}
    anyway = {r.id_paper: r.status_paper
              for r in edits.update_keys(spark, shop(spark), "paper", changes, live_only=False).collect()}
    assert anyway == {1: 0, 2: 0, 3: 1}


def test_insert_new_fills_the_shops_defaults(spark):
    rows = spark.createDataFrame([(9, "new")], "id_paper BIGINT, name_paper STRING")
    got = [r for r in edits.insert_new(spark, shop(spark), "paper", rows).collect() if r.id_paper == 9][0]
    assert (got.amount_paper, got.ratio_paper, got.img_paper, got.delete_up) == (0, 0, "", None)
