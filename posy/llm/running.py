"""Running totals over a whole table in a given order, without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from posy.llm.shared import stored


def running_totals(rows: DataFrame, order: list[str], amounts: list[str]) -> DataFrame:
    """Add ``<amount>_before`` for each amount: its total over all earlier rows.

    Rows are dealt into ranges of ``order``; each range sums its own rows, and only the
    totals per range (one row for each partition) are summed in a single task.  Rows
    that tie in ``order`` lie in one range and keep a stable place there, because the
    dealt rows are stored once before their totals are read.
    """
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    dealt = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    placed = stored(
        dealt.select("*", *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_{a}_in_range") for a in amounts]),
        "running_totals")
    ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("_range").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
               .select("_range", *[F.coalesce(F.sum(f"_{a}").over(ranges), F.lit(0)).alias(f"_{a}_carried")
                                   for a in amounts]))
    return (placed.join(carried, "_range")
            .select(*rows.columns,
                    *[(F.col(f"_{a}_carried") + F.col(f"_{a}_in_range")).alias(f"{a}_before") for a in amounts]))
