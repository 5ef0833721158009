"""Running totals and last known values per key, where one key may hold most of the rows.

A window over a key's rows would sort them all in one task.  Here rows are dealt into ranges of
(key, order), so a large key spans many tasks.  Each range runs over its own rows; what a range
hands on to later ranges of the same key is one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from posy.sources.tables import stored


def running(rows: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Sequence[str] = (),
            lasts: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a running column for each of ``totals`` and ``lasts``, per ``keys`` in ``order``.

    ``<column>_before`` is the sum of a column of ``totals`` over earlier rows (0 if there is none).
    ``last_<column>`` is the latest value of a column of ``lasts`` that isn't null, up to the row itself.
    Rows that tie in ``order`` come in any order, so it should be unique where that matters.  Null keys
    form a group like any other.
    """
    dealt = stored(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "running")
    so_far = Window.partitionBy("_range", *keys).orderBy(*order)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    up_to = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = dealt.select("*", *[F.sum(c).over(earlier).alias(f"_sum_{c}") for c in totals],
                          *[F.last(c, ignorenulls=True).over(up_to).alias(f"_last_{c}") for c in lasts])

    place = F.struct(*order)
    handed_on = dealt.groupBy(*keys, "_range").agg(
        *[F.sum(c).alias(f"_{c}") for c in totals],
        *[F.max_by(c, F.when(F.col(c).isNotNull(), place)).alias(f"_{c}") for c in lasts])
    ranges = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # Only keys that go on from one range to the next: at most one for each border between ranges.
    carried = (handed_on.select(
        *[F.col(k).alias(f"_key_{i}") for i, k in enumerate(keys)], F.col("_range").alias("_to"),
        F.count("*").over(ranges).alias("_earlier"),
        *[F.sum(f"_{c}").over(ranges).alias(f"_carried_{c}") for c in totals],
        *[F.last(f"_{c}", ignorenulls=True).over(ranges).alias(f"_carried_{c}") for c in lasts])
        .where("_earlier > 0"))
    same = [F.col("_range") == F.col("_to"), *[F.col(k).eqNullSafe(F.col(f"_key_{i}")) for i, k in enumerate(keys)]]
    return within.join(carried, same, "left").select(
        *rows.columns,
        *[(F.coalesce(f"_carried_{c}", F.lit(0)) + F.coalesce(f"_sum_{c}", F.lit(0))).alias(f"{c}_before") for c in totals],
        *[F.coalesce(f"_last_{c}", f"_carried_{c}").alias(f"last_{c}") for c in lasts])
