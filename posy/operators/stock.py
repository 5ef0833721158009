"""Stock tier counts over a material or product table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tier_counts(rows: DataFrame, q: Column, names: tuple[str, str, str, str] = (
        "total", "total_available", "total_almost", "total_sold_out")) -> DataFrame:
    """One row: row count, rows with q > 3, rows with 1 <= q <= 3, rows with q = 0.

    ``q`` is the number of bouquets a row's stock allows.  Rows with a negative
    or null q count only in the total.  On no rows the total is 0 and the three
    tier sums are null, as a SQL SUM over nothing.
    """
    total, available, almost, sold_out = names
    return rows.select(q.alias("_q")).agg(
        F.count(F.lit(1)).alias(total),
        F.sum(F.when(F.col("_q") > 3, 1).otherwise(0)).cast("bigint").alias(available),
        F.sum(F.when(F.col("_q").between(1, 3), 1).otherwise(0)).cast("bigint").alias(almost),
        F.sum(F.when(F.col("_q") == 0, 1).otherwise(0)).cast("bigint").alias(sold_out))
