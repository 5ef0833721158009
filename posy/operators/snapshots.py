"""The difference between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that differ between two snapshots with equal columns: id, change, changed_columns.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` lists the columns whose values
    differ, in alphabetical order, and is null for the other two.  Null differs from every value.  Copies
    of a row count once; rows with a null key are left out.

    Only a 64-bit hash of each value is shuffled, however long the texts are, and both snapshots are
    read once.
    """
    values = sorted(c for c in before.columns if c != key)
    sides = ["before", "after"]
    hashed = [df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), F.lit(side).alias("side"),
        *[F.xxhash64(F.col(c).isNull(), F.col(c)).alias(f"h{i}") for i, c in enumerate(values)])
        for side, df in zip(sides, (before, after), strict=True)]
    both = hashed[0].unionByName(hashed[1]).groupBy("id").agg(
        *[F.max(F.when(F.col("side") == side, True)).alias(side) for side in sides],
        *[F.max(F.when(F.col("side") == side, F.col(f"h{i}"))).alias(f"{side}{i}") for side in sides for i in range(len(values))])
    differs = [F.when(F.col(f"before{i}") != F.col(f"after{i}"), F.lit(c)) for i, c in enumerate(values)]
    change = (F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed")
              .when(F.coalesce(*differs).isNotNull(), "changed"))
    return (both.select("id", change.alias("change"), F.array_compact(F.array(*differs)).alias("columns"))
            .where("change IS NOT NULL")
            .select("id", "change", F.when(F.col("change") == "changed", F.col("columns")).alias("changed_columns")))
