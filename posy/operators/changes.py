"""Set-level table changes: keyed updates, soft deletes, latest-request-wins.

The shop changes one row per web request.  A batch job receives many change
requests at once and applies them in one pass: the change rows are reduced to
one row per target key (a partial-then-final aggregate, so a hot key does not
gather its rows in one task), then joined to the target table and merged with
``when``/``coalesce``.  The result is a new version of the table with the same
columns in the same order, to be written next to the old one.

Generated ids are derived from the request data (``stable_id``) rather than
random: a recomputed task (after an executor is lost) produces the same ids, so
two tables written from one plan always agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stable_id(*parts: Column | str) -> Column:
    """A uuid-shaped text id derived from ``parts`` (same parts, same id)."""
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000"))
            for p in parts]
    h = F.md5(F.concat_ws("\u0001", *cols))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes last by ``order`` (later columns break ties)."""
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that comes first by ``order`` (later columns break ties)."""
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def soft_delete(target: DataFrame, key: str, stamps: DataFrame, deleted_col: str,
                stamp_col: str = "stamp") -> DataFrame:
    """Set ``deleted_col`` to the stamp of every row whose key is in ``stamps``.

    ``stamps`` has one row per key (``key``, ``stamp_col``).  There is no live
    guard: a row deleted before gets the new time.  Other rows are unchanged.
    """
    s = stamps.select(F.col(key).alias("_k"), F.col(stamp_col).alias("_stamp"))
    joined = target.join(s, target[key] == s["_k"], "left")
    return joined.select(*[F.when(F.col("_k").isNotNull(), F.col("_stamp")).otherwise(F.col(c)).alias(c)
                           if c == deleted_col else F.col(c) for c in target.columns])


def update_by_key(target: DataFrame, key: str, changes: DataFrame, columns: Sequence[str],
                  live_col: str | None = None) -> DataFrame:
    """Overwrite ``columns`` of rows whose key is in ``changes`` (one row per key).

    With ``live_col``, only rows where that deletion column is null change.
    """
    renamed = changes.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(renamed, target[key] == renamed["_k"], "left")
    hit = F.col("_k").isNotNull()
    if live_col:
        hit = hit & F.col(live_col).isNull()
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns
                           else F.col(c) for c in target.columns])


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns and types of ``like`` (missing ones null)."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in like.schema.fields])


def insert_rows(target: DataFrame, rows: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """``target`` with ``rows`` appended; a column ``rows`` lacks takes its default or null."""
    filled = rows
    for col, value in (defaults or {}).items():
        if col not in rows.columns:
            filled = filled.withColumn(col, F.lit(value))
    return target.unionByName(conform(filled, target))
