"""Staff edits of any shop table, applied by key in bulk.

The admin pages change one row per request: hide or show a row, rename it,
soft-delete it, add one.  These jobs take a whole table of such edits and
return the next version of the target table:

* ``soft_delete_keys``: stamp the deletion column of the named rows (no live
  guard: a deleted row gets the new time, as the shop does).
* ``update_keys``: overwrite the given columns of the named rows; with
  ``live_only`` rows already deleted keep their values, as the shop's product
  and material forms do, while status flags, names and images change either way.
* ``insert_new``: append rows, filling absent columns with the shop's defaults
  (0 for amounts, ratios and ids, the empty text for names) or null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from posy.operators.changes import insert_rows, soft_delete, update_by_key
from posy.sources.schema import DELETED_COL, KEY_COL
from posy.sources.tables import ShopTables


def soft_delete_keys(spark: SparkSession, tables, table: str, keys: DataFrame, stamp: dt.datetime) -> DataFrame:
    """Next version of ``table`` with the rows whose key is in ``keys`` stamped deleted at ``stamp``."""
    t = ShopTables.of(spark, tables)
    key = KEY_COL[table]
    ts = F.lit(stamp.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    stamps = keys.select(F.col(key)).distinct().select(key, ts.alias("stamp"))
    return soft_delete(t.table(table), key, stamps, DELETED_COL[table])


def update_keys(spark: SparkSession, tables, table: str, changes: DataFrame, live_only: bool = True) -> DataFrame:
    """Next version of ``table`` with the columns of ``changes`` overwritten by key.

    ``changes`` holds the table's key and the columns to set, one row per key.
    """
    t = ShopTables.of(spark, tables)
    key = KEY_COL[table]
    columns = [c for c in changes.columns if c != key]
    return update_by_key(t.table(table), key, changes, columns,
                         live_col=DELETED_COL[table] if live_only else None)


def insert_new(spark: SparkSession, tables, table: str, rows: DataFrame) -> DataFrame:
    """Next version of ``table`` with ``rows`` appended; absent columns take the shop's defaults.

    Numbers default to 0 and texts to the empty string, except the deletion
    column (live) and times, which stay null.
    """
    t = ShopTables.of(spark, tables)
    target = t.table(table)
    defaults = {}
    for f in target.schema.fields:
        if f.name == DELETED_COL[table] or f.name in rows.columns:
            continue
        if isinstance(f.dataType, NumericType):
            defaults[f.name] = 0
        elif isinstance(f.dataType, StringType):
            defaults[f.name] = ""
    return insert_rows(target, rows, defaults)
