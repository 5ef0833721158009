"""Order lines without repeated deliveries, alone or joined to their bills.

The line table may hold a row twice (identical copies, same id_detail_flower).
Every figure counts a line once, so lines are de-duplicated after projecting
only the columns a job needs (less data through the shuffle).

Lines without a bill id cannot match a bill and are dropped before any join to
bills, which also keeps the null key from piling into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE_ID = "id_detail_flower"
BILL_OF_LINE = "bill_id_flower"


def distinct_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines with ``columns`` (plus the line id), each line once.

    Rows sharing a line id are identical copies, so a plain ``distinct`` over the
    projected columns keeps one per line; grouping on all columns needs no
    aggregation buffer and stays a hash aggregate.
    """
    cols = list(dict.fromkeys([LINE_ID, *columns]))
    return lines.select(*cols).distinct()


def lines_by_bill(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Lines that name a bill, each once, ready for work keyed by bill id.

    Copies are removed with map-side aggregation first.  Work keyed by bill then gets an
    exchange of its own, where partial aggregation and adaptive skew-join splitting spread
    a bill of any size.
    """
    cols = list(dict.fromkeys([LINE_ID, BILL_OF_LINE, *columns]))
    return lines.where(F.col(BILL_OF_LINE).isNotNull()).select(*cols).distinct()


def lines_with_bills(lines: DataFrame, bills: DataFrame, line_columns: Sequence[str],
                     bill_columns: Sequence[str]) -> DataFrame:
    """Each line (once) whose bill exists in ``bills``, with ``bill_columns``.

    ``bills`` is expected already filtered to the bills of interest and keyed by
    id_bill_flower (unique).  Output: the line id, ``line_columns``, bill_id_flower
    and ``bill_columns``.
    """
    left = lines_by_bill(lines, line_columns)
    right = bills.select(F.col("id_bill_flower").alias("_bill_key"), *bill_columns)
    return left.join(right, left[BILL_OF_LINE] == right["_bill_key"], "inner").drop("_bill_key")


def with_recipe(lines: DataFrame, key: str, recipes: DataFrame, recipe_key: str) -> DataFrame:
    """Each line with the columns of its recipe, null where it has none.

    Lines without ``key`` bypass the join, so that they don't meet in one task.
    """
    named = lines.where(F.col(key).isNotNull())
    found = named.join(recipes, named[key] == recipes[recipe_key], "left").drop(recipe_key)
    return found.unionByName(lines.where(F.col(key).isNull()), allowMissingColumns=True)
