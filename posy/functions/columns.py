"""Column expressions shared by the shop jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed to the parquet scan where they are predicates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from posy.sources.schema import DELETED_COL


def live(table: str, prefix: str | None = None) -> Column:
    """Row is not soft-deleted (its table's deletion column is null)."""
    name = DELETED_COL[table]
    return F.col(f"{prefix}.{name}" if prefix else name).isNull()


def visible_product() -> Column:
    """A catalog product shown in the storefront: live and status 1."""
    return F.col("delete_up").isNull() & (F.col("status_flowers") == 1)


def bouquets(amount: Column | str, ratio: Column | str) -> Column:
    """How many bouquets a stock allows: floor(amount / ratio) as BIGINT.

    Null when the ratio is 0 or either operand is null (division by zero gives
    no value instead of failing the job); negative stock gives a negative count.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    ratio = F.col(ratio) if isinstance(ratio, str) else ratio
    return F.floor(F.try_divide(amount.cast("double"), ratio.cast("double"))).cast("bigint")


def month_of(ts: Column | str) -> Column:
    """Calendar month label 'yyyy-MM' of a timestamp without zone."""
    return F.date_format(ts, "yyyy-MM")


def line_value(price: str = "price", amount: str = "amount") -> Column:
    """Value of an order line: unit price times amount, exact decimal."""
    return F.col(price) * F.col(amount)


def strip(text: Column | str) -> Column:
    """Text without surrounding white space (tabs and line breaks included)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def email_key(email: Column | str) -> Column:
    """Email compared without surrounding white space or letter case."""
    return F.lower(strip(email))


def number_text(value: Column | str, scale: int = 2) -> Column:
    """A JSON field holding a number or numeric text, as DECIMAL(38, scale).

    Text that is not a plain number (``"2450.0.00"``, ``"abc"``, ``""``) is null.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.trim(value).try_cast(f"decimal(38,{scale})")


MAX_INT = 2**31 - 1


def as_int(value: Column) -> Column:
    """A number as INT; null stays null, and one beyond the range stays at the nearest end instead of failing the job."""
    return F.when(value.isNotNull(), F.greatest(F.lit(-MAX_INT - 1), F.least(F.lit(MAX_INT), value))).cast("int")


def is_number(value: Column | str) -> Column:
    """A JSON field holds a number or numeric text; ``"NaN"``, ``"5d"`` and ``"true"`` are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.trim(value).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def whole_number(value: Column | str) -> Column:
    """A JSON field holding a whole number (number or numeric text) as INT, else null."""
    value = F.col(value) if isinstance(value, str) else value
    dec = F.trim(value).try_cast("decimal(38,6)")
    return F.when(dec == F.floor(dec), dec.try_cast("int"))


def exact_number(value: Column | str, type_: str) -> Column:
    """A JSON field holding a number or numeric text, as ``type_``; null if that cannot hold it exactly."""
    value = F.col(value) if isinstance(value, str) else value
    exact = F.trim(value).try_cast("decimal(38,18)")
    typed = exact.try_cast(type_)
    return F.when(typed.try_cast("decimal(38,18)") == exact, typed)


def present(value: Column | str) -> Column:
    """A request field counts as given: not missing, not null, not the empty string."""
    value = F.col(value) if isinstance(value, str) else value
    return value.isNotNull() & (value != F.lit(""))
