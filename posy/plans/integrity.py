"""Loading the exported tables, and checking references between them.

``load_shop_tables`` is the entry point of a pipeline run: it reads each
exported table with its declared schema (a missing or mistyped column stops
the run), keeps exact repeated rows once, sets aside bad rows with a reason,
and writes the rest unchanged as typed tables (``<out>/<table>``), the bad
rows to ``<out>/_quarantine/<table>`` and the classification of every distinct
row to ``<out>/_load/<table>``.  A row is bad when its key is
null or when another row shares its key but differs in some column (the key
then names no single row, so all of them are set aside).

The counts come from two aggregates per table: copies per distinct row, then
distinct rows per key.  Both are partial-then-final hash aggregates, so a key
held by many rows does not gather in one task.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posy.operators.lines import distinct_lines
from posy.sources.schema import EXPORTED_TABLES, KEY_COL, SHOP_SCHEMAS
from posy.sources.tables import ShopTables, written


def schema_problems(spark: SparkSession, path: str, table: str) -> list[str]:
    """Columns of the file at ``path`` that are missing or typed unlike the declared schema."""
    declared = spark.createDataFrame([], SHOP_SCHEMAS[table]).schema
    try:
        actual = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    except AnalysisException:
        return [f"{table} has no readable file at {path}"]
    problems = []
    for f in declared.fields:
        if f.name not in actual:
            problems.append(f"{table}.{f.name} is missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{table}.{f.name} is {actual[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    return problems


def classify_rows(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df`` with their copy count and the reason a row is set aside.

    Adds ``copies`` (rows equal to this one) and ``reason``: null for a good
    row, else why it is set aside.
    """
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = (distinct.where(F.col(key).isNotNull()).groupBy(key)
               .agg(F.count(F.lit(1)).alias("_variants")).withColumnRenamed(key, "_key"))
    joined = distinct.join(per_key, distinct[key] == per_key["_key"], "left")
    reason = (F.when(F.col(key).isNull(), F.lit(f"{key} is null"))
              .when(F.col("_variants") > 1, F.lit(f"{key} shared by rows that differ")))
    return joined.select(*cols, "copies", reason.alias("reason"))


def table_counts(classified: DataFrame, table: str) -> DataFrame:
    """One row of load counts for a classified table."""
    good = F.col("reason").isNull()
    return classified.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(good, F.lit(1))).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum(F.when(good, F.col("copies") - 1)), F.lit(0)).cast("bigint").alias("rows_repeated"),
        F.coalesce(F.sum(F.when(~good, F.col("copies"))), F.lit(0)).cast("bigint").alias("rows_bad"))


def key_counts(df: DataFrame, table: str, key: str) -> DataFrame:
    """Load counts without labelling rows: copies per distinct row, then variants per key.

    A key is good when it is not null and all its rows are copies of one row;
    rows of other keys are bad.  Two aggregates, no join.
    """
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct.groupBy(key).agg(F.count(F.lit(1)).alias("variants"), F.sum("copies").alias("rows"))
    good = F.col(key).isNotNull() & (F.col("variants") == 1)
    return per_key.agg(
        F.lit(table).alias("table_name"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.count(F.when(good, F.lit(1))).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum(F.when(good, F.col("rows") - 1)), F.lit(0)).cast("bigint").alias("rows_repeated"),
        F.coalesce(F.sum(F.when(~good, F.col("rows"))), F.lit(0)).cast("bigint").alias("rows_bad"))


def load_shop_tables(spark: SparkSession, tables, out: str | None = None) -> DataFrame:
    """Validate the eleven exported tables; with ``out``, write typed and quarantine tables.

    Returns one row per table: table_name, rows_read, rows_written,
    rows_repeated, rows_bad (rows_read = written + repeated + bad).
    """
    t = ShopTables.of(spark, tables)
    if t.root is not None:
        problems = [p for name in EXPORTED_TABLES for p in schema_problems(spark, t.path(name), name)]
        if problems:
            raise ValueError("exported tables do not match their declared schemas: " + "; ".join(problems))
    counts = None
    for name in EXPORTED_TABLES:
        if out is None:
            part = key_counts(t.table(name), name, KEY_COL[name])
        else:
            # Every distinct row with its copy count and reason, written once;
            # the typed table, the quarantine and the counts read it back.
            classified = written(spark, classify_rows(t.table(name), KEY_COL[name]), f"{out}/_load/{name}")
            (classified.where(F.col("reason").isNull()).drop("copies", "reason")
             .write.mode("overwrite").parquet(f"{out}/{name}"))
            (classified.where(F.col("reason").isNotNull())
             .write.mode("overwrite").parquet(f"{out}/_quarantine/{name}"))
            part = table_counts(classified, name)
        counts = part if counts is None else counts.unionByName(part)
    return counts


def _load_counts_sql() -> str:
    parts = []
    for name in EXPORTED_TABLES:
        key = KEY_COL[name]
        parts.append(f"""
SELECT '{name}' AS table_name, CAST(SUM(copies) AS BIGINT) AS rows_read,
       COUNT(*) FILTER (WHERE good) AS rows_written,
       CAST(COALESCE(SUM(copies - 1) FILTER (WHERE good), 0) AS BIGINT) AS rows_repeated,
       CAST(COALESCE(SUM(copies) FILTER (WHERE NOT good), 0) AS BIGINT) AS rows_bad
FROM (SELECT d.copies, d.{key} IS NOT NULL AND v.n = 1 AS good
      FROM (SELECT *, COUNT(*) AS copies FROM {name} GROUP BY ALL) d
      LEFT JOIN (SELECT {key}, COUNT(*) AS n FROM (SELECT DISTINCT * FROM {name}) GROUP BY {key}) v
        ON v.{key} = d.{key})""")
    return "\nUNION ALL\n".join(parts)


LOAD_SHOP_TABLES_SQL = _load_counts_sql()


# Relations of the shop schema: child table, reference column, parent table, parent key.
RELATIONS = [
    ("bill_detail_flower", "bill_id_flower", "bill_flower", "id_bill_flower"),
    ("bill_detail_flower", "id_bflower", "bunch_flowers", "id_bflower"),
    ("bill_detail_flower", "id_create_bflower", "detail_flowers", "id_df"),
    ("image_all", "id_bflower", "bunch_flowers", "id_bflower"),
    ("bill_flower", "user_customers_id", "user_customers", "id_uc"),
    ("bill_flower", "send_flowers_id", "send_flowers", "id_send_flowers"),
    ("bunch_flowers", "id_flower", "flowers", "id_flower"),
    ("bunch_flowers", "paper_id", "paper", "id_paper"),
    ("bunch_flowers", "paper_m_id", "paper_money", "id_pm"),
    ("bunch_flowers", "acc_id", "accessories", "id_acc"),
    ("detail_flowers", "flower_id", "flowers", "id_flower"),
    ("detail_flowers", "paper_id", "paper", "id_paper"),
    ("detail_flowers", "pm_id", "paper_money", "id_pm"),
    ("detail_flowers", "acc_id", "accessories", "id_acc"),
]

MATERIAL_TABLES = {"flowers", "paper", "paper_money", "accessories"}


def dangling_references(spark: SparkSession, tables) -> DataFrame:
    """Per relation: child rows with a reference, and those naming no parent row.

    Material references of 0 mean "none" and are not counted; deleted parents
    count as present; repeated line rows count once.
    """
    t = ShopTables.of(spark, tables)
    out = None
    for child, col, parent, pkey in RELATIONS:
        src = t.table(child)
        rows = (distinct_lines(src, [col]) if child == "bill_detail_flower" else src.select(col))
        rows = rows.where(F.col(col).isNotNull())
        if parent in MATERIAL_TABLES:
            rows = rows.where(F.col(col) != 0)
        keys = t.table(parent).select(F.col(pkey).alias("_pk")).distinct()
        counted = (rows.join(keys, rows[col] == keys["_pk"], "left")
                   .agg(F.lit(f"{child}.{col}->{parent}").alias("relation"),
                        F.count(F.lit(1)).alias("rows"),
                        F.count(F.when(F.col("_pk").isNull(), F.lit(1))).alias("dangling")))
        out = counted if out is None else out.unionByName(counted)
    return out


def _dangling_sql() -> str:
    parts = []
    for child, col, parent, pkey in RELATIONS:
        src = f"(SELECT DISTINCT id_detail_flower, {col} FROM {child})" if child == "bill_detail_flower" else child
        zero = f" AND c.{col} <> 0" if parent in MATERIAL_TABLES else ""
        parts.append(
            f"SELECT '{child}.{col}->{parent}' AS relation, COUNT(*) AS rows, "
            f"COUNT(*) FILTER (WHERE c.{col} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) "
            f"AS dangling FROM {src} c WHERE c.{col} IS NOT NULL{zero}")
    return "\nUNION ALL\n".join(parts)


DANGLING_REFERENCES_SQL = _dangling_sql()
