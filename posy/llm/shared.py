"""Row keys and stored intermediate tables used by the training-data jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from posy.session import ensure_checkpoint_dir, run_folder


def row_key(*columns: Column) -> Column:
    """128-bit key of a row's values; equal rows get equal keys and null differs from every value.

    Jobs join their decisions back on this key, so they need no unique id column and
    repeated rows simply share a decision.
    """
    flagged = [part for c in columns for part in (c.isNull(), c)]
    return F.struct(F.xxhash64(*flagged).alias("a"), F.xxhash64(F.lit(1), *flagged).alias("b"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder that all executors share; it is removed when the application ends."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to a folder all executors share and read it back.

    This cuts lineage, survives lost executors and keeps an expensive scan from running
    again for each use.  ``options`` are those of Spark's parquet writer.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.mode("append").options(**options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
