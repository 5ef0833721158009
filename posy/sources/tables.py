"""Access to the shop tables as DataFrames with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from posy.session import ensure_checkpoint_dir, run_folder
from posy.sources.schema import SHOP_SCHEMAS, column_names


class ShopTables:
    """The shop's tables, read lazily from one folder or given as DataFrames.

    ``ShopTables(spark, "/data/shop")`` reads ``/data/shop/<table>.parquet`` with
    the declared schema on first use; each table is read once per instance so a
    plan that uses a table twice scans one source and Spark can reuse the
    exchange.  ``ShopTables.from_frames`` wraps DataFrames already at hand (a
    new table version, a test input); tables not given are empty.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "ShopTables | str") -> "ShopTables":
        """Accept either a folder path or an existing ``ShopTables``."""
        if isinstance(source, ShopTables):
            return source
        return cls(spark, str(source))

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "ShopTables":
        return cls(spark, None, frames)

    @classmethod
    def from_rows(cls, spark: SparkSession, rows: Mapping[str, Iterable]) -> "ShopTables":
        """Build tables from Python rows (tuples or dicts) with the declared schemas."""
        frames = {}
        for name, data in rows.items():
            data = list(data)
            if data and isinstance(data[0], dict):
                cols = column_names(name)
                data = [tuple(r.get(c) for c in cols) for r in data]
            frames[name] = spark.createDataFrame(data, SHOP_SCHEMAS[name])
        return cls(spark, None, frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise ValueError(f"table {name} has no folder to be read from")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                self._frames[name] = self.spark.createDataFrame([], SHOP_SCHEMAS[name])
            else:
                self._frames[name] = self.spark.read.schema(SHOP_SCHEMAS[name]).parquet(self.path(name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "ShopTables":
        """A copy where the named tables are replaced, e.g. by new versions."""
        out = ShopTables(self.spark, self.root, self._frames)
        out._frames.update(frames)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name in SHOP_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Used to cut a long lineage: later plans start from the written files, and
    the rows are computed once (an eager checkpoint would compute them twice).
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder that all executors share; it is removed when the application ends."""
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder that all executors share, and read back.

    For rows that several later steps must see alike, such as those dealt into ranges.  The
    folder is removed when the application ends.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
