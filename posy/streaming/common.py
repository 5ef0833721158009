"""Building blocks of the shop's streaming jobs.

A stream job reads an append-only folder of parquet files, keeps its progress
in a checkpoint folder, and hands each micro-batch to ``foreachBatch``.  Every
micro-batch writes its rows into its own ``batch_id`` partition with dynamic
partition overwrite: when a batch is replayed after a failure it rewrites the
same partition with the same rows, so the output is exactly-once without a
transactional table format.  Jobs whose micro-batches emit running totals of a
key (update output mode) are read back by taking, per key, the row of the
latest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from posy.session import ensure_checkpoint_dir, run_folder
from posy.sources.schema import SHOP_SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The files of ``table`` arriving in ``folder`` (``<table>*.parquet``, each a file or a folder of part files), as a stream."""
    reader = spark.readStream.schema(SHOP_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def start_stream(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool, trigger_interval: str) -> StreamingQuery:
    """Hand each micro-batch of ``df`` to ``handler``; what is there now only, or on and on."""
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    return writer.start()


def write_batch(df: DataFrame, batch_id: int, path: str, *folders: str) -> None:
    """Write one micro-batch's rows to ``path`` in their own batch_id partition, below one for each of ``folders``."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*folders, "batch_id").parquet(path))


def written_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """What micro-batches wrote to ``path``; None before the first one."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Per key, the row written by the latest micro-batch (empty if nothing was written)."""
    df = written_rows(spark, path)
    if df is None:
        return spark.createDataFrame([], schema)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def all_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row written by any micro-batch, without the batch_id column."""
    df = written_rows(spark, path)
    return spark.createDataFrame([], schema) if df is None else df.drop("batch_id")


def fresh_run(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a stream job under the cluster's checkpoint folder.

    A local session without ``spark.checkpoint.dir`` gets a temporary folder;
    on a cluster the setting is required.
    """
    return run_folder(spark, job, ensure_checkpoint_dir(spark))
