"""Spark session settings the shop jobs rely on.

The jobs are plain DataFrame plans, so almost everything is left to Catalyst and
adaptive query execution.  A few settings matter for correct results or for
running at scale and are set here in one place:

* UTC session time zone: month labels come from timestamps without a zone, and
  any implicit conversion must not depend on the machine running the job.
* Adaptive execution with skew-join splitting: one product can hold a tenth of
  all order lines and one account a few percent of all bills.
* Stream state in RocksDB: it may outgrow an executor's memory.
* No web UI: batch jobs do not need it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "posy", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the shop defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints, stream progress and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  ``fallback`` is used only
    when that setting is absent (a test session); it is then set as the
    context's checkpoint folder so later calls agree.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        if not fallback:
            raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, setting a temporary one only for a local session without one."""
    try:
        return checkpoint_root(spark)
    except ValueError:
        if not (spark.sparkContext.master or "").startswith("local"):
            raise
        return checkpoint_root(spark, tempfile.mkdtemp(prefix="posy-ckpt-"))


def run_folder(spark: SparkSession, job: str, fallback: str | None = None) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark, fallback)}/{job}/{uuid.uuid4().hex}"
