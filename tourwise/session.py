"""Spark session settings and the shared work folder.

The settings are the ones the jobs are written for: UTC session time (the source clocks carry no
zone), adaptive query execution with skew-join splitting, and Arrow for the rare pandas hand-off.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

JobFn = TypeVar("JobFn", bound=Callable)

# Settings every job assumes. Shuffle partitions are sized by the caller for the cluster; AQE
# coalesces small ones and splits skewed ones at run time.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # The default timestamp type has no statistics in the files, so that no scan for recent changes could skip any.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tourwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the SQL settings the jobs rely on to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def spark_job(fn: JobFn) -> JobFn:
    """Mark a job entry point: apply :data:`DEFAULT_CONF`'s SQL settings before building it.

    Results depend on the UTC session zone, so every job sets it on the session it is given
    rather than trusting the caller to have done so.
    """
    @functools.wraps(fn)
    def run(spark: SparkSession, *args, **kwargs):
        apply_runtime_conf(spark)
        return fn(spark, *args, **kwargs)
    return run  # type: ignore[return-value]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and the work tables jobs write.

    Read from the session: ``spark.checkpoint.dir`` or the context's checkpoint directory. Where
    neither is set, the session's warehouse folder (``spark.sql.warehouse.dir``, the shared table
    location of a cluster) gets a ``_tourwise_work`` subfolder, which also becomes the context's
    checkpoint directory. Jobs never pick a machine-local temporary folder themselves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_tourwise_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tourwise/{purpose}/{uuid.uuid4().hex}"
