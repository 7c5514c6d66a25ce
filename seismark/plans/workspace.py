"""Where jobs read their tables and publish their outputs.

Jobs take the folder holding the input tables as an argument. Outputs
(reports, staged catalogs, quarantines, stream checkpoints) go under a
shared folder every executor can reach: ``seismark.output.dir`` when set,
otherwise the cluster's ``spark.checkpoint.dir``. Only a session with a
``local`` master, whose executors all share the driver's disk, falls back
to a fresh scratch folder; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "seismark.output.dir"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``data_dir``."""
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this session."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        base = tempfile.mkdtemp(prefix="seismark-")
        spark.conf.set(OUTPUT_DIR_CONF, base)
        return base
    if not base:
        raise RuntimeError(
            f"no shared folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a path all executors can reach"
        )
    return posixpath.join(base, "seismark")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``output_path(spark, "reports", "daily")``."""
    return posixpath.join(shared_dir(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: default it to the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(output_path(spark, "checkpoints"))


def settle(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there.

    For rows that several later steps read: they are made once, and a lost
    executor costs a read instead of the work behind them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
