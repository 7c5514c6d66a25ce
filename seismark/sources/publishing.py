"""Folders that readers find complete at any time, also while they are written anew.

Each write goes to a folder of its own, ``version=...``, and a line in the log
``_published`` names it once it is complete. Readers take what the log names, so
they see the old version until the new one is whole, and a failed write changes
nothing. Nothing is ever deleted here: a reader may still be at an old version.
``superseded`` lists what can go.

A publication can have several parts by name, each replaced by itself; a stream
names one for each micro-batch, which then counts once however often it is run.
"""

from __future__ import annotations

import posixpath
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG = "_published"

#: For writers of many files: tasks put their files in place themselves, instead of the driver one by one.
#: Only for new versions, which nobody reads before they are complete.
MANY_FILES = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


def dealt_out(rows: DataFrame, key: str) -> DataFrame:
    """Rows with those of one ``key`` together, in enough tasks for all cores however few bytes they are.

    For writers of many small files, whose time goes by the number of files.
    """
    spark = rows.sparkSession
    tasks = max(4 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartition(tasks, key)


def publish(spark: SparkSession, path: str, write: Callable[[str], None], part: str | Sequence[str] = "") -> str:
    """Let ``write`` fill a new folder, then make that the current one of ``part``; returns the folder.

    Several parts that the folder holds become current together.
    """
    version = f"version={time.time_ns()}-{uuid.uuid4().hex[:8]}"
    folder = posixpath.join(path, version)
    write(folder)
    parts = [part] if isinstance(part, str) else part
    entry = spark.createDataFrame([(f"{version}\t{name}",) for name in parts], "value string").coalesce(1)
    entry.write.mode("append").text(posixpath.join(path, LOG))
    return folder


def _log(spark: SparkSession, path: str) -> DataFrame | None:
    """``part`` and ``version`` of everything published at ``path``; None if that is no publication."""
    try:
        log = spark.read.text(posixpath.join(path, LOG))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return log.select(F.split("value", "\t")[1].alias("part"), F.split("value", "\t")[0].alias("version"))


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder that holds each part now; empty if nothing has been published."""
    log = _log(spark, path)
    latest = log.groupBy("part").agg(F.max("version").alias("version")).collect() if log else []
    return {row["part"]: posixpath.join(path, row["version"]) for row in sorted(latest)}


def current(spark: SparkSession, path: str) -> str:
    """The folder to read: the current version of a publication, or ``path`` itself if it is a plain folder."""
    return current_parts(spark, path).get("", path)


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of complete versions that newer ones have replaced, the oldest first."""
    log = _log(spark, path)
    kept = set(current_parts(spark, path).values())
    folders = sorted(posixpath.join(path, row["version"]) for row in log.collect()) if log else []
    return [folder for folder in folders if folder not in kept]
