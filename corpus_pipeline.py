"""From raw documents to packed training sequences.

STAGES names the steps in order. Each takes the session, the documents that the
step before it kept, and the folder of the tables; ``run`` writes what each
returns as Parquet to the shared folder and reads it again for the next. The
sequences are written with one folder for each length.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm import corpus_jobs, mixing, packing, quality_rules, simhash
from seismark.plans.workspace import output_path, table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out the documents that a quality rule rejects."""
    return quality_rules.passing(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out the documents that the quality model finds bad."""
    scored = corpus_jobs.with_quality(docs.withColumn("__row", F.struct(*(F.col(f"`{c}`") for c in docs.columns))), table(spark, data_dir, "labels"))
    return scored.where(F.col("score") >= corpus_jobs.GOOD).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draws the documents of the mix; one that is taken twice stands there twice."""
    return mixing.plan_mix(docs, corpus_jobs.MIX_WEIGHTS, corpus_jobs.MIX_SHARE).draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences, each task's in the order of their length."""
    return corpus_jobs.packed(docs).sortWithinPartitions("length")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", keep_good_quality),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``."""
    rows = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = output_path(spark, "corpus", uuid.uuid4().hex, name.replace(" ", "-"))
        kept = stage(spark, rows, data_dir)
        if stage is pack_sequences:
            packing.write_by_length(kept, path)
        else:
            kept.write.parquet(path)
        rows = spark.read.schema(kept.schema).parquet(path).select(kept.columns)
    return rows
