"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from seismark.plans.workspace import table


def test_stages(spark, odd):
    docs, counts = table(spark, odd, "documents").withColumn("a.b", F.lit(1)), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert 1000 > counts[0] >= counts[1] > counts[2] > 700
    assert docs.select("doc_id").distinct().count() <= counts[2]


def test_run(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 200
    assert packed.where("length > 2048 or offset <> 0").count() == 0
    assert packed.where("octet_length(ids) = 4 * length").count() == packed.count()
    files = packed.select(F.input_file_name().alias("file"), "length").distinct()
    assert files.count() == files.select("file").distinct().count() > 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row in packed.join(table(spark, sf0001, "documents"), "doc_id").limit(50).collect():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids + [1]
        assert list(np.frombuffer(row["ids"], "<u4")) == ids[row["start"] : row["start"] + row["length"]]
