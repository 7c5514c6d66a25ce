"""Jobs over the corpus tables, each taking the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seismark.llm import (
    compression_quality,
    hidden_markov,
    lexical_search,
    license_scan,
    mixing,
    order_minhash,
    packing,
    personal_data,
    quality_rules,
    simhash,
    token_counts,
    url_filter,
)
from seismark.llm.text import fold, whole
from seismark.plans.workspace import table

#: Shares of the sources in the mix, repeating over them in order.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5
#: A document is good from this probability on.
GOOD = 0.3
CONTEXT = 4096
#: Hosts and paths with what holds for them.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    base = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measured = quality_rules.with_measures(docs, base)
    more = [rule for rule in quality_rules.RULES if rule not in quality_rules.BASE_RULES]
    order = [*quality_rules.BASE_RULES, *quality_rules.by_rejections_per_cost(docs, more)]
    judged = quality_rules.rejecting_rule(measured, order, measured="measures")
    failed = F.coalesce(F.col("rejected_by").isin([rule.name for rule in quality_rules.BASE_RULES]), F.lit(False))
    return judged.select("doc_id", "measures.*", failed.alias("base_failed"), F.isnull("rejected_by").alias("kept"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and the smallest one among its near-duplicates."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), F.col("component").alias("component_id"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, beside its source's size and target."""
    taken = mixing.plan_mix(table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE).taken()
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document names or gives notice of, and where it names them."""
    notices, names = license_scan.NOTICES, range(len(license_scan.PHRASES))
    found = license_scan.scan(table(spark, data_dir, "documents"), notices)
    label = F.array(*(F.lit(n.label) for n in notices))
    named = F.filter("blocks", lambda b: b["notice"].isin(list(names)))
    labels = lambda blocks: F.array_join(
        F.array_sort(F.array_distinct(F.transform(blocks, lambda b: F.get(label, b["notice"])))), ","
    )
    starts = F.transform(named, lambda b: b["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("blocks")).alias("labels"),
        F.coalesce(F.array_max(F.transform("blocks", lambda b: b["containment"])), F.lit(0.0)).alias("score"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked: by the rules, or else by the delivered list."""
    entries = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    others = url_filter.canonical(table(spark, data_dir, "page_block_list"))
    return url_filter.judge(pages, entries, others=others).drop("url")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents and the sequences that hold them, with a checksum in place of the ids."""
    return packed(table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed(docs: DataFrame) -> DataFrame:
    """``pack`` with each piece's place in its sequence."""
    pieces = packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("offset", F.lit(0).cast("long"))


def fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text before and after its last third became the start of the next one.

    Shows what the fingerprints tell apart: a text stays much like its edited
    self and unlike the next document.
    """
    pairs = order_minhash.with_neighbour(table(spark, data_dir, "documents"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    kept = F.left("text", F.col("n_chars").cast("int") - third)
    edited = pairs.withColumn("edited", F.concat(kept, F.left(whole(F.col("head")), third)))
    edited = edited.withColumn("edited_sketch", order_minhash.sketch(F.col("edited")))
    nothing = F.array().cast("array<bigint>")
    return edited.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        order_minhash.as_text(F.col("sketch")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        order_minhash.likeness(F.col("sketch"), F.coalesce("next_sketch", nothing)).alias("near_next"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.octet_length(whole(F.col("text"))).cast("long")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every text by a language model that has not seen a seventh of them."""
    return hidden_markov.score(table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses, card and phone numbers in every document: how many are well formed, and where all stand."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs))
    known = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    digest = F.sha2(listed("known").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(known, personal_data.KINDS), digest, listed("spans").alias("spans"))


def rank_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, which may have leaked into them."""
    return lexical_search.search(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return with_quality(docs, table(spark, data_dir, "labels")).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )


def held_out(key: Column) -> Column:
    """Documents whose labels the quality model never sees."""
    return fold(key, 5) == 0


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``score`` by a model learned from the labelled documents that are not held out."""
    model = compression_quality.fit(docs.where(~held_out(F.col("doc_id"))), labels)
    return compression_quality.with_scores(docs, model)
