"""Quality rules for documents, applied as a short-circuit cascade.

Each rule rejects documents by one measure of their text. Rules differ in cost
and in how much they reject, so both are estimated on a sample and the rules
run in order of rejections per second: a document that a cheap rule rejects
never reaches an expensive one. The order decides the work, not the outcome; a
document is kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.llm.text import let, whole, words

WINDOW = 8


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda ordered: F.filter(
            F.transform(
                ordered,
                lambda w, i: F.when(
                    (F.get(ordered, i - 1)["h"] == w["h"]) | (F.get(ordered, i + 1)["h"] == w["h"]), w["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
        starts = let(placed, twins)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            let(F.sort_array(starts), covered)
        )

    def windows(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(first, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW))))

    by_word = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.when(F.size(tokens) < WINDOW, 0).otherwise(let(let(by_word, windows), repeated))


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _remaining(text: Column, dropped: str) -> Column:
    return F.length(F.regexp_replace(text, dropped, ""))


#: Measures that need the words of a text, and those that need the text alone.
OF_WORDS: dict[str, Callable[[Column], Column]] = {
    "n_words": F.size,
    "word_chars": lambda tokens: F.length(F.array_join(tokens, "")),
    "n_repeat_words": _repeat_words,
}
OF_TEXT: dict[str, Callable[[Column], Column]] = {
    "n_symbols": lambda text: _remaining(text, "[^#*$%&|<>]+"),
    "n_dup_lines": _dup_lines,
    "n_lines": lambda text: F.size(F.split(text, "\n")),
    "n_capitals": lambda text: _remaining(text, "[^A-Z]+"),
}


@dataclass(frozen=True)
class Rule:
    """Rejects a document when ``rejects`` holds; ``reads`` names the measures it is given."""

    name: str
    reads: tuple[str, ...]
    rejects: Callable[..., Column]


BASE_RULES = (
    Rule("too_short", ("n_words",), lambda n: n < 20),
    Rule("repetitive", ("n_repeat_words", "n_words"), lambda r, n: 100 * r > 30 * n),
)
RULES = BASE_RULES + (
    Rule("symbols", ("n_symbols", "n_words"), lambda s, n: 10 * s > n),
    Rule("repeated_lines", ("n_dup_lines", "n_lines"), lambda d, n: 2 * d > n),
    Rule("capitals", ("n_capitals", "word_chars"), lambda c, n: 100 * c > 30 * n),
    Rule("word_length", ("word_chars", "n_words"), lambda c, n: (c < 2 * n) | (c > 15 * n)),
)


def with_measures(docs: DataFrame, names: Sequence[str], text: str = "text", to: str = "measures") -> DataFrame:
    """Adds the struct ``to`` with the named measures, as longs, of every whole text."""
    made = lambda tokens: F.struct(*(_measure(n, F.col(text), tokens).cast("long").alias(n) for n in names))
    return docs.withColumn(to, let(words(F.col(text)), made))


def _measure(name: str, text: Column, tokens: Column) -> Column:
    return OF_WORDS[name](tokens) if name in OF_WORDS else OF_TEXT[name](whole(text))


def rejecting_rule(docs: DataFrame, rules: Sequence[Rule], text: str = "text", measured: str | None = None) -> DataFrame:
    """Adds ``rejected_by``: the first of ``rules`` that rejects the document, null if it is kept.

    A rule is evaluated only for documents that those before it let pass.
    Measures found in the struct column ``measured`` are taken from there. A
    null text counts as an empty one.
    """
    known = set(docs.schema[measured].dataType.names) if measured else set()

    def verdict(tokens: Column) -> Column:
        value = lambda n: F.col(measured)[n] if n in known else _measure(n, F.col(text), tokens)
        name = F.lit(None).cast("string")
        for rule in reversed(rules):
            name = F.when(rule.rejects(*map(value, rule.reads)), F.lit(rule.name)).otherwise(name)
        return name

    missing = {n for rule in rules for n in rule.reads} - known
    split = words(F.col(text)) if missing & set(OF_WORDS) else F.array().cast("array<string>")
    return docs.withColumn("rejected_by", let(split, verdict))


def by_rejections_per_cost(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", sample_rows: int = 300
) -> list[Rule]:
    """The rules in the order in which they should run on ``docs``.

    Each rule is timed by itself on the first ``sample_rows`` texts that Spark
    finds. Only the speed of the cascade depends on that sample.
    """
    spark = docs.sparkSession
    sample = spark.createDataFrame(docs.select(F.col(text).alias("text")).take(sample_rows), "text string").cache()
    repeated = sample.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.lit(5))))
    worth = {}
    for rule in rules:
        rejected = rejecting_rule(repeated, [rule]).agg(F.count("rejected_by"))
        rejected.first()  # compiles the plan
        began = time.perf_counter()
        found = rejected.first()[0]
        worth[rule.name] = (found + 1) / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(rules, key=lambda rule: -worth[rule.name])


def passing(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they came."""
    judged = rejecting_rule(docs, by_rejections_per_cost(docs, rules, text), text)
    return judged.where(F.col("rejected_by").isNull()).select(*(F.col(f"`{c}`") for c in docs.columns))
