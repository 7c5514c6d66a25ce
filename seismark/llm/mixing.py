"""Mixing of document sources to target weights.

Every source gets a share of the mix by its weight, in words, but no more than
a given multiple of its own size. A source that is wanted ``r`` times over
gives ``floor(r)`` whole copies of each of its documents, and the rest is drawn
by Pareto order sampling. Each document has a chance of its own to be included,
in proportion to its size; the longest ones, whose chance would pass 1, are
certain and taken first. All others get a random number between 0 and 1, its odds
are divided by the odds of being included, and the documents with the smallest
quotients are taken until the source has its target. The random numbers are
hashes of the documents, so every run takes the same ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismark.llm.text import words
from seismark.plans.workspace import settle

#: Slices of a source's ranking in which words are added up before single documents are looked at.
SLICES = 4096
#: Up to so many sources, one row each, are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 200_000
SEED = 17


@dataclass(frozen=True)
class Mix:
    """``sizes`` has ``key``, ``source``, ``size`` and ``lot`` of every document; ``plan`` one row for each source."""

    sizes: DataFrame
    plan: DataFrame
    key: str
    text: str
    seed: int

    def taken(self) -> DataFrame:
        """``key``, ``size``, ``source_size``, ``target`` and ``copies`` of every document."""
        return _with_plan(self.sizes, "source", self.plan).select(
            self.key, "size", F.col("__mix.size").alias("source_size"), "__mix.target", _copies("size", "lot").alias("copies")
        )

    def draw(self, docs: DataFrame, source: str = "source") -> DataFrame:
        """The documents of the mix, a document taken twice as two rows, with their columns as they came."""
        measured = docs.withColumns({"__size": _size(self.text), "__lot": _lot(self.key, self.text, self.seed)})
        copied = F.explode(F.array_repeat(F.lit(1), _copies("__size", "__lot"))).alias("__copy")
        return _with_plan(measured, source, self.plan).select(*(F.col(f"`{c}`") for c in docs.columns), copied).drop("__copy")


def _size(text: str) -> Column:
    return F.size(words(F.col(f"`{text}`"))).cast("long")


def _lot(key: str, text: str, seed: int) -> Column:
    """A document's random number between 0 and 1."""
    return (F.pmod(F.xxhash64(F.lit(seed), F.col(f"`{key}`"), F.col(f"`{text}`")), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def _copies(size: str, lot: str) -> Column:
    mix = F.col("__mix")
    certain = F.col(size) > mix["sampled_to"]
    sampled = (F.col(size) > 0) & (_rank(F.col(lot), mix["slope"] * F.col(size)) <= mix["last_rank"])
    return (mix["copies"] + F.when(certain | sampled, 1).otherwise(0)).cast("int")


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float,
    most: float = 2.0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    seed: int = SEED,
) -> Mix:
    """Plans a mix of ``share`` times all words of ``docs``.

    ``weights`` repeat over the sources in the order of their code points, null
    last; null is a source like any other. No source is taken more than
    ``most`` times over. A null text has no words. Null and repeated keys are
    keys like any other; rows that repeat both key and text are taken alike.
    Sources without words get nothing, and so does an empty table.
    """
    lot = _lot(key, text, seed).alias("lot")
    sizes = settle(docs.select(key, F.col(source).alias("source"), _size(text).alias("size"), lot))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size")).withColumn("weight", weight)
    wanted = settle(with_targets(sources, share, most))
    return Mix(sizes, settle(_with_cuts(sizes, wanted)), key, text, seed)


def with_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row for each source, from its ``weight`` and ``size``.

    The targets add up to ``share`` times all sizes, in proportion to the
    weights, but stop at ``most`` times the source's size; the excess goes to
    the other sources by weight until none is above its limit. If all limits
    together fall short, every source stands at its limit.
    """
    limit, weight = F.col("size") * F.lit(most), F.col("weight")
    # Sources reach their limits in this order; one place of its own for each keeps ties apart.
    placed = sources.withColumn("__place", F.row_number().over(Window.orderBy(limit / weight, "source")))
    everything, order = Window.partitionBy(), Window.orderBy("__place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    words_left = share * F.sum("size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    leveled = placed.withColumn("__level", words_left / weight_left)
    # The first source that stays within its limit sets the level for itself and all after it.
    within = F.when(F.col("__level") * weight <= limit, F.struct("__place", "__level"))
    level = F.min(within).over(everything)["__level"]
    target = F.least(limit, F.coalesce(level * weight, limit))
    return leveled.withColumn("target", target).drop("__place", "__level")


def _rank(lot: Column, chance: Column) -> Column:
    """A document's place in the order of sampling: the quotient q of its odds, as q / (1 + q)."""
    # The same as odds / (1 + odds), without a division by nothing where a chance is 0 or 1.
    against, towards = lot * (1 - chance), (1 - lot) * chance
    return against / (against + towards)


def _with_plan(rows: DataFrame, source: str, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's columns in the struct ``__mix``; null sources match."""
    right = plan.select(F.col("source").alias("__source"), F.struct(*plan.columns).alias("__mix"))
    if plan.count() <= MOST_BROADCAST:
        right = F.broadcast(right)
    return rows.join(right, F.col(source).eqNullSafe(F.col("__source")), "left").drop("__source")


def _with_chances(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with how likely documents are to be included.

    Those with more than ``sampled_to`` words are certain. The chance of the
    others is ``slope`` times their words, so that the words expected of all are
    those that are ``missing``. Of every source, only the different sizes are put
    in order.
    """
    by_size = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n"))
    by_size = _with_plan(by_size, "source", plan)
    falling = Window.partitionBy("source").orderBy(F.desc("size"))
    size = F.col("size").cast("double")
    certain = F.coalesce(F.sum(F.col("n") * size).over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    squares = F.sum(F.col("n") * size * size).over(falling.rowsBetween(0, Window.unboundedFollowing))
    sloped = by_size.withColumn("certain", certain).withColumn("slope", (F.col("__mix.missing") - F.col("certain")) / squares)
    # The longest that is not certain sets the chances of itself and all shorter ones.
    first = F.max(F.when(F.col("slope") * size <= 1, F.struct("size", "slope", "certain"))).alias("first")
    found = settle(sloped.groupBy("source").agg(first).select("source", "first.*"))
    return _with_plan(plan, "source", found).select(
        *plan.columns,
        F.coalesce("__mix.size", F.lit(0)).alias("sampled_to"),
        F.coalesce("__mix.slope", F.lit(0.0)).alias("slope"),
        (F.col("missing") - F.coalesce("__mix.certain", F.lit(0.0))).alias("to_sample"),
    )


def _with_cuts(sizes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` with how its sampling goes, for each source.

    ``copies`` are what every document gives; the certain ones and those up to
    ``last_rank`` give one more. Words are added up in slices of the ranking
    first, so that only the slice in which a target is met is put in order in
    one place.
    """
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(0.0)
    plan = wanted.withColumn("copies", F.floor(ratio))
    plan = settle(_with_chances(sizes, plan.withColumn("missing", F.col("target") - F.col("copies") * F.col("size"))))
    sampled = _with_plan(sizes.where("size > 0"), "source", plan).where(F.col("size") <= F.col("__mix.sampled_to"))
    rank = _rank(F.col("lot"), F.col("__mix.slope") * F.col("size"))
    sliced = sampled.select("source", "size", rank.alias("rank"), "__mix.to_sample").withColumn("slice", F.floor(F.col("rank") * SLICES))
    slices = sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first("to_sample").alias("to_sample"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.sum("words").over(earlier), F.lit(0))
    met = slices.withColumn("taken", taken).where("taken < to_sample and taken + words >= to_sample")
    met = settle(met.select("source", "slice", "taken"))
    so_far = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0)
    close = _with_plan(sliced, "source", met).where(F.col("slice") == F.col("__mix.slice"))
    close = close.withColumn("sum", F.col("__mix.taken") + F.sum("size").over(so_far))
    # The last document is taken if that brings the sum nearer to the target.
    last = close.where(F.col("sum") - F.col("size") / 2 <= F.col("to_sample")).groupBy("source").agg(F.max("rank").alias("last"))
    # Where no document of the slice is taken, the sampling ends before it.
    ends = met.join(last, met["source"].eqNullSafe(last["source"]), "left").select(
        met["source"], F.coalesce("last", F.col("slice") / float(SLICES) - 1e-12).alias("last")
    )
    return _with_plan(plan, "source", ends).select(
        *plan.columns, F.coalesce("__mix.last", F.when(F.col("to_sample") > 0, 2.0).otherwise(-1.0)).alias("last_rank")
    )
