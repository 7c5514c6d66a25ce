"""Earthquake sequences: events joined by chains of links, each short in time and distance.

A swarm may put a large part of a catalog into one place and a few days, so pairs
of events are never listed. Events are gathered in cells so small that any two
events of a cell are linked. What remains is to tell which cells are linked, by
some pair of their events. Boxes around the events of two cells mostly decide it:
they are near enough, or too far apart, as a whole. Where they don't, both boxes are
split and their parts compared, down to single places if need be.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismark.functions.calendar import clock_micros
from seismark.operators.components import components
from seismark.plans.workspace import settle

EARTH_KM = 6371.0
#: Side of a cell as a part of the radius: its diagonal is just below the radius.
SIDE = 0.7
#: Each split cuts a box into this many parts along both sides; a power of two, so that parts nest exactly.
PARTS = 8
#: Parts along a side after which splitting ends.
FINEST = PARTS**16

BOX = ("south", "north", "west", "east", "first", "last")


def sequences(events: DataFrame, radius_km: float = 20.0, days: int = 3) -> DataFrame:
    """The sequence of each event: ``(event_id, sequence_id, sequence_size, mainshock_id)``.

    ``events`` has one row for each ``event_id``, with ``event_time``, ``magnitude``,
    ``latitude`` and ``longitude``. Two events are linked if they are at most ``days``
    times 24 hours and ``radius_km`` apart, whatever the clock's zone. A sequence is
    named after its earliest event; its main shock is the strongest event of known
    magnitude, or null. Ties go to the earlier event, then to the smaller id. An event
    without a time or a valid place is a sequence of its own. ``radius_km`` may be 1000
    at most.
    """
    if not 0 < radius_km <= 1000:
        raise ValueError(f"radius_km must be above 0 and at most 1000, got {radius_km}")
    place = ["period", "band", "cell"]
    placed = settle(_placed(events, radius_km, days))
    known = F.col("magnitude").isNotNull() & ~F.isnan("magnitude")
    order = ("event_time", "event_id")
    cells = placed.groupBy(*place).agg(
        *_box(),
        F.count("*").alias("events"),
        F.min(F.struct(*order)).alias("earliest"),
        F.min(F.when(known, F.struct((-F.col("magnitude")).alias("weakness"), *order))).alias("strongest"),
    )
    # Numbered in one pass and then settled, so that the numbers stay.
    cells = settle(cells.withColumn("id", F.monotonically_increasing_id()))
    reached = components(_linked_cells(placed, cells, radius_km, days)).withColumnRenamed("node", "id")
    joined = settle(cells.join(reached, "id", "left").withColumn("component", F.coalesce("component", "id")))
    found = joined.groupBy("component").agg(
        F.min("earliest").alias("earliest"), F.sum("events").alias("sequence_size"), F.min("strongest").alias("strongest")
    )
    named = joined.select(*place, "component").join(found, "component")
    return placed.select("event_id", *place).join(named, place).select(
        "event_id",
        F.col("earliest.event_id").alias("sequence_id"),
        "sequence_size",
        F.col("strongest.event_id").alias("mainshock_id"),
    )


def _placed(events: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Events with their cell: a period of ``days``, a band of latitude and a stretch of that band."""
    found = F.col("latitude").between(-90, 90) & F.col("longitude").between(-360, 360) & F.col("event_time").isNotNull()
    rows = events.select(
        "event_id",
        "event_time",
        "magnitude",
        F.when(found, F.col("latitude")).alias("latitude"),
        F.when(found, F.pmod(F.col("longitude") + 180, F.lit(360.0))).alias("longitude"),
        F.when(found, clock_micros(F.col("event_time"))).alias("time"),
    )
    rows = rows.withColumn("band", F.floor(F.col("latitude") / _height(radius_km)))
    around = _around(F.col("band"), radius_km)
    rows = rows.withColumn("cell", F.least(F.floor(F.col("longitude") / (360 / around)), around - 1))
    # Events that have no place get cells of their own, in a period that no other event has.
    return rows.withColumns(
        {
            "period": F.coalesce(F.floor(F.col("time") / (days * 86_400_000_000)), F.lit(-(2**62))),
            "band": F.coalesce("band", F.xxhash64("event_id")),
            "cell": F.coalesce("cell", F.hash("event_id").cast("long")),
        }
    )


def _height(radius_km: float) -> float:
    """Degrees of latitude that a band covers."""
    return SIDE * radius_km / EARTH_KM * 57.29577951308232


def _around(band: Column, radius_km: float) -> Column:
    """Number of cells in a band: each is at most as wide as it is high, also where the band is longest."""
    height = _height(radius_km)
    widest = F.when(band >= 0, band * height).otherwise(-(band + 1) * height)
    return F.ceil(360 * F.cos(F.radians(widest)) / height + 1e-9)


def _box() -> list[Column]:
    """The box around events: their extreme latitudes, longitudes and times."""
    sides = zip(BOX, (F.min, F.max) * 3, ("latitude", "latitude", "longitude", "longitude", "time", "time"))
    return [extreme(column).alias(name) for name, extreme, column in sides]


def _linked_cells(placed: DataFrame, cells: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Pairs ``(a, b)`` of cells of which some two events are linked."""
    place = ["period", "band", "cell"]
    # Places are many times as many as cells, so they are never sent whole to every task.
    pairs = _neighbours(cells, radius_km).hint("merge").join(cells.select(*place, F.col("id").alias("b")), place)
    for side in ("a", "b"):
        pairs = pairs.join(cells.select(*_side(side, cells)), side)
    judged = settle(_judged(pairs, radius_km, days))
    links, unsure = [judged.where("near").select("a", "b")], judged.where("not near")
    unsure = unsure.select("a", "b", *(F.lit(0).cast("long").alias(c) for c in ("a_x", "a_y", "b_x", "b_y")))
    if unsure.isEmpty():
        return links[0]
    # Only events of cells in doubt are looked at again.
    doubtful = unsure.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    keyed = placed.join(cells.join(doubtful, "id"), ["period", "band", "cell"])

    def within(column: str, low: str, high: str) -> Column:
        """Position within the cell's box, from 0 to below 1."""
        size = F.col(high) - F.col(low)
        return F.when(size > 0, (F.col(column) - F.col(low)) / size * 0.999).otherwise(0.0)

    x, y = within("longitude", "west", "east").alias("x"), within("latitude", "south", "north").alias("y")
    events = settle(keyed.select("id", "latitude", "longitude", "time", x, y))
    scale = 1
    while scale < FINEST and not unsure.isEmpty():
        scale *= PARTS
        at = lambda position, parts: F.floor(F.col(position) * parts)
        parts = events.groupBy("id", at("x", scale).alias("x"), at("y", scale).alias("y")).agg(*_box())
        parts = parts.withColumns({"up_x": F.floor(F.col("x") / PARTS), "up_y": F.floor(F.col("y") / PARTS)})
        for side in ("a", "b"):
            own = parts.select(*_side(side, parts))
            unsure = unsure.withColumnsRenamed({f"{side}_x": f"{side}_up_x", f"{side}_y": f"{side}_up_y"})
            unsure = unsure.join(own, [side, f"{side}_up_x", f"{side}_up_y"])
        judged = settle(_judged(unsure, radius_km, days))
        sure = judged.where("near").select("a", "b").distinct()
        links.append(sure)
        unsure = judged.where("not near").join(sure, ["a", "b"], "left_anti").select("a", "b", "a_x", "a_y", "b_x", "b_y")
    # What is still in doubt lies at the radius itself, to within rounding.
    return reduce(DataFrame.union, links, unsure.select("a", "b"))


def _side(side: str, boxes: DataFrame) -> list[Column]:
    """Columns of a box under names that tell it from the other of a pair."""
    kept = [c for c in (*BOX, "x", "y", "up_x", "up_y") if c in boxes.columns]
    return [F.col("id").alias(side), *(F.col(c).alias(f"{side}_{c}") for c in kept)]


def _neighbours(cells: DataFrame, radius_km: float) -> DataFrame:
    """A row for each place within reach of cell ``a``: its own period's from there on, and all of the next."""
    height = _height(radius_km)
    rows = cells.where("south is not null").select("period", "band", "cell", *_side("a", cells))
    rows = rows.withColumnsRenamed({"band": "own_band", "cell": "own_cell", "period": "own_period"})
    rows = rows.withColumn("band", F.explode(F.sequence(F.col("own_band") - 2, F.col("own_band") + 2)))
    rows = rows.where((F.col("band") + 1) * height > -90).where(F.col("band") * height <= 90)
    # The farthest that the radius reaches along a parallel, where both bands are shortest.
    top = lambda band: F.least(F.greatest(F.abs(band), F.abs(band + 1)) * height, F.lit(90.0))
    shortest = F.cos(F.radians(top(F.col("own_band")))) * F.cos(F.radians(top(F.col("band"))))
    turn = F.sin(F.lit(radius_km / EARTH_KM / 2)) / F.sqrt(F.greatest(shortest, F.lit(1e-12)))
    reach = F.degrees(2 * F.asin(F.least(turn, F.lit(1.0)))) + 1e-9
    around = _around(F.col("band"), radius_km)
    width = 360 / around
    low, high = F.floor((F.col("a_west") - reach) / width), F.floor((F.col("a_east") + reach) / width)
    near = F.sequence(low, F.least(high, low + around - 1))
    rows = rows.withColumn("cell", F.explode(F.transform(near, lambda c: F.pmod(c, around))))
    rows = rows.withColumn("period", F.explode(F.array("own_period", F.col("own_period") + 1)))
    later = F.struct("period", "band", "cell") > F.struct(*(F.col(f"own_{c}").alias(c) for c in ("period", "band", "cell")))
    return rows.where(later).select("a", "period", "band", "cell")


def _judged(pairs: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Pairs of boxes that may hold linked events, with ``near`` where they surely do.

    The time between two boxes is that from the last event of the earlier period to
    the first of the later one, and within a period it is always short enough. So
    time is decided for whole boxes once all their places are near.
    """
    gap = lambda low, high: F.greatest(F.col(f"b_{low}") - F.col(f"a_{high}"), F.col(f"a_{low}") - F.col(f"b_{high}"), F.lit(0))
    span = lambda low, high: F.greatest(F.col(f"b_{high}") - F.col(f"a_{low}"), F.col(f"a_{high}") - F.col(f"b_{low}"))
    # Eastward turns from one box to the other, the least and the greatest, either way round.
    least = F.least(gap("west", "east"), 360 - span("west", "east"))
    most = F.least(span("west", "east"), 360 - gap("west", "east"), F.lit(180.0))
    flat = lambda side: (F.cos(F.radians(f"{side}_south")), F.cos(F.radians(f"{side}_north")))
    crosses = lambda side: (F.col(f"{side}_south") <= 0) & (F.col(f"{side}_north") >= 0)
    shortest = lambda side: F.least(*flat(side))
    longest = lambda side: F.when(crosses(side), F.lit(1.0)).otherwise(F.greatest(*flat(side)))
    half = lambda degrees: F.pow(F.sin(F.radians(degrees) / 2), 2)
    nearest = half(gap("south", "north")) + shortest("a") * shortest("b") * half(least)
    farthest = half(span("south", "north")) + longest("a") * longest("b") * half(most)
    km = lambda chord: 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    in_time = gap("first", "last") <= days * 86_400_000_000
    return pairs.where(in_time & (km(nearest) <= radius_km)).withColumn("near", km(farthest) <= radius_km)
