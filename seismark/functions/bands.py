"""Magnitude bands: the half-open intervals a histogram counts events in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band edges of the classic catalog histogram: bands 1-2, 2-3, 3-4, 4-5 and 5-6.
CATALOG_EDGES: tuple[float, ...] = (1, 2, 3, 4, 5, 6)
# Label for every magnitude outside the bands (below the first edge, at or
# above the last one, and NaN).
OTHER_BAND = "0-0"


def _edge_text(edge: float) -> str:
    return str(int(edge)) if float(edge).is_integer() else repr(float(edge))


def band_label(low: float, high: float) -> str:
    """Label of the band [low, high), e.g. ``1-2`` or ``-1-0``."""
    return f"{_edge_text(low)}-{_edge_text(high)}"


def magnitude_band(
    magnitude: Column,
    edges: Sequence[float] = CATALOG_EDGES,
    other: str = OTHER_BAND,
) -> Column:
    """Band label of a magnitude.

    Each band is closed below and open above. Every band tests both of its
    ends, so NaN (which Spark orders above every number) never lands in a
    band and gets ``other``. A null magnitude gives null; callers decide
    beforehand whether unknown magnitudes are dropped, zero-filled or fatal.
    """
    if len(edges) < 2 or list(edges) != sorted(edges):
        raise ValueError(f"edges must be at least two ascending values, got {edges!r}")
    chain = None
    for lo, hi in zip(edges, edges[1:]):
        cond = (magnitude >= F.lit(float(lo))) & (magnitude < F.lit(float(hi)))
        label = F.lit(band_label(lo, hi))
        chain = F.when(cond, label) if chain is None else chain.when(cond, label)
    return F.when(magnitude.isNull(), F.lit(None).cast("string")).otherwise(
        chain.otherwise(F.lit(other))
    )
