"""Map geometry: triangle markers as closed rings in (longitude, latitude) order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def triangle_ring(x: Column, y: Column, d: float) -> Column:
    """Closed ring ``[[x,y],[x+d,y+d],[x-d,y+d],[x,y]]`` as ``array<array<double>>``."""
    xd = x.cast("double")
    yd = y.cast("double")
    return F.array(
        F.array(xd, yd),
        F.array(xd + F.lit(d), yd + F.lit(d)),
        F.array(xd - F.lit(d), yd + F.lit(d)),
        F.array(xd, yd),
    )


def ring_is_valid(ring: Column) -> Column:
    """True when every coordinate is finite, the ring has at least four points
    and its first point equals its last."""
    finite = F.forall(
        ring,
        lambda p: (F.size(p) == 2) & F.forall(
            p, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))),
    )
    closed = F.element_at(ring, 1) == F.element_at(ring, -1)
    return F.coalesce(ring.isNotNull() & (F.size(ring) >= 4) & finite & closed, F.lit(False))
