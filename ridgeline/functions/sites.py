"""Site references and lane codes of road-sensor readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A site reference is a road code, one space, then kilometres and metres
# around one comma ("E4S 61,036" is road E4S at metre 61036).  The whole text
# must match; \z (not $) so that a trailing line feed does not match.
SITE_PATTERN = r"^([^ ]*) ([+-]?[0-9]+),([+-]?[0-9]+)\z"

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1


def parse_site(text: Column) -> Column:
    """``struct<road:string, km_ref:int>``, or a NULL struct.

    km_ref is kilometres times 1000 plus metres ("E4N 26,5" gives 26005).
    Text that does not match, NULL text and a km_ref outside the int range
    all give a NULL struct, never a struct of NULLs, so a failed parse can
    never equal another one in a join.
    """
    # One regex decides the match; the pieces are then cut with plain string
    # functions (the road ends at the only space, the rest holds one comma).
    rest = F.substring_index(text, " ", -1)
    km = F.substring_index(rest, ",", 1).try_cast("bigint")
    metres = F.substring_index(rest, ",", -1).try_cast("bigint")
    total = F.try_add(F.try_multiply(km, F.lit(1000)), metres)
    ok = text.rlike(SITE_PATTERN) & total.between(INT_MIN, INT_MAX)
    return F.when(
        ok,
        F.struct(
            F.substring_index(text, " ", 1).alias("road"),
            total.cast("int").alias("km_ref"),
        ),
    )


def lane_from_code(code: Column) -> Column:
    """Lane number from the ASCII code of its digit (49 is lane 1); NULL for a code too small for one."""
    return (code.cast("int") - F.lit(48)).try_cast("short")
