"""Named width bands and the six band conditions.

A band is a closed interval ``[lo, hi]`` of CSS pixel widths in which a null end
is unbounded.  The stylesheet build compares a width with a band through one of
six operators:

====  ==============================  ======================================
op    meaning                         match for width ``v``
====  ==============================  ======================================
>=    at least the band               ``v >= lo``; always when lo is null
<=    at most the band                ``v <= hi``; always when hi is null
>     above the band                  ``v >= hi + 1``; never when hi is null
<     below the band                  ``v <= lo - 1``; never when lo is null
!     outside the band                ``v <= lo - 1 or v >= hi + 1``
=     inside the band                 ``lo <= v <= hi``, a null end unbounded
====  ==============================  ======================================

A null width never matches.  Band tables are small dimensions (seven rows by
default); they are read once, checked for size and overlap, and turned into
literal expressions so that conditions stay inside generated code and reach
the Parquet scan as pushed filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPS = (">=", "<=", ">", "<", "!", "=")

# The seven default bands of the site's stylesheet: name, lower end, upper end
# (both inclusive, None = unbounded).
DEFAULT_BANDS = (
    ("xxsmall", None, 360),
    ("xsmall", 361, 480),
    ("small", 481, 736),
    ("medium", 737, 980),
    ("large", 981, 1280),
    ("xlarge", 1281, 1680),
    ("default", 1681, None),
)


@dataclass(frozen=True)
class Band:
    name: str
    lo: int | None
    hi: int | None

    def contains(self, v: Column) -> Column:
        return condition(v, self, "=")


def load_bands(bands: DataFrame) -> list[Band]:
    """Read a band table ``(band, lo, hi)`` into a checked list.

    Bands are configuration written by people, and become literals in the
    queries that use them.  Names must be unique and intervals must not overlap.
    """
    out = [Band(r["band"], r["lo"], r["hi"]) for r in bands.select("band", "lo", "hi").collect()]
    check_bands(out)
    return sorted(out, key=lambda b: (b.lo is not None, b.lo if b.lo is not None else 0))


def default_bands() -> list[Band]:
    return [Band(*b) for b in DEFAULT_BANDS]


def check_bands(bands: list[Band]) -> None:
    names = [b.name for b in bands]
    if any(n is None for n in names) or len(set(names)) != len(names):
        raise ValueError("band names must be present and unique")
    lo_inf, hi_inf = float("-inf"), float("inf")
    spans = sorted(
        (b.lo if b.lo is not None else lo_inf, b.hi if b.hi is not None else hi_inf, b.name)
        for b in bands
    )
    spans = [s for s in spans if s[0] <= s[1]]
    for (lo1, hi1, n1), (lo2, _hi2, n2) in zip(spans, spans[1:]):
        if lo2 <= hi1:
            raise ValueError(f"bands {n1!r} and {n2!r} overlap")


def parse_condition(text: str, bands: list[Band]) -> tuple[str, Band]:
    """Operator and band of a condition as stylesheets write it, such as ``<=medium``.

    A band name alone means "inside the band".  Nothing is trimmed and case
    matters; an unknown band is an error.
    """
    op = next((op for op in OPS if op != "=" and text.startswith(op)), "")
    return op or "=", find_band(bands, text[len(op) :])


def written_condition(v: Column, text: str, bands: list[Band]) -> Column:
    """Boolean Column: does width ``v`` satisfy a condition such as ``<=medium``?"""
    op, band = parse_condition(text, bands)
    return condition(v, band, op)


def find_band(bands: list[Band], name: str) -> Band:
    for b in bands:
        if b.name == name:
            return b
    raise ValueError(f"unknown band {name!r}")


def condition(v: Column, band: Band, op: str) -> Column:
    """Boolean Column: does width ``v`` satisfy ``op`` against ``band``?

    Never null: a null width gives false.
    """
    lo, hi = band.lo, band.hi
    if op == ">=":
        cond = F.lit(True) if lo is None else v >= lo
    elif op == "<=":
        cond = F.lit(True) if hi is None else v <= hi
    elif op == ">":
        cond = F.lit(False) if hi is None else v >= hi + 1
    elif op == "<":
        cond = F.lit(False) if lo is None else v <= lo - 1
    elif op == "!":
        sides = []
        if lo is not None:
            sides.append(v <= lo - 1)
        if hi is not None:
            sides.append(v >= hi + 1)
        cond = F.lit(False)
        for s in sides:
            cond = cond | s
    elif op == "=":
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= lo)
        if hi is not None:
            cond = cond & (v <= hi)
    else:
        raise ValueError(f"unknown band operator {op!r}")
    return v.isNotNull() & cond


def band_of(v: Column, bands: list[Band]) -> Column:
    """Name of the band containing ``v``; null when none does or ``v`` is null."""
    expr = None
    for b in bands:
        cond = condition(v, b, "=")
        expr = F.when(cond, F.lit(b.name)) if expr is None else expr.when(cond, F.lit(b.name))
    return F.lit(None).cast("string") if expr is None else expr


def band_rank_expr(band: Column, bands: list[Band]) -> Column:
    """Sort key of a band name by its upper end, a null upper end largest."""
    order = sorted(bands, key=lambda b: (b.hi is None, b.hi if b.hi is not None else 0))
    expr = None
    for i, b in enumerate(order):
        cond = band == F.lit(b.name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def media_query(op: Column, lo: Column, hi: Column) -> Column:
    """CSS media query text emitted for a band (``lo``, ``hi``) and operator."""

    def px(c: Column) -> Column:
        return F.concat(c.cast("string"), F.lit("px"))

    def min_w(c: Column) -> Column:
        return F.concat(F.lit("(min-width: "), px(c), F.lit(")"))

    def max_w(c: Column) -> Column:
        return F.concat(F.lit("(max-width: "), px(c), F.lit(")"))

    def screen(*parts: Column) -> Column:
        return F.concat(F.lit("screen and "), *parts)

    never = F.lit("screen and (max-width: -1px)")
    above = screen(min_w(hi + 1))
    below = screen(max_w(lo - 1))
    return (
        F.when(op == ">=", F.when(lo.isNull(), F.lit("screen")).otherwise(screen(min_w(lo))))
        .when(op == "<=", F.when(hi.isNull(), F.lit("screen")).otherwise(screen(max_w(hi))))
        .when(op == ">", F.when(hi.isNull(), never).otherwise(above))
        .when(op == "<", F.when(lo.isNull(), never).otherwise(below))
        .when(
            op == "!",
            F.when(lo.isNull() & hi.isNull(), never)
            .when(lo.isNull(), above)
            .when(hi.isNull(), below)
            .otherwise(F.concat(below, F.lit(", "), above)),
        )
        .when(
            op == "=",
            F.when(lo.isNull() & hi.isNull(), F.lit("screen"))
            .when(lo.isNull(), screen(max_w(hi)))
            .when(hi.isNull(), screen(min_w(lo)))
            .otherwise(screen(min_w(lo), F.lit(" and "), max_w(hi))),
        )
    )
