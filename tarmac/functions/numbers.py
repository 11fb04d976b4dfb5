"""Number parsing and exact rounding as Spark Column expressions.

Every helper here is a pure Column -> Column function built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction, an
# optional exponent, surrounded by optional whitespace.  Java-only spellings
# that a bare cast would accept ("1d", "0x1p3", "Infinity") do not match.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Fraction digits kept when a double measure is summed exactly.
SUM_SCALE = 6
# Values of this size and more are summed as doubles, which hold no fractions there anyway.
LARGE = 1e20
# Very large values are scaled down while they are summed, so that their mean is finite.
_LARGE_UNIT = 2.0**64

_EXACT = "decimal(38,0)"


def finite_or_null(c: Column) -> Column:
    """NaN and +/-infinity become null; other values pass through."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_decimal(c: Column) -> Column:
    """Decimal text -> double, without the finite check (see ``text_to_double``).

    Jobs that parse many columns select this first and apply
    ``finite_or_null`` in a following projection, so each value is parsed
    once: Spark does not merge a projection into the next one when that would
    repeat a costly expression.
    """
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def text_to_double(c: Column) -> Column:
    """Decimal text -> double.  Empty, unparsable, NaN or infinite text -> null."""
    return finite_or_null(parse_decimal(c))


def text_to_int(c: Column) -> Column:
    """Decimal text -> int, truncated toward zero ('1.90' -> 1); bad text -> null."""
    return text_to_double(c).try_cast("int")


def finite_int(parsed: Column) -> Column:
    """A ``parse_decimal`` result -> int truncated toward zero, or null."""
    return finite_or_null(parsed).try_cast("int")


def exact_sum(c: Column) -> Column:
    """Aggregate: sum of the values of a double column below ``LARGE``, exact to ``SUM_SCALE`` digits.

    Summing doubles directly makes the total depend on the order rows meet in
    the shuffle.
    """
    return F.sum(F.when(F.abs(c) < LARGE, c).cast(f"decimal(38,{SUM_SCALE})"))


def full_sum(c: Column) -> Column:
    """Aggregate: the sum of any finite doubles, as ``exact`` and, where there are very large ones, ``large``.

    See ``merged_sum``, ``total`` and ``round_mean`` for its use.
    """
    return F.struct(exact_sum(c).alias("exact"), F.sum(F.when(F.abs(c) >= LARGE, c / _LARGE_UNIT)).alias("large"))


def merged_sum(part: Column) -> Column:
    """Aggregate: the sum of ``full_sum`` results."""
    return F.struct(F.sum(part["exact"]).alias("exact"), F.sum(part["large"]).alias("large"))


def _scaled(full: Column) -> Column:
    return F.coalesce(full["exact"].cast("double"), F.lit(0.0)) / _LARGE_UNIT + F.coalesce(full["large"], F.lit(0.0))


def total(full: Column) -> Column:
    """A ``full_sum`` as a double; 0 without values, infinite beyond the range of doubles."""
    return F.when(full["large"].isNull(), F.coalesce(full["exact"].cast("double"), F.lit(0.0))).otherwise(_scaled(full) * _LARGE_UNIT)


def round_ratio(num: Column, den: Column, dp: int, *, half_even: bool = False, scale: int = 0) -> Column:
    """``num / den`` rounded to ``dp`` decimals, decided on the exact ratio.

    ``num`` and ``den`` are integer counts (``scale=0``) or exact decimal sums
    carrying at most ``scale`` fraction digits.  Both are scaled to
    integers and divided with integral division, so halves are recognised
    exactly: away from zero by default, to even with ``half_even=True``.
    A ratio too large for a double to hold ``dp`` decimals is the plain quotient.
    Returns a double; null when ``den`` is 0 or null.
    """
    k = 10**dp
    unit = 10**scale
    n_abs = (F.abs(num.cast(f"decimal(38,{scale})")) * F.lit(unit)).cast(_EXACT)
    top = (n_abs * F.lit(k)).cast(_EXACT)
    bottom = (F.abs(den.cast(f"decimal(38,{scale})")) * F.lit(unit)).cast(_EXACT)
    q = F.call_function("div", top, bottom)
    twice_rest = ((top - q.cast(_EXACT) * bottom) * F.lit(2)).cast(_EXACT)
    if half_even:
        up = (twice_rest > bottom) | ((twice_rest == bottom) & (q % 2 == 1))
    else:
        up = twice_rest >= bottom
    mag = q + F.when(up, 1).otherwise(0)
    signed = F.when((num < 0) != (den < 0), -mag).otherwise(mag)
    plain = F.try_divide(num.cast("double"), den.cast("double"))
    return F.when(F.abs(plain) >= 2.0**52 / k, plain).when(bottom != 0, (signed / F.lit(float(k))).cast("double"))


def round_mean(full: Column, count: Column, dp: int, *, half_even: bool = False) -> Column:
    """Mean from a ``full_sum`` and a count, rounded exactly to ``dp`` decimals unless very large values are among them."""
    ordinary = round_ratio(full["exact"], count, dp, half_even=half_even, scale=SUM_SCALE)
    return F.when(full["large"].isNull(), ordinary).otherwise(F.try_divide(_scaled(full), count) * _LARGE_UNIT)


def round_share(full: Column, whole: Column, dp: int) -> Column:
    """What percentage one ``full_sum`` is of another, rounded to ``dp`` decimals; null when the whole is 0."""
    ordinary = round_ratio(F.coalesce(full["exact"], F.lit(0)) * 100, whole["exact"], dp, scale=SUM_SCALE)
    return F.when(whole["large"].isNull(), ordinary).otherwise(F.round(F.try_divide(_scaled(full), _scaled(whole)) * 100, dp))


def round_half_even_int(x: Column) -> Column:
    """Round a double to the nearest integer, ties to even, as an int."""
    return F.bround(x, 0).cast("int")
