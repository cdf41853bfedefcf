"""Exact rates and rounded means.

Spark divides integers as doubles, so ``round(23 / 160 * 100, 2)`` gives 14.37 although the
exact value 14.375 rounds half up to 14.38.  These helpers round in integer (or decimal)
arithmetic with ``div``, which is exact, and only the final scaled integer becomes a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, computed exactly.

    ``num`` may be an integral or decimal column, ``den`` a non-negative integral column.
    The result is a double, or null when ``den`` is 0 or null.
    """
    scale = 10**places
    magnitude = _div(F.abs(num) * F.lit(2 * scale) + den, den * F.lit(2))
    return F.when(den > 0, F.signum(num) * magnitude / F.lit(scale))


def _carried(part: Column, base: Column) -> tuple[Column, Column]:
    """What a sum of digit groups passes on to the group above it, and what it keeps (0 or more)."""
    kept = F.pmod(part, base)
    return _div(part - kept, base), kept


def mean_of_parts(sums: list[Column], count: Column) -> Column:
    """Mean of numbers whose groups of 18 digits were summed one by one, half away from zero to 2 places.

    ``sums`` has three groups before the decimal point and three after it.  The mean is exact while
    the total has at most 33 whole digits; beyond that a double cannot show decimals anyway.
    """
    base = F.lit(10**18).cast("decimal(19,0)")
    high, middle, low, *decimals = [part.cast("decimal(30,0)") for part in sums]
    rest = F.lit(False)
    carry = F.lit(0).cast("decimal(30,0)")
    for part in reversed(decimals[1:]):
        carry, kept = _carried(part + carry, base)
        rest = rest | (kept > 0)
    carry, kept = _carried(decimals[0] + carry, base)
    whole = middle.cast("decimal(38,0)") * F.lit(10**18).cast("decimal(19,0)") + low + carry
    # Twice the total in hundredths, rounded down; ``rest`` tells whether anything was cut.
    twice = whole * F.lit(200) + _div(kept * F.lit(200), base)
    rest = rest | (kept * F.lit(200) % base > 0)
    size = F.when(whole < 0, -twice - rest.cast("int")).otherwise(twice) + count
    rounded = (size - size % (count * F.lit(2))).cast("double") / (count * F.lit(2)).cast("double")
    exact = F.when(whole < 0, -F.round(rounded, 0)).otherwise(F.round(rounded, 0)) / F.lit(100)
    large = (high.cast("double") * F.lit(1e36) + middle.cast("double") * F.lit(1e18) + low.cast("double")) / count
    return F.when((high == 0) & (F.abs(middle) < F.lit(10**15)), exact).otherwise(large)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to two places, exactly (23 of 160 gives 14.38)."""
    return round_half_up_ratio(part.cast("bigint") * F.lit(100), whole.cast("bigint"), 2)


def count_true(flag: Column | str) -> Column:
    """Number of rows where a boolean column is true; nulls and false count as nothing."""
    col = F.col(flag) if isinstance(flag, str) else flag
    return F.count_if(F.coalesce(col, F.lit(False)))
