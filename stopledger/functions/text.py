"""Text helpers: the leading number of a label and a case- and accent-blind folding key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading number of a text after optional spaces: optional sign, digits, optional decimal part.
LEADING_NUMBER_PATTERN = r"^ *([+-]?)([0-9]+)(?:[.]([0-9]+))?"

#: Digits that are summed in one column, and such columns on either side of the decimal point.
PART_DIGITS = 18
PARTS = 3


def leading_number_parts(text: Column) -> list[Column]:
    """The number a text starts with as signed groups of 18 digits, all 0 when it starts with none.

    Database engines that cast text to numbers implicitly read the same prefix, so
    ``'16-30 Minutes'`` gives 16, ``'1-2 Hours'`` 1 and ``'More than 2 Hours'`` 0.  Six groups, three
    before the decimal point and three after it, hold every digit of a label of 50 characters.
    """
    sign = F.when(F.regexp_extract(text, LEADING_NUMBER_PATTERN, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    width = PART_DIGITS * PARTS
    whole = F.right(F.concat(F.lit("0" * width), F.regexp_extract(text, LEADING_NUMBER_PATTERN, 2)), F.lit(width))
    decimals = F.rpad(F.regexp_extract(text, LEADING_NUMBER_PATTERN, 3), width, "0")
    digits = F.concat(whole, decimals)
    return [F.substring(digits, 1 + i * PART_DIGITS, PART_DIGITS).cast("bigint") * sign for i in range(2 * PARTS)]


def strip_spaces(text: Column) -> Column:
    """Text without white space of any kind (tabs and no-break spaces too) at either end."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def fold_text(text: Column) -> Column:
    """Trimmed text in a collation that ignores case and accents.

    The result compares and groups equal for ``'Speeding'``, ``' speeding '`` and
    ``'SPÉEDING'``; grouping by it lets Spark hash the collation key instead of the text.
    """
    return F.collate(strip_spaces(text), "UNICODE_CI_AI")
