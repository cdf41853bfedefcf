"""Column-expression helpers shared by the operators.

Everything here returns a ``Column`` built from Spark's own functions, so the expressions run
inside whole-stage code generation and never leave the JVM.
"""

from stopledger.functions.rates import count_true, mean_of_parts, percent, round_half_up_ratio
from stopledger.functions.text import fold_text, leading_number_parts, strip_spaces

__all__ = [
    "count_true",
    "percent",
    "mean_of_parts",
    "round_half_up_ratio",
    "strip_spaces",
    "fold_text",
    "leading_number_parts",
]
