"""Fixed-decimal formatting that rounds from the exact binary value, ties to even.

``format_string('%.6f')`` starts from the shortest decimal form of a double
and rounds half up, which differs from exact rounding on some values (for
example 0.0078125 must give 0.007812).  ``format_number`` with an explicit
pattern uses Java's ``DecimalFormat``, which rounds half to even on the
exact value and adds no grouping separators, so these stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIX_DECIMALS = "0.000000"


def fixed6(values: Column) -> Column:
    """A double as text with exactly six decimals (null stays null; nan, inf, -inf spelled out)."""
    return (F.when(F.isnan(values), F.lit("nan"))
            .when(values == F.lit(float("inf")), F.lit("inf"))
            .when(values == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.call_function("format_number", values, F.lit(SIX_DECIMALS))))


def fixed6_list(values: Column) -> Column:
    """An array of doubles as 'v1,v2,...,' with six decimals each and a trailing comma."""
    return F.array_join(F.transform(values, lambda v: F.concat(fixed6(v), F.lit(","))), "")
