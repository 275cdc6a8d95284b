"""Number formatting for the text report, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fixed(x: Column, places: int) -> Column:
    # DecimalFormat pattern: no grouping commas, exact binary value, half-even.
    pattern = "0." + "0" * places if places else "0"
    return F.call_function("format_number", x, F.lit(pattern))


def two_decimals(x: Column) -> Column:
    """x with exactly two decimals, rounded half-even from the exact double value
    (0.125 gives '0.12'); no thousands separators."""
    return _fixed(x, 2)


def shortest_float_text(x: Column) -> Column:
    """The shortest decimal text that reads back as the same double, with '.0' for
    whole numbers ('65.83999999999999', '58.5', '70.0').

    The fewest decimal places whose correctly rounded text reads back as x gives
    the shortest round-trip form for plain-notation magnitudes. Outside
    [1e-4, 1e16) the JVM's own text form is used.
    """
    candidates = [
        F.when(_fixed(x, p).try_cast("double") == x, _fixed(x, p)) for p in range(1, 18)
    ]
    plain = F.abs(x).between(1e-4, 1e16 - 1) | (x == 0)
    return (
        F.when(x.isNull(), F.lit(None))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(plain, F.coalesce(*candidates, x.cast("string")))
        .otherwise(x.cast("string"))
    )


def or_none(text: Column) -> Column:
    """Unknown values print as 'None'."""
    return F.coalesce(text, F.lit("None"))
