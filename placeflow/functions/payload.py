"""Parsing JSON bodies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` refers to it.

    A plain expression that names a parsed body five times may parse it five times.
    """
    return F.get(F.transform(F.array(value), use), 0)


def whole_json(body: Column) -> Column:
    """The body as a VARIANT, or null if it is not exactly one JSON value.

    Spark's parser ignores what follows the first value. Here the body's own hash follows
    it in an array: it is only found there if the body is one whole value.
    """
    end = F.xxhash64(body)
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), end.cast("string"), F.lit("]")))
    return once(
        listed,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == end, F.try_variant_get(pair, "$[0]", "variant")
        ),
    )


_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def is_number(v: Column) -> Column:
    """Whether a VARIANT is a JSON number; a text that looks like one is not."""
    return F.schema_of_variant(v).rlike(_NUMBER_TYPES)


def json_number(v: Column, path: str) -> Column:
    """The JSON number at a path as a double; null if there is none."""
    return once(
        F.try_variant_get(v, path, "variant"),
        lambda found: F.when(is_number(found), F.try_variant_get(found, "$", "double")),
    )
