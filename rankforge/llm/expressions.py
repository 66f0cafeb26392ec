"""Column expressions shared by the native text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space.
SPACES = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def trimmed(text: Column) -> Column:
    """``text`` without ASCII white space at either end."""
    return F.btrim(text, F.lit(SPACES))


def words(text: Column) -> Column:
    """The words of ``text`` between ASCII white space; none for null or blank text."""
    return let(
        trimmed(text),
        lambda t: F.when(F.length(t) > 0, F.split(t, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>")),
    )


def total(values: Column) -> Column:
    """Sum of an array of bigint values."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)
