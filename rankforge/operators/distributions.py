"""Running counts over the sorted values of each key: the step behind percentiles, mean ranks and
distances between distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.plans.buckets import with_split_ranges
from rankforge.plans.selection import BUCKET_ROWS


def running_counts(
    freq: DataFrame, keys: Sequence[str], counts: Sequence[str] = ("freq",), *, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """``freq`` plus, for each column c of ``counts``, ``c_upto`` and ``c_total``.

    ``freq`` has one row per key and distinct ``value``. ``c_upto`` sums c over the key's values up to
    and including this one, in ascending order with NaN last; ``c_total`` sums it over all. Keys are
    cut into ranges of at most ``bucket_rows`` values, so no task holds a whole key.
    """
    ranged = with_split_ranges(freq, keys, bucket_rows)
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    sums = ranged.groupBy(*keys, "bucket").agg(*(F.sum(c).alias(c) for c in counts))
    earlier = [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_{c}_earlier") for c in counts]
    offsets = sums.select(*keys, "bucket", *earlier, *(F.sum(c).over(whole).alias(f"{c}_total") for c in counts))
    inside = Window.partitionBy(*keys, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ranged.join(offsets, [*keys, "bucket"])
    upto = {f"{c}_upto": F.sum(c).over(inside) + F.col(f"_{c}_earlier") for c in counts}
    return joined.withColumns(upto).drop("bucket", *(f"_{c}_earlier" for c in counts))


def mean_rank(count: str = "freq") -> Column:
    """The mean of the positions that a value's equal copies take, from :func:`running_counts`."""
    return F.col(f"{count}_upto") - (F.col(count) - 1) / 2
