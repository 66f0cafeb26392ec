"""Exact rank selection by repeated narrowing of value ranges.

Values are first reduced to (value, freq). Each (key, rank) keeps a value interval ``(lo, hi]``
known to hold its answer, and the number of readings at or below ``lo``. Every round reads only the
values inside open intervals, takes approximate quantiles of them as split points, counts each
part and keeps the one that holds the rank. Once an interval has at most ``settle_rows`` distinct
values, they are sorted. The answer is exact whatever the quantile error, since the counts are
exact. Distinct values always leave a split point below the largest one, so every round makes
progress, even if one value is held by nearly all rows. Intervals stay in tables of their own; only
the number of open ones reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.numeric import zero_normalized
from rankforge.plans.reuse import materialize
from rankforge.plans.selection import RankSpec, rank_array, value_counts


def _inside(values: DataFrame, intervals: DataFrame, keys: list[str]) -> DataFrame:
    """The values of each interval, with the interval's columns."""
    v, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    return values.join(intervals, keys).where((lo.isNull() | (v > lo)) & (hi.isNull() | (v <= hi)))


def _narrowed(values: DataFrame, intervals: DataFrame, keys: list[str], parts: int) -> DataFrame:
    """Each interval cut down to the one of its ``parts`` that holds the rank."""
    target = [*keys, "rank"]
    inside = _inside(values, intervals, keys)
    finite = F.when(~F.isnan("value"), F.col("value"))
    quantiles = F.percentile_approx(finite, [i / parts for i in range(1, parts)], 20 * parts)
    splits = intervals.join(inside.groupBy(*target).agg(F.array_distinct(quantiles).alias("splits")), target)
    part = F.size(F.filter("splits", lambda s: s < F.col("value")))
    counts = (
        _inside(values, splits, keys)
        .groupBy(*target, part.alias("part"))
        .agg(F.sum("freq").alias("held"), F.count(F.lit(1)).alias("distinct"))
    )
    # At most ``parts`` rows per interval.
    w = Window.partitionBy(*target).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = splits.select(*target, "splits", "lo", "hi", "below").join(
        counts.withColumn("upto", F.sum("held").over(w)), target
    )
    local = F.col("rank") - F.col("below")
    return before.where((local <= F.col("upto")) & (local > F.col("upto") - F.col("held"))).select(
        *target,
        F.when(F.col("part") > 0, F.get("splits", F.col("part") - 1)).otherwise(F.col("lo")).alias("lo"),
        F.coalesce(F.get("splits", "part"), "hi").alias("hi"),
        (F.col("below") + F.col("upto") - F.col("held")).alias("below"),
        "distinct",
    )


def iterative_select(
    cells: DataFrame,
    keys: Sequence[str],
    ranks: RankSpec,
    *,
    value: str = "value",
    settle_rows: int = 100_000,
    n_buckets: int = 64,
) -> DataFrame:
    """(keys..., rank bigint, value double, rounds int) by repeated narrowing.

    ``rounds`` counts the passes over the data: the sizing pass, each narrowing pass and the
    final exact pass.
    """
    keys = list(keys)
    target = [*keys, "rank"]
    data = cells.where(F.col(value).isNotNull()).select(*keys, zero_normalized(F.col(value).cast("double")).alias("value"))
    # Every round reads the values again: write them once.
    values = materialize(value_counts(data, keys), "iterative_select")
    sizes = values.groupBy(*keys).agg(F.sum("freq").alias("n"), F.count(F.lit(1)).alias("distinct"))
    nothing = F.lit(None).cast("double")
    intervals = (
        sizes.select(*keys, "n", "distinct", F.explode(F.array_distinct(rank_array(ranks, F.col("n")))).alias("rank"))
        .where((F.col("rank") >= 1) & (F.col("rank") <= F.col("n")))
        .select(*target, nothing.alias("lo"), nothing.alias("hi"), F.lit(0).cast("long").alias("below"), "distinct")
    )
    rounds, small = 2, F.col("distinct") <= max(1, settle_rows)
    intervals = materialize(intervals, "intervals")
    settled = [intervals.where(small)]
    while not (wide := intervals.where(~small)).isEmpty():
        intervals = materialize(_narrowed(values, wide, keys, max(2, n_buckets)), "intervals")
        settled.append(intervals.where(small))
        rounds += 1
    w = Window.partitionBy(*target).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = _inside(values, reduce(DataFrame.unionByName, settled), keys).withColumn("upto", F.sum("freq").over(w))
    local = F.col("rank") - F.col("below")
    return last.where((local <= F.col("upto")) & (local > F.col("upto") - F.col("freq"))).select(
        *keys, F.col("rank").cast("long").alias("rank"), "value", F.lit(rounds).alias("rounds")
    )
