"""Global sorted positions and top-k rows per key.

:func:`sorted_positions` gives every row its 1-based position in its key's ascending order
without a window over the whole key: one range shuffle by key and sort columns puts all rows in
order over many tasks, each row notes its place in its task, and counts per (range, key) turn that
into the position. A unique column at the end of the order lets even one value held by a third
of the rows spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.plans.reuse import materialize

POSITION_BUCKET_ROWS = 1_000_000
# monotonically_increasing_id() keeps a row's place in its task in so many low bits.
_ROW_BITS = 33


def sorted_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    bucket_rows: int = POSITION_BUCKET_ROWS,
    position: str = "position",
) -> DataFrame:
    """``df`` plus a bigint ``position``: 1..N per key in ascending order of ``order_cols``.

    Rows with equal ``order_cols`` take consecutive positions in an unspecified order; put a
    unique column last in ``order_cols`` to fix it. ``bucket_rows`` is the number of rows per range.
    """
    keys = list(keys)
    ranges = max(1, math.ceil(df.count() / max(1, bucket_rows)))
    sorted_rows = df.repartitionByRange(ranges, *keys, *order_cols).sortWithinPartitions(*keys, *order_cols)
    # Written once, so that every later pass sees the same ranges.
    placed = materialize(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "positions")
    placed = placed.withColumn("_range", F.shiftright("_row", _ROW_BITS))
    counts = placed.groupBy(*keys, "_range").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_count"))
    w = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shift = F.sum("_count").over(w) - F.col("_count") - F.col("_first") + 1
    # At most one row per key and range; null is a key like any other.
    names = [f"_key{i}" for i in range(len(keys))]
    shifts = counts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col("_range").alias("_at"), shift.alias("_shift"))
    same = F.col("_range") == F.col("_at")
    for k, n in zip(keys, names):
        same = same & F.col(k).eqNullSafe(F.col(n))
    out = placed.join(shifts, same).withColumn(position, F.col("_row") + F.col("_shift"))
    return out.drop("_row", "_range", "_at", "_shift", *names)


def top_k_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    k: int,
    *,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each key in ``order`` with their 1-based ``rank``.

    The filter on ``row_number`` lets Spark limit each key to ``k`` rows on the map side before
    the shuffle, so a hot key sends no more than ``k`` rows per task.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
