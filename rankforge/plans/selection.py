"""Exact rank selection: the n-th smallest (or largest) value per key of a long table.

Rank r of a key is the r-th element of the key's sorted multiset of values: 1-based, exact,
no interpolation, equal values in separate ranks (``row_number`` semantics). NaN sorts above
+Infinity and -0.0 equals 0.0, following Spark's ordering. Null values are not ranked.

Input is a long DataFrame ``(keys..., value[, weight])``; a weight ``w`` stands for ``w``
copies of the row's value. Output is ``(keys..., rank bigint, value double)`` with one row per
key and requested rank not above the key's size.

``ranks`` is either a list of positive integers shared by all keys, or a function from the
key's size (a bigint Column) to an ``array<bigint>`` Column of ranks, for statistics such as
medians whose rank depends on the size.

Strategies, all returning the same rows:

``window``
    ``row_number()`` over a window per key. With a rank list whose largest rank is at most
    :data:`WINDOW_LIMIT`, Spark plans a ``WindowGroupLimit`` on both sides of the shuffle, so
    each map task sends at most that many rows per key and a hot key costs no more than a cold
    one.
``secondary_sort``
    ``bucketed``, with the buckets that hold a requested rank routed to ``partitions`` partitions
    and sorted there.
``distinct``
    The ``(value, freq)`` rows are cut into ranges of at most ``bucket_rows`` distinct values: coarse
    magnitude buckets, and narrower ones where values lie close together. Few ranges, and so few
    counts, suit columns with many equal values.
``grouped_array``
    ``distinct``, with each range that holds a requested rank gathered into one sorted array of
    (value, count).
``range_sort``
    The ``(value, freq)`` rows go through one range shuffle by key and value, so ranges have about
    ``bucket_rows`` rows however close the values lie; counts per range locate every rank's range.
``bucketed``
    Values reduced to ``(value, freq)`` rows with a map-side combine and split by
    :func:`~rankforge.plans.buckets.with_magnitude_bucket`, an order-preserving bucket computed from
    each value alone. Counts per (key, bucket) and running sums in two levels (coarse buckets per
    key, fine buckets per coarse bucket) locate every rank's bucket; only the (value, freq) rows
    of those buckets are sorted. A key's work is spread over its buckets, so a key holding a
    third of all rows does not land in one task, and the whole selection is a single plan: no
    sampling pass, nothing collected to the driver.
``auto``
    ``window`` for small shared ranks on unweighted data, ``bucketed`` otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.numeric import zero_normalized
from rankforge.plans import buckets as B
from rankforge.plans.reuse import materialize

RankSpec = Sequence[int] | Callable[[Column], Column]
# Takes (keys..., bucket, value, freq, wanted, n) rows, the keys and the direction.
Pick = Callable[[DataFrame, Sequence[str], bool], DataFrame]

STRATEGIES = ("auto", "window", "secondary_sort", "grouped_array", "distinct", "range_sort", "bucketed")

# Spark plans WindowGroupLimit for row_number filters up to this rank
# (spark.sql.optimizer.windowGroupLimitThreshold).
WINDOW_LIMIT = 1000
# Distinct values per range of ``range_sort``, ``distinct`` and ``grouped_array``.
BUCKET_ROWS = 1_000_000


def validate_ranks(ranks: Sequence[int]) -> list[int]:
    """Positive integer ranks, sorted and without repeats; ``ValueError`` otherwise."""
    out = set()
    for r in ranks:
        if isinstance(r, bool) or not isinstance(r, Integral):
            raise ValueError(f"rank {r!r} is not an integer")
        if r <= 0:
            raise ValueError(f"ranks must be positive, got {r}")
        out.add(int(r))
    return sorted(out)


def rank_array(ranks: RankSpec, n: Column) -> Column:
    """array<bigint> of the ranks wanted for a key of size ``n``."""
    if callable(ranks):
        return F.array_distinct(ranks(n))
    if not ranks:
        return F.array().cast("array<bigint>")
    return F.array(*[F.lit(r).cast("long") for r in ranks])


def _order(col: Column, ascending: bool) -> Column:
    return col.asc() if ascending else col.desc()


def _prepare(cells: DataFrame, keys: Sequence[str], value: str, weight: str | None) -> DataFrame:
    cols = [F.col(k) for k in keys] + [zero_normalized(F.col(value).cast("double")).alias("value")]
    cond = F.col(value).isNotNull()
    if weight is not None:
        cols.append(F.col(weight).cast("long").alias("freq"))
        cond = cond & F.col(weight).isNotNull() & (F.col(weight) >= 1)
    return cells.where(cond).select(*cols)


def _empty(data: DataFrame, keys: Sequence[str]) -> DataFrame:
    return data.select(*keys, F.lit(None).cast("long").alias("rank"), F.col("value")).where(F.lit(False))


def select_ranks(
    cells: DataFrame,
    keys: Sequence[str],
    ranks: RankSpec,
    *,
    value: str = "value",
    weight: str | None = None,
    ascending: bool = True,
    strategy: str = "auto",
    partitions: int | None = None,
    bucket_rows: int = BUCKET_ROWS,
    with_size: bool = False,
) -> DataFrame:
    """Exact rank statistics per key; see the module docstring for the strategies.

    With ``with_size`` the output carries ``n``, the key's size (total weight), as well.
    """
    keys = list(keys)
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {', '.join(STRATEGIES)}")
    if not callable(ranks):
        ranks = validate_ranks(ranks)
    if strategy == "secondary_sort":
        partitions = _partition_count(cells, partitions)
    data = _prepare(cells, keys, value, weight)
    if not callable(ranks) and not ranks:
        out = _empty(data, keys)
        return out.withColumn("n", F.lit(None).cast("long")) if with_size else out
    out = _dispatch(data, keys, ranks, ascending, strategy, partitions, bucket_rows, weight is not None, with_size)
    cols = [*keys, F.col("rank").cast("long").alias("rank"), F.col("value")]
    if with_size:
        cols.append(F.col("n").cast("long").alias("n"))
    return out.select(*cols)


def _dispatch(data, keys, ranks, ascending, strategy, partitions, bucket_rows, weighted, with_size) -> DataFrame:
    if strategy == "auto":
        small = not callable(ranks) and ranks[-1] <= WINDOW_LIMIT
        strategy = "window" if (small and not weighted) else "bucketed"
    if strategy == "window" and not weighted:
        return _by_window(data, keys, ranks, ascending, with_size)
    freq = value_counts(data, keys, weighted=weighted)
    if strategy == "range_sort":
        return _by_ranges(freq, keys, ranks, ascending, bucket_rows)
    if strategy in ("distinct", "grouped_array"):
        pick = _pick_from_arrays if strategy == "grouped_array" else _pick_by_running_sum
        return _select_in_buckets(B.with_split_ranges(freq, keys, bucket_rows), keys, ranks, ascending, pick=pick)
    if strategy == "secondary_sort":
        return _by_magnitude(freq, keys, ranks, ascending, _pick_after_routing(partitions))
    return _by_magnitude(freq, keys, ranks, ascending)


def value_counts(data: DataFrame, keys: Sequence[str], *, weighted: bool = False) -> DataFrame:
    """(keys..., value, freq): rows per distinct value, or summed weights when ``weighted``."""
    agg = F.sum("freq") if weighted else F.count(F.lit(1))
    return data.groupBy(*keys, "value").agg(agg.cast("long").alias("freq"))


def _partition_count(cells: DataFrame, partitions: int | None) -> int:
    if partitions is None:
        sc = cells.sparkSession.sparkContext
        partitions = sc.defaultParallelism or 10
    if isinstance(partitions, bool) or not isinstance(partitions, Integral) or partitions <= 0:
        raise ValueError(f"partition count must be a positive integer, got {partitions!r}")
    return int(partitions)


def _by_window(
    data: DataFrame, keys: Sequence[str], ranks: RankSpec, ascending: bool, with_size: bool = False
) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(_order(F.col("value"), ascending))
    ranked = data.withColumn("rank", F.row_number().over(w))
    # The key's size needs the whole key, which rules out the map-side top-k limit.
    size = F.count(F.lit(1)).over(Window.partitionBy(*keys)) if (with_size or callable(ranks)) else F.lit(None)
    ranked = ranked.withColumn("n", size.cast("long"))
    if callable(ranks):
        ranked = ranked.where(F.array_contains(rank_array(ranks, F.col("n")), F.col("rank").cast("long")))
    else:
        ranked = ranked.where(F.col("rank") <= ranks[-1]).where(F.col("rank").isin(ranks))
    return ranked.select(*keys, F.col("rank").cast("long").alias("rank"), "value", "n")


def _pick_by_running_sum(rows: DataFrame, keys: Sequence[str], ascending: bool) -> DataFrame:
    """The requested ranks of each bucket from a running sum over its sorted values."""
    w = (
        Window.partitionBy(*keys, "bucket")
        .orderBy(_order(F.col("value"), ascending))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = rows.select(*keys, "value", "freq", "wanted", "n", F.sum("freq").over(w).alias("cum"))
    before = F.col("cum") - F.col("freq")
    got = F.filter("wanted", lambda t: (t["local"] > before) & (t["local"] <= F.col("cum")))
    return inner.select(*keys, "value", "n", F.explode(got).alias("t")).select(
        *keys, F.col("t.rank").alias("rank"), "value", "n"
    )


def _pick_after_routing(partitions: int) -> Pick:
    # Hash routing satisfies the window's clustering, so the window adds no second exchange.
    return lambda rows, keys, ascending: _pick_by_running_sum(rows.repartition(partitions, *keys, "bucket"), keys, ascending)


def _pick_from_arrays(rows: DataFrame, keys: Sequence[str], ascending: bool) -> DataFrame:
    """The requested ranks of each bucket from one sorted array of its (value, freq) pairs."""
    grouped = rows.groupBy(*keys, "bucket").agg(
        F.sort_array(F.collect_list(F.struct("value", "freq")), asc=ascending).alias("pairs"),
        F.first("wanted").alias("wanted"),
        F.first("n").alias("n"),
    )

    def step(state: Column, pair: Column) -> Column:
        taken = F.struct((state["left"] - pair["freq"]).alias("left"), pair["value"].alias("value"))
        return F.when(state["left"] > 0, taken).otherwise(state)

    start = F.struct(F.col("t.local").alias("left"), F.lit(None).cast("double").alias("value"))
    return grouped.select(*keys, "pairs", "n", F.explode("wanted").alias("t")).select(
        *keys, F.col("t.rank").alias("rank"), F.aggregate("pairs", start, step)["value"].alias("value"), "n"
    )


def _by_ranges(freq: DataFrame, keys: Sequence[str], ranks: RankSpec, ascending: bool, bucket_rows: int) -> DataFrame:
    """Rank selection over ranges of about ``bucket_rows`` distinct values, from one range shuffle."""
    freq = materialize(freq, "value_counts")
    ranges = max(1, math.ceil(freq.count() / max(1, bucket_rows)))
    ranged = freq.repartitionByRange(ranges, *keys, "value").withColumn("bucket", F.spark_partition_id())
    # Written once, so that every later pass sees the same ranges.
    return _select_in_buckets(materialize(ranged, "value_ranges"), keys, ranks, ascending)


def _by_magnitude(
    freq: DataFrame, keys: Sequence[str], ranks: RankSpec, ascending: bool, pick: Pick = _pick_by_running_sum
) -> DataFrame:
    """Rank selection over order-preserving magnitude buckets, in one plan.

    Offsets are found in two levels so that no task holds a whole key: coarse buckets (the
    magnitude bucket shifted right, a few thousand per key at most) get their offsets from one
    running sum per key, and the fine buckets inside each coarse bucket from one running sum
    per (key, coarse bucket).
    """
    bucketed = B.with_magnitude_bucket(freq).withColumn(
        "coarse", F.shiftright(F.col("bucket"), B.MAGNITUDE_BITS - B.COARSE_BITS)
    )
    return _select_in_buckets(bucketed, keys, ranks, ascending, "coarse", pick)


def _select_in_buckets(
    bucketed: DataFrame,
    keys: Sequence[str],
    ranks: RankSpec,
    ascending: bool,
    coarse: str | None = None,
    pick: Pick = _pick_by_running_sum,
) -> DataFrame:
    """Ranks from (keys..., value, freq, bucket[, coarse]) rows whose buckets follow the value order.

    Counts per (key, bucket) and running sums over them give each bucket's offset; only the
    rows of buckets holding a requested rank are sorted, by ``pick``. With ``coarse``, a
    coarser bucket that also follows the value order, the offsets come in two levels.
    """
    per_bucket = bucketed.groupBy(*keys, *([coarse] if coarse else []), "bucket").agg(F.sum("freq").alias("cnt"))
    if coarse:
        per_coarse = per_bucket.groupBy(*keys, coarse).agg(F.sum("cnt").alias("ccnt"))
        wc = (
            Window.partitionBy(*keys)
            .orderBy(_order(F.col(coarse), ascending))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        coarse_offsets = per_coarse.select(
            *keys,
            coarse,
            (F.sum("ccnt").over(wc) - F.col("ccnt")).alias("coffset"),
            F.sum("ccnt").over(Window.partitionBy(*keys)).alias("n"),
        )
        wf = (
            Window.partitionBy(*keys, coarse)
            .orderBy(_order(F.col("bucket"), ascending))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        within = per_bucket.select(*keys, coarse, "bucket", "cnt", F.sum("cnt").over(wf).alias("fcum"))
        located = within.join(coarse_offsets, [*keys, coarse]).select(
            *keys, "bucket", "cnt", (F.col("coffset") + F.col("fcum")).alias("cum"), "n"
        )
    else:
        w = (
            Window.partitionBy(*keys)
            .orderBy(_order(F.col("bucket"), ascending))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        located = per_bucket.select(
            *keys,
            "bucket",
            "cnt",
            F.sum("cnt").over(w).alias("cum"),
            F.sum("cnt").over(Window.partitionBy(*keys)).alias("n"),
        )
    before = F.col("cum") - F.col("cnt")
    hits = F.filter(rank_array(ranks, F.col("n")), lambda r: (r > before) & (r <= F.col("cum")))
    # At most one row per key and requested rank.
    targets = (
        located.select(*keys, "bucket", "n", before.alias("offset"), F.explode(hits).alias("rank"))
        .groupBy(*keys, "bucket")
        .agg(
            F.collect_list(F.struct("rank", (F.col("rank") - F.col("offset")).alias("local"))).alias("wanted"),
            F.first("n").alias("n"),
        )
    )
    return pick(bucketed.join(targets, [*keys, "bucket"], "inner"), keys, ascending)
