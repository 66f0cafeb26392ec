"""Rank statistics of wide tables and of keyed long tables.

:func:`rank_statistics` answers "the n-th smallest (or largest) value of every column" for any
list of ranks; :func:`keyed_rank_statistics` answers the same per key of a long table. Both
validate ranks and column types on the driver before any data is read and delegate the work
to :func:`rankforge.plans.selection.select_ranks`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.operators.reshape import measure_columns, name_of_index, to_cells
from rankforge.plans.selection import WINDOW_LIMIT, RankSpec, select_ranks, validate_ranks

WIDE_STRATEGIES = (
    "auto",
    "window",
    "per_column",
    "grouped_array",
    "secondary_sort",
    "range_sort",
    "distinct",
    "bucketed",
)


def rank_statistics(
    df: DataFrame,
    ranks: RankSpec,
    columns: Sequence[str] | None = None,
    *,
    ascending: bool = True,
    strategy: str = "auto",
    nulls: str = "skip",
    partitions: int | None = None,
    bucket_rows: int | None = None,
    with_size: bool = False,
) -> DataFrame:
    """The rank-th value of each column: ``(col_index int, col_name string, rank bigint, value double)``.

    ``columns`` defaults to every numeric column in table order; ``col_index`` is the 0-based
    position in that list. Cells are converted to double, nulls skipped (``nulls="error"``
    fails instead). Ranks above a column's non-null count give no row; repeated ranks are
    answered once; a rank of 0 or below, a boolean column or non-numeric text fails.
    """
    if strategy not in WIDE_STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose one of {', '.join(WIDE_STRATEGIES)}")
    if not callable(ranks):
        ranks = validate_ranks(ranks)
    cols = measure_columns(df, columns)
    if strategy == "per_column":
        if with_size:
            raise ValueError("with_size is not offered by the per_column strategy")
        parts = [
            _one_column(df, c, i, ranks, ascending, nulls, bucket_rows) for i, c in enumerate(cols)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
    else:
        cells = to_cells(df, cols, nulls=nulls)
        extra = {} if bucket_rows is None else {"bucket_rows": bucket_rows}
        out = select_ranks(
            cells,
            ["col_index"],
            ranks,
            ascending=ascending,
            strategy=strategy,
            partitions=partitions,
            with_size=with_size,
            **extra,
        )
    cols_out = [
        F.col("col_index").cast("int").alias("col_index"),
        name_of_index(cols, F.col("col_index")).alias("col_name"),
        F.col("rank").cast("long").alias("rank"),
        F.col("value").cast("double").alias("value"),
    ]
    if with_size:
        cols_out.append(F.col("n").cast("long").alias("n"))
    return out.select(*cols_out)


def _one_column(df, name, index, ranks, ascending, nulls, bucket_rows) -> DataFrame:
    """One column on its own: a top-k sort for small ranks, magnitude buckets otherwise."""
    cells = to_cells(df, [name], nulls=nulls).withColumn("col_index", F.lit(index))
    if not callable(ranks) and ranks and ranks[-1] <= WINDOW_LIMIT:
        order = F.col("value").asc() if ascending else F.col("value").desc()
        top = cells.orderBy(order).limit(ranks[-1])
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(order)))
        return ranked.where(F.col("rank").isin(ranks)).select("col_index", "rank", "value")
    return select_ranks(cells, ["col_index"], ranks, ascending=ascending, strategy="bucketed")


def keyed_rank_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    ranks: RankSpec,
    *,
    ascending: bool = True,
    weight: str | None = None,
    strategy: str = "auto",
    partitions: int | None = None,
    bucket_rows: int | None = None,
) -> DataFrame:
    """The rank-th value of ``value`` per key: ``(keys..., rank bigint, value double)``.

    With ``weight``, a row stands for ``weight`` copies of its value (rows with a null or
    non-positive weight are ignored). Null values are skipped.
    """
    extra = {} if bucket_rows is None else {"bucket_rows": bucket_rows}
    return select_ranks(
        df,
        keys,
        ranks,
        value=value,
        weight=weight,
        ascending=ascending,
        strategy=strategy,
        partitions=partitions,
        **extra,
    )


def values_by_column(stats: DataFrame, keys: Sequence[str] = ("col_index", "col_name")) -> DataFrame:
    """Gather rank results into one list per key, ordered by rank: ``(keys..., values array<double>)``."""
    keys = list(keys)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "value")))
    return stats.groupBy(*keys).agg(F.transform(ordered, lambda t: t["value"]).alias("values"))
