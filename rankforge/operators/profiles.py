"""Value frequencies, distinct counts and column profiles.

Profiles of wide tables aggregate all columns in a single pass with partial aggregation (one
row per task crosses the shuffle) and only then reshape the one-row result to one row per
column, so no per-column shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.numeric import zero_normalized
from rankforge.operators.reshape import converted_columns, name_of_index, to_cells
from rankforge.plans.selection import value_counts


def canonical_double(col: Column) -> Column:
    """-0.0 as 0.0 and every NaN as the one canonical NaN, for hashing and counting."""
    return F.when(F.isnan(col), F.lit(float("nan"))).otherwise(zero_normalized(col))


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_index, col_name, value, freq): rows holding each distinct non-null value of each column."""
    cells = to_cells(df, columns).select("col_index", zero_normalized(F.col("value")).alias("value"))
    return value_counts(cells, ["col_index"]).select(
        "col_index", name_of_index(columns, F.col("col_index")).alias("col_name"), "value", "freq"
    )


def keyed_value_frequencies(long: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """(keys..., value, freq) for a long table; null values are not counted."""
    data = long.where(F.col(value).isNotNull()).select(*keys, zero_normalized(F.col(value)).alias("value"))
    return value_counts(data, keys)


def distinct_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_index, col_name, n_non_null, n_distinct) from the frequency table of each column."""
    freq = value_frequencies(df, columns)
    return freq.groupBy("col_index", "col_name").agg(
        F.sum("freq").cast("long").alias("n_non_null"), F.count(F.lit(1)).alias("n_distinct")
    )


def _per_column(df: DataFrame, columns: Sequence[str], stats: dict[str, callable]) -> DataFrame:
    """One aggregate pass computing ``stats`` for each column, reshaped to one row per column."""
    values = converted_columns(df, columns)
    aggs = []
    for i, v in enumerate(values):
        for name, fn in stats.items():
            aggs.append(fn(v).alias(f"{name}_{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(i).alias("col_index"),
            F.lit(c).alias("col_name"),
            *[F.col(f"{name}_{i}").alias(name) for name in stats],
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def measure_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_index, col_name, n_rows, n_null, n_nan, min_value, max_value) per column.

    Spark orders NaN above +Infinity, so ``max_value`` is NaN when any cell is NaN.
    """
    return _per_column(
        df,
        columns,
        {
            "n_rows": lambda v: F.count(F.lit(1)),
            "n_null": lambda v: F.count_if(v.isNull()),
            "n_nan": lambda v: F.count_if(F.isnan(v)),
            "min_value": lambda v: F.min(v),
            "max_value": lambda v: F.max(v),
        },
    )


def approx_distinct_values(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """(col_index, col_name, n_distinct_approx) per column with HyperLogLog++ (relative sd ``rsd``).

    Values are canonicalized first so that -0.0 and 0.0, and all NaN, count once.
    """
    return _per_column(
        df, columns, {"n_distinct_approx": lambda v: F.approx_count_distinct(canonical_double(v), rsd)}
    )
