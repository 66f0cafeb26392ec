"""Jobs over the survey table ``panda_scores``: rank statistics of its measure columns.

Each job takes a Spark session and the folder holding the tables and returns its result as a
DataFrame; :mod:`rankforge.cli` writes any of them as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.numeric import is_number_text, trim_space, zero_normalized
from rankforge.operators import profiles
from rankforge.operators.positions import sorted_positions, top_k_rows
from rankforge.operators.ranks import rank_statistics, values_by_column
from rankforge.operators.reshape import name_of_index, to_cells, unpivot_coerced, unpivot_columns
from rankforge.operators.reshape import scan_measures as scan_measure_columns
from rankforge.plans.selection import select_ranks
from rankforge.sources.tables import read_table

# The survey's measure columns, in col_index order.
MEASURES = [
    "calmness",
    "playfulness",
    "coat_softness",
    "appetite",
    "weight_kg",
    "bamboo_g",
    "keeper_rating",
    "girth_cm",
]
# The measures stored as doubles.
DOUBLE_MEASURES = ["calmness", "playfulness", "coat_softness", "appetite"]

FLAGSHIP_RANKS = [1, 8, 1000, 30000, 20000000]


def _scores(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "panda_scores", columns)


def rank_statistics_job(spark: SparkSession, root: str, strategy: str = "auto", **options) -> DataFrame:
    """Ranks 1, 8, 1000, 30000 and 20,000,000 of every survey measure, ascending."""
    return rank_statistics(_scores(spark, root, MEASURES), FLAGSHIP_RANKS, MEASURES, strategy=strategy, **options)


def rank_statistics_desc(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1, 2, 3, 8 and 1000 of every survey measure counted from the largest value."""
    return rank_statistics(_scores(spark, root, MEASURES), [1, 2, 3, 8, 1000], MEASURES, ascending=False)


def rank_statistics_all_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1, 8 and 1000 of every numeric column of the survey table (no column list)."""
    return rank_statistics(_scores(spark, root), [1, 8, 1000])


def rank_stats_per_column(spark: SparkSession, root: str) -> DataFrame:
    """The flagship ranks computed one column at a time (the per-column strategy)."""
    return rank_statistics_job(spark, root, strategy="per_column")


def rank_stats_grouped_array(spark: SparkSession, root: str) -> DataFrame:
    """The flagship ranks from one sorted array per column, for narrow columns."""
    return rank_statistics_job(spark, root, strategy="grouped_array")


def rank_stats_secondary_sort(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The flagship ranks with each column routed to one of ``partitions`` partitions and sorted there."""
    return rank_statistics_job(spark, root, strategy="secondary_sort", partitions=partitions)


def rank_stats_range_sort(spark: SparkSession, root: str, bucket_rows: int = 4096) -> DataFrame:
    """The value-range strategy, with ranges of about ``bucket_rows`` cells."""
    return rank_statistics_job(spark, root, strategy="range_sort", bucket_rows=bucket_rows)


def rank_stats_distinct(spark: SparkSession, root: str) -> DataFrame:
    """The flagship ranks from running sums over (value, freq) rows, for duplicate-heavy columns."""
    return rank_statistics_job(spark, root, strategy="distinct")


def rank_values_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1000, 1, 8, 8 and 20,000,000 of each measure gathered into one ordered list."""
    stats = rank_statistics(_scores(spark, root, MEASURES), [1000, 1, 8, 8, 20000000], MEASURES)
    return values_by_column(stats).select("col_index", "col_name", "values")


def scan_measures(spark: SparkSession, root: str) -> DataFrame:
    """score_id plus every measure converted to double."""
    return scan_measure_columns(_scores(spark, root, ["score_id", *MEASURES]), MEASURES, carry=["score_id"])


def unpivot_measure_columns(spark: SparkSession, root: str) -> DataFrame:
    """(score_id, col_index, value) over the double measures, cells copied exactly."""
    df = _scores(spark, root, ["score_id", *DOUBLE_MEASURES])
    return unpivot_columns(df, DOUBLE_MEASURES, row_id="score_id")


# Mixed-type columns of the coerced unpivot, in col_index order.
COERCED_COLUMNS = ["weight_kg", "bamboo_g", "keeper_rating", "girth_cm", "calmness"]


def unpivot_mixed_columns(spark: SparkSession, root: str) -> DataFrame:
    """(score_id, col_index, value) over float, integer, text and double columns."""
    df = _scores(spark, root, ["score_id", *COERCED_COLUMNS])
    return unpivot_coerced(df, COERCED_COLUMNS, row_id="score_id")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """(col_index, col_name, value, freq) over every survey measure."""
    return profiles.value_frequencies(_scores(spark, root, MEASURES), MEASURES)


def distinct_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """(col_index, col_name, n_non_null, n_distinct) over every survey measure."""
    return profiles.distinct_value_counts(_scores(spark, root, MEASURES), MEASURES)


def measure_profile(spark: SparkSession, root: str) -> DataFrame:
    """(col_index, col_name, n_rows, n_null, n_nan, min_value, max_value) per survey measure."""
    return profiles.measure_profile(_scores(spark, root, MEASURES), MEASURES)


def approx_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """(col_index, col_name, n_distinct_approx): HyperLogLog++ distinct counts per measure."""
    return profiles.approx_distinct_values(_scores(spark, root, MEASURES), MEASURES)


def _quartile_ranks(n):
    # ceil(n/4) and ceil(3n/4) in exact integer arithmetic.
    return F.array(((n + 3) / 4).cast("long"), ((n * 3 + 3) / 4).cast("long"))


def interquartile_range(spark: SparkSession, root: str) -> DataFrame:
    """(col_index, col_name, n, q1, q3, iqr): exact quartiles at ranks ceil(N/4) and ceil(3N/4)."""
    stats = rank_statistics(_scores(spark, root, MEASURES), _quartile_ranks, MEASURES, with_size=True)
    r1, r3 = _quartile_ranks(F.col("n"))[0], _quartile_ranks(F.col("n"))[1]
    q1 = F.max(F.when(F.col("rank") == r1, F.col("value")))
    q3 = F.max(F.when(F.col("rank") == r3, F.col("value")))
    out = stats.groupBy("col_index", "col_name").agg(F.first("n").alias("n"), q1.alias("q1"), q3.alias("q3"))
    return out.withColumn("iqr", F.col("q3") - F.col("q1"))


def top_k_scores_per_column(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` survey rows with the largest value of each measure, ties by score_id."""
    df = _scores(spark, root, ["score_id", "panda_id", *MEASURES])
    cells = to_cells(df, MEASURES, carry=["score_id", "panda_id"])
    top = top_k_rows(cells, ["col_index"], [F.col("value").desc(), F.col("score_id").asc()], k)
    return top.select(
        name_of_index(MEASURES, F.col("col_index")).alias("col_name"),
        F.col("rank").cast("int").alias("rank"),
        "score_id",
        "panda_id",
        "value",
    )


def score_rank_positions(spark: SparkSession, root: str, bucket_rows: int = 1_000_000) -> DataFrame:
    """(score_id, col_name, value, position): each cell's place in its column's (value, score_id) order."""
    df = _scores(spark, root, ["score_id", *DOUBLE_MEASURES])
    cells = to_cells(df, DOUBLE_MEASURES, carry=["score_id"], convert=False).withColumn(
        "value", zero_normalized(F.col("value"))
    )
    placed = sorted_positions(cells, ["col_index"], ["value", "score_id"], bucket_rows=bucket_rows)
    return placed.select(
        "score_id", name_of_index(DOUBLE_MEASURES, F.col("col_index")).alias("col_name"), "value", "position"
    )


def sorted_index(spark: SparkSession, root: str, column: str = "coat_softness", bucket_rows: int = 1_000_000) -> DataFrame:
    """(score_id, value, position): the global ascending position of every non-null value of one column."""
    df = _scores(spark, root, ["score_id", column])
    cells = df.where(F.col(column).isNotNull()).select(
        F.lit(column).alias("col_name"), "score_id", zero_normalized(F.col(column)).alias("value")
    )
    placed = sorted_positions(cells, ["col_name"], ["value", "score_id"], bucket_rows=bucket_rows)
    return placed.select("score_id", "value", "position")


def split_bad_heights(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(good, bad): survey rows with height_cm as double, and rows whose height is not a number."""
    df = _scores(spark, root)
    bad_cond = F.col("height_cm").isNotNull() & ~is_number_text(F.col("height_cm"))
    good = df.where(~bad_cond).withColumn("height_cm", trim_space(F.col("height_cm")).cast("double"))
    bad = df.where(bad_cond).select("score_id", "height_cm", F.lit("height_cm is not a number").alias("reason"))
    return good, bad


def quarantine_bad_measures(spark: SparkSession, root: str) -> DataFrame:
    """(score_id, height_cm): survey rows whose height text is not a number, raw text kept."""
    _, bad = split_bad_heights(spark, root)
    return bad.select("score_id", "height_cm")


# Measures ranked within each reserve.
RESERVE_MEASURES = ["calmness", "playfulness", "coat_softness", "appetite"]


def rank_stats_per_reserve(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1, 10 and 100 of four measures within each reserve (survey rows joined to the register)."""
    scores = _scores(spark, root, ["panda_id", *RESERVE_MEASURES])
    animals = read_table(spark, root, "pandas", ["panda_id", "reserve_id"]).where(F.col("reserve_id").isNotNull())
    reserves = read_table(spark, root, "reserves", ["reserve_id", "reserve_name"])
    # Both joins are left to adaptive execution, which broadcasts a side once its measured size
    # is small and splits a skewed animal's partition otherwise.
    located = scores.join(animals, "panda_id").join(reserves, "reserve_id")
    cells = to_cells(located, RESERVE_MEASURES, carry=["reserve_id", "reserve_name"], convert=False)
    stats = select_ranks(cells, ["reserve_id", "reserve_name", "col_index"], [1, 10, 100])
    return stats.select(
        "reserve_id",
        "reserve_name",
        name_of_index(RESERVE_MEASURES, F.col("col_index")).alias("col_name"),
        "rank",
        "value",
    )
