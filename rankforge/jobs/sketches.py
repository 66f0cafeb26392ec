"""Approximate statistics of the readings: quantiles, also from stored summaries, heavy values and
per-animal medians.

These trade exactness for a single aggregation pass with bounded per-key state: the quantile
sketch behind ``percentile_approx`` merges partial summaries from every task, so a key holding
a third of all rows costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.dates import utc_date
from rankforge.functions.numeric import zero_normalized
from rankforge.jobs.readings import clean_readings, heart_rates
from rankforge.operators.profiles import canonical_double
from rankforge.plans.writes import read_latest, write_version
from rankforge.session import run_folder

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# percentile_approx's accuracy: the rank error is at most N / ACCURACY.
ACCURACY = 10_000


def approx_quantiles(spark: SparkSession, root: str, quantiles=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """(attribute, q, value) with rank error at most N / ``accuracy``; NaN readings skipped."""
    cells = clean_readings(spark, root, ("attribute", "value")).where(~F.isnan("value"))
    sketch = cells.groupBy("attribute").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("values").alias("value"))
    return sketch.select("attribute", F.inline(pairs)).select("attribute", "q", "value")


# Values that the frequent-items sketch tracks; counts are off by at most 3.5 N / TRACKED_VALUES.
TRACKED_VALUES = 8192


def approx_heavy_values(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """(attribute, value, share_approx): values making up at least ``min_share`` of their attribute.

    One sketch of fixed size per attribute, merged from the tasks' sketches, holds the frequent values.
    Shares are off by less than 0.0005, so values that are short of ``min_share`` by that may be named.
    """
    cells = clean_readings(spark, root, ("attribute", "value")).withColumn("value", canonical_double(F.col("value")))
    error = 3.5 / TRACKED_VALUES
    most = int(1 / (min_share - 2 * error)) + 1
    counted = cells.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(value, {most}, {TRACKED_VALUES})").alias("top")
    )
    shares = counted.select("attribute", "n", F.inline("top")).select(
        "attribute", F.col("item").alias("value"), (F.col("count") / F.col("n")).alias("share_approx")
    )
    return shares.where(F.col("share_approx") >= min_share - error)


# Size of the daily quantile sketches: ranks are off by about 0.3 %.
SKETCH_SIZE = 1000


def store_daily_sketches(spark: SparkSession, root: str, summaries: str) -> None:
    """Write one quantile sketch per attribute and UTC day of measurement as the next version of ``summaries``."""
    cells = clean_readings(spark, root, ("attribute", "value", "read_at")).where(~F.isnan("value"))
    days = cells.select("attribute", utc_date(F.col("read_at")).alias("day"), zero_normalized(F.col("value")).alias("value"))
    write_version(days.groupBy("attribute", "day").agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")), summaries)


def quantiles_of_ranges(summaries: DataFrame, ranges: DataFrame, quantiles=QUANTILES) -> DataFrame:
    """(attribute, last_day, q, n, value) for each row (attribute, first_day, last_day) of ``ranges``.

    Reads the daily sketches alone. A day's sketch is small whatever the day's readings are, and a range
    merges as many as it has days; ranges without readings give no rows.
    """
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    merged = days.join(summaries, ["attribute", "day"]).groupBy("attribute", "first_day", "last_day").agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    wanted = F.array(*(F.lit(float(q)) for q in quantiles))
    found = F.arrays_zip(wanted.alias("q"), F.kll_sketch_get_quantile_double("sketch", wanted).alias("value"))
    answers = merged.select("attribute", "last_day", F.kll_sketch_get_n_double("sketch").alias("n"), F.inline(found))
    return answers.select("attribute", "last_day", "q", "n", "value")


def quantiles_over_day_ranges(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Approximate percentiles of every attribute over the ``days`` days up to each day that has readings."""
    folder = run_folder(spark, "daily-sketches")
    store_daily_sketches(spark, root, folder)
    summaries = read_latest(spark, folder)
    ranges = summaries.select("attribute", F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day"))
    return quantiles_of_ranges(summaries, ranges)


def approx_median_per_panda(spark: SparkSession, root: str, accuracy: int = ACCURACY) -> DataFrame:
    """(panda_id, n, median_approx): sketch median of every animal's heart rates, NaN skipped."""
    cells = heart_rates(spark, root).where(~F.isnan("value"))
    return cells.groupBy("panda_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("value", 0.5, accuracy).alias("median_approx")
    )
