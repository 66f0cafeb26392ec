"""Jobs over ``adoption_requests``: typed application dates and request counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.functions.dates import parse_mdy
from rankforge.plans.selection import select_ranks
from rankforge.sources.tables import read_table


def _epoch():
    return F.lit("1970-01-01").cast("date")


def requests(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The adoption requests table, optionally pruned to ``columns``."""
    return read_table(spark, root, "adoption_requests", columns)


def with_applied_date(df: DataFrame) -> DataFrame:
    """``df`` plus ``applied_date`` (null when the text is not month/day/year) and ``valid``."""
    parsed = df.withColumn("applied_date", parse_mdy(F.col("applied_on")))
    return parsed.withColumn("valid", F.col("applied_date").isNotNull())


def parse_application_dates(spark: SparkSession, root: str) -> DataFrame:
    """(request_id, applied_on, applied_date, valid) for every request."""
    return with_applied_date(requests(spark, root, ["request_id", "applied_on"])).select(
        "request_id", "applied_on", "applied_date", "valid"
    )


def split_application_dates(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(parsed, quarantine): valid requests with their typed date; invalid ones with the raw text."""
    typed = with_applied_date(requests(spark, root))
    good = typed.where("valid").drop("valid")
    bad = typed.where(~F.col("valid")).select(
        "request_id", "applied_on", F.lit("applied_on is not a month/day/year date").alias("reason")
    )
    return good, bad


def application_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """(applied_date, n_requests, n_pandas) over requests with a valid date."""
    typed = with_applied_date(requests(spark, root, ["request_id", "panda_id", "applied_on"])).where("valid")
    # Distinct animals per day as a two-level aggregation: (day, animal) first, then per day.
    per_animal = typed.groupBy("applied_date", "panda_id").agg(F.count(F.lit(1)).alias("n"))
    return per_animal.groupBy("applied_date").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count(F.lit(1)).alias("n_pandas")
    )


def earliest_applications_per_panda(spark: SparkSession, root: str, ranks=(1, 2)) -> DataFrame:
    """(panda_id, rank, applied_date): the first and second earliest valid application date per animal."""
    typed = with_applied_date(requests(spark, root, ["panda_id", "applied_on"])).where("valid")
    days = typed.select("panda_id", F.datediff("applied_date", _epoch()).cast("double").alias("value"))
    stats = select_ranks(days, ["panda_id"], list(ranks))
    return stats.select("panda_id", "rank", F.date_add(_epoch(), F.col("value").cast("int")).alias("applied_date"))


def applications_top_pandas(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(rank, panda_id, n_requests): the ``k`` animals with the most requests, ties by panda_id."""
    counts = requests(spark, root, ["panda_id"]).groupBy("panda_id").agg(F.count(F.lit(1)).alias("n_requests"))
    order = [F.col("n_requests").desc(), F.col("panda_id").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "panda_id", "n_requests")
