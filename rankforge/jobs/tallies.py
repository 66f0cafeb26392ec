"""Jobs over pre-counted ``score_tallies``: weighted rank statistics and merged totals.

A tally row (attribute, value, freq) stands for ``freq`` copies of ``value``. Rows with a null
attribute or value, or a null or non-positive ``freq``, carry no copies and are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.numeric import zero_normalized
from rankforge.jobs.readings import clean_tallies, lower_median_rank
from rankforge.plans.selection import select_ranks
from rankforge.plans.writes import read_latest, write_version

WEIGHTED_RANKS = [1, 2, 100, 10000, 1000000, 50000000]


def weighted_rank_statistics(spark: SparkSession, root: str, **options) -> DataFrame:
    """Ranks 1, 2, 100, 10^4, 10^6 and 5 * 10^7 per attribute of the tallies' weighted multiset."""
    return select_ranks(clean_tallies(spark, root), ["attribute"], WEIGHTED_RANKS, weight="freq", **options)


def batch_weighted_medians(spark: SparkSession, root: str) -> DataFrame:
    """(batch_id, attribute, total_freq, median): weighted lower median per batch and attribute."""
    stats = select_ranks(
        clean_tallies(spark, root), ["batch_id", "attribute"], lower_median_rank, weight="freq", with_size=True
    )
    return stats.select("batch_id", "attribute", F.col("n").alias("total_freq"), F.col("value").alias("median"))


def batch_contributions(tallies: DataFrame) -> DataFrame:
    """(attribute, value, batch_id, freq): each batch's summed count per attribute and value."""
    rows = tallies.select("attribute", zero_normalized(F.col("value")).alias("value"), "batch_id", "freq")
    return rows.groupBy("attribute", "value", "batch_id").agg(F.sum("freq").cast("long").alias("freq"))


def totals_from_state(state: DataFrame) -> DataFrame:
    """(attribute, value, total_freq, n_batches) from the per-batch merge state."""
    return state.groupBy("attribute", "value").agg(
        F.sum("freq").cast("long").alias("total_freq"), F.count(F.lit(1)).alias("n_batches")
    )


def tally_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, value, total_freq, n_batches): tallies merged batch by batch into running totals.

    Every tally row has a tally_id of its own.
    """
    return totals_from_state(batch_contributions(clean_tallies(spark, root)))


def merge_tally_totals(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Merge the tallies in ``root`` into the totals state at ``state``; returns the totals.

    The state is a versioned table of the tally rows merged so far. A tally_id that the state has
    is not added again, so a batch may come in several loads, and a load may be repeated. The new
    state is written as the next version.
    """
    columns = ["tally_id", "batch_id", "attribute", "value", "freq"]
    incoming = clean_tallies(spark, root).select(*columns).dropDuplicates(["tally_id"])
    try:
        current = read_latest(spark, state).select(*columns)
    except FileNotFoundError:
        current = spark.createDataFrame([], incoming.schema)
    fresh = incoming.join(current.select("tally_id"), "tally_id", "left_anti").select(*columns)
    write_version(current.unionByName(fresh), state)
    return totals_from_state(batch_contributions(read_latest(spark, state)))
