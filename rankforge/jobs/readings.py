"""Jobs over the long readings table ``attribute_readings`` (and, combined, ``score_tallies``).

Readings are first reduced to their first arrival per ``reading_id``; attribute names are
trimmed and lower-cased so variant spellings form one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.dates import utc_date
from rankforge.functions.keys import normalize_name
from rankforge.functions.numeric import whole_part, zero_normalized
from rankforge.operators.asof import latest_known
from rankforge.operators.dedup import first_arrivals, latest_per_key, upsert_latest
from rankforge.operators.profiles import keyed_value_frequencies
from rankforge.plans.iterative import iterative_select
from rankforge.plans.reuse import materialize
from rankforge.plans.selection import select_ranks
from rankforge.plans.writes import read_latest, write_version
from rankforge.sources.tables import read_table

READING_COLUMNS = ["reading_id", "panda_id", "attribute", "value", "source", "read_at", "ingested_at"]


def readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table as stored, re-sent and repeated rows included."""
    return read_table(spark, root, "attribute_readings")


def dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading_id: its first arrival, every column unchanged."""
    return first_arrivals(readings(spark, root), "reading_id", "ingested_at", READING_COLUMNS)


def clean_readings(spark: SparkSession, root: str, columns=("panda_id", "attribute", "value", "read_at")) -> DataFrame:
    """First arrivals with a normalized attribute, null attribute or value dropped.

    Only ``columns`` (plus ``reading_id``) are carried through the deduplication shuffle.
    """
    firsts = first_arrivals(readings(spark, root), "reading_id", "ingested_at", ["reading_id", *columns])
    out = firsts.withColumn("attribute", normalize_name(F.col("attribute")))
    return out.where(F.col("attribute").isNotNull() & F.col("value").isNotNull())


def keyed_rank_statistics(spark: SparkSession, root: str, **options) -> DataFrame:
    """Ranks 1, 2, 3, 100, 10,000 and 1,000,000 of the reading values of each attribute."""
    cells = clean_readings(spark, root, ("attribute", "value"))
    return select_ranks(cells, ["attribute"], [1, 2, 3, 100, 10000, 1000000], **options)


def keyed_top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` largest values of every (panda_id, attribute)."""
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value")).where(F.col("panda_id").isNotNull())
    return select_ranks(cells, ["panda_id", "attribute"], list(range(1, k + 1)), ascending=False)


def heart_rates(spark: SparkSession, root: str) -> DataFrame:
    """(reading_id, panda_id, attribute, value): first-arrival heart-rate readings of known animals."""
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value"))
    return cells.where((F.col("attribute") == "heart_rate") & F.col("panda_id").isNotNull())


def keyed_rank_stats_by_panda(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1, 2, 10, 1000 and 20,000 of every animal's heart rates."""
    return select_ranks(heart_rates(spark, root), ["panda_id"], [1, 2, 10, 1000, 20000])


def _decile_ranks(n):
    # ceil(q * n / 10) for q = 1..9, in integer arithmetic.
    return F.array(*[whole_part(n * q + 9, 10) for q in range(1, 10)])


def rank_statistics_deciles(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, q, rank, value): exact deciles q = 1..9 at ranks ceil(q*N/10)."""
    cells = clean_readings(spark, root, ("attribute", "value"))
    stats = select_ranks(cells, ["attribute"], _decile_ranks, with_size=True)
    qs = F.explode(F.array(*[F.lit(q) for q in range(1, 10)]))
    per_q = stats.select("attribute", "rank", "value", "n", qs.alias("q"))
    return per_q.where(F.col("rank") == whole_part(F.col("n") * F.col("q") + 9, 10)).select(
        "attribute", "q", "rank", "value"
    )


def lower_median_rank(n):
    """array with the lower-median rank ceil(n/2)."""
    return F.array(whole_part(n + 1, 2))


def median_per_attribute_month(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, month, n, median): lower median per attribute and UTC calendar month of read_at."""
    cells = clean_readings(spark, root, ("attribute", "value", "read_at")).withColumn(
        "month", F.trunc(utc_date(F.col("read_at")), "month")
    )
    stats = select_ranks(cells, ["attribute", "month"], lower_median_rank, with_size=True)
    return stats.select("attribute", "month", "n", F.col("value").alias("median"))


def median_absolute_deviation(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, n, median, mad) over finite values: both exact lower-median order statistics.

    Both selections run on the (value, freq) table, written once: the deviation |value - median| is formed
    once per distinct value and carries its count, so the second pass reads distinct values
    rather than every reading.
    """
    cells = clean_readings(spark, root, ("attribute", "value")).where(
        ~F.isnan("value") & (F.abs(F.col("value")) != float("inf"))
    )
    freq = materialize(keyed_value_frequencies(cells, ["attribute"]), "value_counts")
    medians = select_ranks(freq, ["attribute"], lower_median_rank, weight="freq", with_size=True)
    medians = materialize(medians.select("attribute", "n", F.col("value").alias("median")), "medians")
    # One row per attribute joined to the distinct values.
    deviations = freq.join(medians, "attribute").select(
        "attribute", F.abs(F.col("value") - F.col("median")).alias("value"), "freq"
    )
    mads = select_ranks(deviations, ["attribute"], lower_median_rank, weight="freq").select(
        "attribute", F.col("value").alias("mad")
    )
    return medians.join(mads, "attribute").select("attribute", "n", "median", "mad")


#: Scores beyond this are outliers; a normal distribution has 0.05 % of its values there.
OUTLIER_SCORE = 3.5


def outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    """(reading_id, panda_id, attribute, value, score): readings implausibly far from the attribute's median.

    The score is the distance in median absolute deviations, scaled so that it compares to standard
    deviations. It is infinite for infinite values, and beside a median that most readings share.
    """
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value")).where(~F.isnan("value"))
    # One row for each attribute.
    away = cells.join(median_absolute_deviation(spark, root), "attribute")
    apart = F.col("value") - F.col("median")
    endless = F.signum(apart) * float("inf")
    score = F.when(apart == 0, 0.0).when(F.col("mad") == 0, endless).otherwise(0.6745 * apart / F.nullif(F.col("mad"), F.lit(0.0)))
    rated = away.withColumn("score", score).where(F.abs("score") > OUTLIER_SCORE)
    return rated.select("reading_id", "panda_id", "attribute", "value", "score")


def iterative_rank_selection(spark: SparkSession, root: str, settle_rows: int = 100_000) -> DataFrame:
    """(attribute, rank, value, rounds): ranks ceil(N/100), ceil(N/2), ceil(99N/100) by repeated narrowing."""
    cells = clean_readings(spark, root, ("attribute", "value"))

    def ranks(n):
        return F.array_distinct(
            F.array(whole_part(n + 99, 100), whole_part(n + 1, 2), whole_part(n * 99 + 99, 100))
        )

    return iterative_select(cells, ["attribute"], ranks, settle_rows=settle_rows)


# Probe values of the inverse rank lookup.
PROBES = [0.0, 1.0, 10.0, 37.5, 100.0, 1000.0]


def value_rank_lookup(spark: SparkSession, root: str, probes=PROBES) -> DataFrame:
    """(attribute, probe, n_below, n_at_or_below, n_total): readings below and at or below each probe."""
    cells = clean_readings(spark, root, ("attribute", "value"))
    aggs = [F.count(F.lit(1)).alias("n_total")]
    for i, p in enumerate(probes):
        aggs.append(F.count_if(F.col("value") < F.lit(p)).alias(f"lt_{i}"))
        aggs.append(F.count_if(F.col("value") <= F.lit(p)).alias(f"le_{i}"))
    counted = cells.groupBy("attribute").agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(p)).alias("probe"),
                F.col(f"lt_{i}").alias("n_below"),
                F.col(f"le_{i}").alias("n_at_or_below"),
            )
            for i, p in enumerate(probes)
        ]
    )
    return counted.select("attribute", "n_total", F.inline(rows)).select(
        "attribute", "probe", "n_below", "n_at_or_below", "n_total"
    )


def readings_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, value, freq): reading count per attribute and distinct value."""
    cells = clean_readings(spark, root, ("attribute", "value"))
    return keyed_value_frequencies(cells, ["attribute"])


def clean_tallies(spark: SparkSession, root: str) -> DataFrame:
    """Tally rows with a normalized attribute and a usable value and positive count."""
    t = read_table(spark, root, "score_tallies")
    t = t.withColumn("attribute", normalize_name(F.col("attribute")))
    return t.where(
        F.col("attribute").isNotNull() & F.col("value").isNotNull() & F.col("freq").isNotNull() & (F.col("freq") >= 1)
    )


def rank_stats_combined_sources(spark: SparkSession, root: str) -> DataFrame:
    """Ranks 1, 1000, 10^6 and 10^8 per attribute over readings (weight 1) and tallies (weight freq)."""
    r = clean_readings(spark, root, ("attribute", "value")).select("attribute", "value", F.lit(1).cast("long").alias("w"))
    t = clean_tallies(spark, root).select("attribute", "value", F.col("freq").alias("w"))
    return select_ranks(r.unionByName(t), ["attribute"], [1, 1000, 1000000, 100000000], weight="w")


LATEST_COLUMNS = ["value", "read_at", "reading_id"]


def latest_reading_per_panda_attribute(spark: SparkSession, root: str) -> DataFrame:
    """(panda_id, attribute, value, read_at, reading_id): each animal's newest reading per attribute."""
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value", "read_at")).where(
        F.col("panda_id").isNotNull()
    )
    return latest_per_key(cells, ["panda_id", "attribute"], ["read_at", "reading_id"], LATEST_COLUMNS)


def late_readings_by_day(spark: SparkSession, root: str) -> DataFrame:
    """(day, n_readings, n_late, max_lag_seconds) per UTC day of read_at; late means over 24 hours."""
    firsts = first_arrivals(readings(spark, root), "reading_id", "ingested_at", ["reading_id", "read_at", "ingested_at"])
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("read_at")
    per_row = firsts.select(utc_date(F.col("read_at")).alias("day"), lag_us.alias("lag_us"))
    return per_row.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_if(F.col("lag_us") > 24 * 3600 * 1_000_000).alias("n_late"),
        F.floor(F.max("lag_us") / 1_000_000).cast("long").alias("max_lag_seconds"),
    )


SENTINEL = -999.0


def attribute_profile(spark: SparkSession, root: str) -> DataFrame:
    """(attribute, n_rows, n_null, n_nan, n_sentinel, min_value, max_value) per attribute."""
    firsts = first_arrivals(readings(spark, root), "reading_id", "ingested_at", ["reading_id", "attribute", "value"])
    cells = firsts.withColumn("attribute", normalize_name(F.col("attribute"))).where(F.col("attribute").isNotNull())
    return cells.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.count_if(F.isnan("value")).alias("n_nan"),
        F.count_if(F.col("value") == SENTINEL).alias("n_sentinel"),
        F.min(zero_normalized(F.col("value"))).alias("min_value"),
        F.max(zero_normalized(F.col("value"))).alias("max_value"),
    )


def reading_ranks_per_reserve(spark: SparkSession, root: str, ranks=(1, 10, 100)) -> DataFrame:
    """(reserve_id, reserve_name, attribute, rank, value): reading ranks within each reserve.

    First-arrival readings are joined to the animal register and the reserve list; readings of
    animals missing from the register, without a reserve, or in an unknown reserve are left
    out. Both joins are left to adaptive execution, which splits the partitions of a hot animal.
    """
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value")).where(F.col("panda_id").isNotNull())
    animals = read_table(spark, root, "pandas", ["panda_id", "reserve_id"]).where(F.col("reserve_id").isNotNull())
    reserves = read_table(spark, root, "reserves", ["reserve_id", "reserve_name"])
    located = cells.join(animals, "panda_id").join(reserves, "reserve_id")
    return select_ranks(located, ["reserve_id", "reserve_name", "attribute"], list(ranks))


def upsert_latest_readings(spark: SparkSession, root: str, state: str) -> DataFrame:
    """Merge the readings in ``root`` into the current-state table at ``state``; returns the new state.

    The state is a versioned table (see :mod:`rankforge.plans.writes`): the newest complete
    version is read, each (panda_id, attribute) keeps its newest reading by (read_at,
    reading_id), and the result is written as the next version. Of two copies of a reading the one
    that arrived first counts, also if they come in different loads. Applying the same readings
    again gives the same rows.
    """
    cells = clean_readings(spark, root, ("panda_id", "attribute", "value", "read_at", "ingested_at"))
    cells = cells.where(F.col("panda_id").isNotNull()).withColumn("earliness", -F.unix_micros("ingested_at"))
    keys, order = ["panda_id", "attribute"], ["read_at", "reading_id", "earliness"]
    columns = [*LATEST_COLUMNS, "earliness"]
    updates = latest_per_key(cells, keys, order, columns)
    try:
        current = read_latest(spark, state)
    except FileNotFoundError:
        current = spark.createDataFrame([], updates.schema)
    write_version(upsert_latest(current, updates, keys, order, columns), state)
    return read_latest(spark, state).drop("earliness")


def readings_known_at_survey(spark: SparkSession, root: str) -> DataFrame:
    """(score_id, attribute, reading_id, value, read_at): what was known of an animal when it was surveyed.

    The newest reading of each attribute that had been taken and had arrived by then, so that a
    model trained on surveys sees nothing from their future.
    """
    known = clean_readings(spark, root, ("panda_id", "attribute", "value", "read_at", "ingested_at"))
    known = known.where("panda_id IS NOT NULL AND read_at IS NOT NULL AND ingested_at IS NOT NULL")
    known = materialize(known.withColumn("known_at", F.greatest("read_at", "ingested_at")).drop("ingested_at"), "known-readings")
    surveys = read_table(spark, root, "panda_scores", ["score_id", "panda_id", "surveyed_at"])
    asks = surveys.join(known.select("panda_id", "attribute").distinct(), "panda_id")
    found = latest_known(asks, known, ["panda_id", "attribute"], "surveyed_at", "known_at", ["read_at", "reading_id"])
    return found.select("score_id", "attribute", "reading_id", "value", "read_at")
