"""Jobs that compare whole distributions: growth charts, rank correlations and agreement of sources."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.dates import utc_date
from rankforge.functions.numeric import trim_space, zero_normalized
from rankforge.jobs.readings import clean_readings
from rankforge.jobs.survey import MEASURES, scan_measures
from rankforge.operators.distributions import mean_rank, running_counts
from rankforge.operators.profiles import keyed_value_frequencies
from rankforge.operators.reshape import scan_measures as measures_of
from rankforge.plans.reuse import materialize
from rankforge.plans.selection import BUCKET_ROWS
from rankforge.sources.tables import read_table

PEERS = ["sex", "age_years"]


def weight_percentile_for_age(spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(score_id, sex, age_years, n_peers, percentile) of each surveyed weight among its sex and age.

    The percentile is the share of peers, repeated surveys included, that weigh no more.
    """
    survey = ["score_id", "panda_id", "surveyed_at"]
    scores = measures_of(read_table(spark, root, "panda_scores", [*survey, "weight_kg"]), ["weight_kg"], carry=survey)
    animals = read_table(spark, root, "pandas", ["panda_id", "born_on", "sex"])
    animals = animals.withColumn("sex", F.upper(trim_space(F.col("sex")))).where("sex IN ('F', 'M') AND born_on IS NOT NULL")
    rows = scores.join(animals, "panda_id")
    rows = rows.withColumn("day", utc_date(F.col("surveyed_at"))).where("day >= born_on AND weight_kg IS NOT NULL AND NOT isnan(weight_kg)")
    month_day = [F.month(d) * 100 + F.dayofmonth(d) for d in ("day", "born_on")]
    age = F.year("day") - F.year("born_on") - (month_day[0] < month_day[1]).cast("int")
    placed = materialize(rows.select("score_id", "sex", age.alias("age_years"), zero_normalized(F.col("weight_kg")).alias("value")), "weights")
    upto = running_counts(keyed_value_frequencies(placed, PEERS), PEERS, bucket_rows=bucket_rows)
    percentile = 100 * F.col("freq_upto") / F.col("freq_total")
    return placed.join(upto, [*PEERS, "value"]).select("score_id", *PEERS, F.col("freq_total").alias("n_peers"), percentile.alias("percentile"))


def measure_rank_correlations(spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(col_a, col_b, n, rho): Spearman's coefficient of each pair of measures.

    Over survey rows with all measures; null where a measure has only one value. Ranks come from the
    distinct values of each measure, and all pairs from one aggregation.
    """
    complete = scan_measures(spark, root).where(" AND ".join(f"{m} IS NOT NULL" for m in MEASURES))
    cells = complete.select("score_id", F.posexplode(F.array(*MEASURES)).alias("measure", "value"))
    cells = materialize(cells.withColumn("value", zero_normalized(F.col("value"))), "complete-surveys")
    ranks = running_counts(keyed_value_frequencies(cells, ["measure"]), ["measure"], bucket_rows=bucket_rows)
    # Ranks around zero keep the sums exact for longer.
    centred = ranks.select("measure", "value", (mean_rank() - (F.col("freq_total") + 1) / 2).alias("rank"))
    by_row = cells.join(centred, ["measure", "value"]).groupBy("score_id").agg(
        *(F.max(F.when(F.col("measure") == i, F.col("rank"))).alias(m) for i, m in enumerate(MEASURES))
    )
    pairs = list(combinations(MEASURES, 2))

    def correlation(a: str, b: str) -> Column:
        spread = F.stddev_pop(a) * F.stddev_pop(b)
        rounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop(a, b) / F.nullif(spread, F.lit(0.0))))
        return F.when(spread > 0, rounded)

    rho = [correlation(a, b).alias(f"{a} {b}") for a, b in pairs]
    wide = by_row.agg(F.count(F.lit(1)).alias("n"), *rho).where("n > 0")
    rows = F.array(*(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col("n"), F.col(f"{a} {b}").alias("rho")) for a, b in pairs))
    return wide.select(F.inline(rows))


def source_agreement(spark: SparkSession, root: str, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """(attribute, source_a, source_b, n_a, n_b, distance): largest gap between two sources' distributions.

    The two-sample Kolmogorov-Smirnov statistic of every two sources that report an attribute. The
    readings' sources are few; each gets a column of counts.
    """
    cells = clean_readings(spark, root, ("attribute", "value", "source")).where(F.col("source").isNotNull())
    freq = materialize(keyed_value_frequencies(cells, ["attribute", "source"]), "source-values")
    sources = [r.source for r in freq.select("source").distinct().orderBy("source").collect()]
    counts = [f"n{i}" for i in range(len(sources))]
    sums = [F.coalesce(F.sum(F.when(F.col("source") == s, F.col("freq"))), F.lit(0)).alias(c) for s, c in zip(sources, counts, strict=True)]
    by_value = freq.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("_"), *sums).drop("_")
    upto = running_counts(by_value, ["attribute"], counts, bucket_rows=bucket_rows)
    pairs = list(combinations(counts, 2))
    share = {c: F.col(f"{c}_upto") / F.nullif(F.col(f"{c}_total"), F.lit(0)) for c in counts}
    gaps = [F.max(F.abs(share[a] - share[b])).alias(f"{a}_{b}") for a, b in pairs]
    found = upto.groupBy("attribute").agg(F.count(F.lit(1)).alias("_"), *(F.max(f"{c}_total").alias(c) for c in counts), *gaps)
    names = dict(zip(counts, sources, strict=True))
    rows = [
        F.struct(F.lit(names[a]).alias("source_a"), F.lit(names[b]).alias("source_b"), F.col(a).alias("n_a"), F.col(b).alias("n_b"), F.col(f"{a}_{b}").alias("distance"))
        for a, b in pairs
    ]
    none = F.array().cast("array<struct<source_a:string,source_b:string,n_a:bigint,n_b:bigint,distance:double>>")
    return found.select("attribute", F.inline(F.array(*rows) if rows else none)).where("n_a > 0 AND n_b > 0")
