"""As-of join: for every question, the latest fact that was known at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.plans.reuse import materialize


def latest_known(
    asks: DataFrame, facts: DataFrame, keys: Sequence[str], asked_at: str, known_at: str, order: Sequence[str], period: str = "year"
) -> DataFrame:
    """``asks`` with the columns of the fact that is largest in ``order`` among those known by then.

    A fact is known to questions with equal ``keys`` from ``known_at`` on, that moment included.
    Questions that know no fact are left out, repeated ones are answered each. Rows with a null key
    or time take no part. Apart from ``keys``, the tables share no column names.

    Facts and questions are put in one sequence by time, and the largest fact so far is carried
    along. To spread keys with very many rows over tasks, every ``period`` is a sequence of its own
    that begins with the largest fact of all earlier ones. Short periods add such a beginning for
    nearly every row, and all of them are shuffled.
    """
    keys = list(keys)
    given = [c for c in asks.columns if c not in keys]
    told = [*order, *(c for c in facts.columns if c not in keys and c not in order and c != known_at)]
    fact = F.struct(*told)
    ask = F.struct(*given)

    def events(rows: DataFrame, time: str, a: Column, f: Column) -> DataFrame:
        usable = rows.dropna(subset=[*keys, time])
        return usable.select(*keys, F.date_trunc(period, time).alias("period"), F.col(time).alias("time"), a.alias("ask"), f.alias("fact"))

    ask_type, fact_type = asks.select(ask).schema[0].dataType, facts.select(fact).schema[0].dataType
    both = events(asks, asked_at, ask, F.lit(None).cast(fact_type)).unionByName(
        events(facts, known_at, F.lit(None).cast(ask_type), fact)
    )
    both = materialize(both, "as-of-events")
    earlier = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    begins = both.groupBy(*keys, "period").agg(F.max("fact").alias("fact"), F.min("time").alias("time"))
    begins = begins.withColumns({"fact": F.max("fact").over(earlier), "ask": F.lit(None).cast(ask_type)}).where("fact IS NOT NULL")
    # Rows of one moment are peers, so a fact counts for questions asked at the moment it gets known.
    so_far = Window.partitionBy(*keys, "period").orderBy("time")
    answered = both.unionByName(begins).withColumn("fact", F.max("fact").over(so_far))
    return answered.where("ask IS NOT NULL AND fact IS NOT NULL").select(*keys, "ask.*", "fact.*")
