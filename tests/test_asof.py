"""The as-of join answers from what was known at the time, and from nothing later."""

import datetime as dt
import random

import pytest

from rankforge.operators import asof
from rankforge.operators.asof import latest_known

START = dt.datetime(2024, 3, 1)
ASKS = "ask int, animal int, asked timestamp"
FACTS = "animal int, known timestamp, seen timestamp, fact int, value double"


def answers(spark, asks, facts, period="day"):
    found = latest_known(
        spark.createDataFrame(asks, ASKS), spark.createDataFrame(facts, FACTS), ["animal"], "asked", "known", ["seen", "fact"], period
    )
    return sorted((r.ask, r.fact, r.value) for r in found.collect())


def test_late_facts_and_ties(spark):
    def day(n):
        return START + dt.timedelta(days=n)

    facts = [
        (1, day(2), day(1), 10, 1.0),
        (1, day(9), day(3), 11, 2.0),  # seen on day 3, but known on day 9 only
        (1, day(5), day(1), 12, 3.0),  # seen together with fact 10
        (2, day(1), day(1), 13, None),
        (None, day(1), day(1), 14, 4.0),
        (1, None, day(1), 15, 5.0),
    ]
    asks = [(1, 1, day(1)), (2, 1, day(2)), (3, 1, day(6)), (3, 1, day(6)), (4, 1, day(9)), (5, 2, day(30)), (6, None, day(9)), (7, 1, None), (8, 3, day(9))]
    assert answers(spark, asks, facts) == [(2, 10, 1.0), (3, 12, 3.0), (3, 12, 3.0), (4, 11, 2.0), (5, 13, None)]
    assert answers(spark, asks, []) == answers(spark, [], facts) == []


@pytest.mark.parametrize("period", ["hour", "day", "year"])
def test_equals_a_search_of_all_facts(spark, period):
    rng = random.Random(5)

    def moment():
        return START + dt.timedelta(hours=rng.randrange(200))

    facts = [(rng.randrange(3), max(a, b), a, i, float(i)) for i in range(300) for a, b in [(moment(), moment())]]
    asks = [(i, rng.randrange(4), moment()) for i in range(200)]
    wanted = []
    for ask, animal, asked in asks:
        known = [(seen, fact, value) for who, at, seen, fact, value in facts if who == animal and at <= asked]
        wanted += [(ask, *max(known)[1:])] if known else []
    assert answers(spark, asks, facts, period) == sorted(wanted)


def test_beginnings_are_few(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(asof, "materialize", lambda df, name: kept.append(df) or df)
    days = [START + dt.timedelta(days=n) for n in range(200)]
    facts, asks = [(1, day, day, i, 1.0) for i, day in enumerate(days)], [(i, 1, day) for i, day in enumerate(days)]
    latest_known(spark.createDataFrame(asks, ASKS), spark.createDataFrame(facts, FACTS), ["animal"], "asked", "known", ["seen", "fact"])
    assert kept[0].select("animal", "period").distinct().count() < 10
