"""Seeded random tables: every strategy agrees with sorting in Python."""

import math
import random

import pytest

from rankforge.plans.selection import STRATEGIES, select_ranks


def _value(rng):
    roll = rng.random()
    if roll < 0.05:
        return None
    if roll < 0.08:
        return float("nan")
    if roll < 0.10:
        return rng.choice([float("inf"), float("-inf"), -0.0, 0.0])
    if roll < 0.6:
        return float(rng.randint(-3, 3))
    return rng.uniform(-1e6, 1e6)


def _key(v):
    return (1, 0.0) if math.isnan(v) else (0, v)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strategies_agree_with_python(spark, seed):
    rng = random.Random(seed)
    n_keys = rng.choice([1, 3, 12])
    rows = [(rng.randrange(n_keys), _value(rng)) for _ in range(rng.randint(50, 900))]
    df = spark.createDataFrame(rows, "k int, value double").repartition(rng.choice([1, 3, 7]))
    ascending = rng.random() < 0.5
    ranks = sorted({rng.randint(1, 400) for _ in range(6)} | {1})
    per = {}
    for k, v in rows:
        if v is not None:
            per.setdefault(k, []).append(v)
    want = set()
    for k, vals in per.items():
        ordered = sorted(vals, key=_key, reverse=not ascending)
        for r in ranks:
            if r <= len(ordered):
                v = ordered[r - 1]
                want.add((k, r, "nan" if math.isnan(v) else (0.0 if v == 0 else v)))
    for strategy in STRATEGIES:
        out = select_ranks(df, ["k"], ranks, ascending=ascending, strategy=strategy, partitions=3, bucket_rows=7)
        got = {(r["k"], r["rank"], "nan" if math.isnan(r["value"]) else (0.0 if r["value"] == 0 else r["value"]))
               for r in out.collect()}
        assert got == want, strategy
