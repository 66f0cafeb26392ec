"""Value buckets follow the value order, so they can split sorted values into ranges."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rankforge.plans.buckets import with_magnitude_bucket, with_split_ranges
from rankforge.plans.selection import select_ranks


def _tricky_doubles():
    rng = random.Random(7)
    vals = [0.0, -0.0, 1.0, -1.0, 5e-324, -5e-324, 2.2250738585072014e-308, 1.7976931348623157e308,
            -1.7976931348623157e308, float("inf"), float("-inf"), float("nan"), 0.1, 0.2, 0.3]
    for e in range(-1074, 1024, 7):
        p = math.ldexp(1.0, e)
        vals += [p, math.nextafter(p, 0.0), math.nextafter(p, math.inf), -p]
    vals += [rng.uniform(-1e6, 1e6) for _ in range(3000)]
    vals += [math.ldexp(rng.random() + 1, rng.randint(-1070, 1020)) for _ in range(3000)]
    vals += [round(rng.uniform(0, 10), 1) for _ in range(500)]
    return vals


def _order_key(v):
    return (1, 0.0) if math.isnan(v) else (0, v)


def test_magnitude_bucket_is_monotone(spark):
    vals = _tricky_doubles()
    df = spark.createDataFrame([(v,) for v in vals], "value double")
    rows = with_magnitude_bucket(df, out="b").collect()
    pairs = sorted(((r["value"], r["b"]) for r in rows), key=lambda p: _order_key(p[0]))
    for (v1, b1), (v2, b2) in zip(pairs, pairs[1:]):
        assert b1 <= b2, f"{v1} has bucket {b1} above {v2}'s {b2}"
        if v1 == v2 or (math.isnan(v1) and math.isnan(v2)):
            assert b1 == b2


def test_places_are_monotone_to_the_last_bits(spark):
    vals = sorted({v for v in _tricky_doubles() if not math.isnan(v)})
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, value double")
    places = [r.p for r in with_magnitude_bucket(df, out="p", bits=51).orderBy("i").collect()]
    assert places == sorted(places) and max(places) < 2**63


def test_close_values_spread_over_many_ranges(spark):
    temperatures = spark.range(40_000).select(F.lit("t").alias("k"), (37 + F.col("id") / 20_000).alias("value"))
    stamps = spark.range(9_000).select(F.lit("s").alias("k"), (1.7e15 + F.col("id") * 3).alias("value"))
    lone = spark.createDataFrame([("t", -1.0), ("t", float("nan")), ("u", 0.0)], "k string, value double")
    freq = temperatures.union(stamps).union(lone).withColumn("freq", F.lit(2))
    ranges = with_split_ranges(freq, ["k"], 500).groupBy("k", "bucket").agg(
        F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
    ).orderBy("k", "bucket").collect()
    assert sum(r.n for r in ranges) == 49_003
    assert max(r.n for r in ranges) <= 500
    assert sum(r.k == "t" for r in ranges) > 80
    for a, b in zip(ranges, ranges[1:]):
        assert a.k != b.k or a.high < b.low or math.isnan(b.low)


@pytest.mark.parametrize("strategy", ["distinct", "grouped_array"])
def test_ranks_in_split_ranges(spark, strategy):
    rng = random.Random(4)
    values = [rng.choice([-1, 1]) * round(rng.uniform(37, 39), 3) for _ in range(6_000)] + [0.0, -0.0, math.inf]
    rows = [(k, v) for k in ("a", "b") for v in values[: 6_003 if k == "a" else 700]]
    cells = spark.createDataFrame(rows, "k string, value double")
    for ascending in (True, False):
        got = select_ranks(cells, ["k"], [1, 77, 700, 3_001, 6_003], ascending=ascending, strategy=strategy, bucket_rows=40)
        for r in got.collect():
            own = sorted((v for k, v in rows if k == r.k), reverse=not ascending)
            assert r.value == own[r.rank - 1]
        assert got.count() == 8
