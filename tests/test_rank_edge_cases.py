"""Rank statistics on small hand-built tables: every strategy, the edge cases and the errors."""

import math

import pytest
from pyspark.sql import functions as F

from rankforge.operators.ranks import keyed_rank_statistics, rank_statistics, values_by_column
from rankforge.plans.iterative import iterative_select
from rankforge.plans.selection import STRATEGIES, select_ranks

WIDE = ["window", "per_column", "grouped_array", "secondary_sort", "range_sort", "distinct", "bucketed", "auto"]

# Made up for the test: daily visits, water temperature and net change in stock at six feeding places.
PLACES = {
    "visits": [41.0, 7.0, 7.0, 112.0, 63.0, 7.0],
    "temperature": [11.25, 12.5, 9.75, 11.25, 14.0, 10.5],
    "change": [-6.0, 0.0, 31.0, -18.5, 4.25, -0.5],
}


def _pairs(df, key="col_index"):
    return sorted((r[key], r["rank"], r["value"]) for r in df.collect())


@pytest.mark.parametrize("strategy", WIDE)
def test_ranks_of_every_column(spark, strategy):
    places = spark.createDataFrame(list(zip(*PLACES.values(), strict=True)), [*PLACES])
    out = rank_statistics(places, [1, 3, 6], strategy=strategy, bucket_rows=1)
    want = [(i, r, sorted(column)[r - 1]) for i, column in enumerate(PLACES.values()) for r in (1, 3, 6)]
    assert _pairs(out) == want
    assert {r["col_name"] for r in out.collect()} == set(PLACES)


@pytest.mark.parametrize("ascending", [False, True])
@pytest.mark.parametrize("strategy", STRATEGIES)
def test_ranks_of_every_key(spark, ascending, strategy):
    long = spark.createDataFrame([(k, v) for k, column in PLACES.items() for v in column], "key string, value double")
    out = keyed_rank_statistics(long, ["key"], "value", [2, 4, 5], ascending=ascending, strategy=strategy, bucket_rows=1)
    want = [(k, r, sorted(column, reverse=not ascending)[r - 1]) for k, column in PLACES.items() for r in (2, 4, 5)]
    assert _pairs(out, "key") == sorted(want)


def _one_column(spark, values, dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"value {dtype}")


@pytest.mark.parametrize("strategy", WIDE)
def test_ties_unordered_repeated_and_past_the_end(spark, strategy):
    df = _one_column(spark, [5.0, 1.0, 5.0, 3.0, 5.0])
    assert _pairs(rank_statistics(df, [3, 4, 5], strategy=strategy, bucket_rows=1)) == [(0, 3, 5.0), (0, 4, 5.0), (0, 5, 5.0)]
    assert _pairs(rank_statistics(df, [4, 1, 1], strategy=strategy, bucket_rows=1)) == [(0, 1, 1.0), (0, 4, 5.0)]
    assert rank_statistics(df, [6, 3_000_000_000], strategy=strategy, bucket_rows=1).count() == 0


@pytest.mark.parametrize("strategy", WIDE)
def test_nulls_and_non_finite(spark, strategy):
    df = _one_column(spark, [None, 2.0, 1.0])
    assert _pairs(rank_statistics(df, [1, 3], strategy=strategy, bucket_rows=1)) == [(0, 1, 1.0)]
    odd = _one_column(spark, [float("nan"), float("inf"), -1.0, -0.0, 0.0, float("-inf")])
    got = _pairs(rank_statistics(odd, [1, 2, 3, 4, 5, 6], strategy=strategy, bucket_rows=1))
    values = [v for _, _, v in got]
    assert values[:2] == [float("-inf"), -1.0]
    assert values[2] == 0.0 and values[3] == 0.0
    assert values[4] == float("inf") and math.isnan(values[5])
    desc = _pairs(rank_statistics(odd, [1, 2], ascending=False, strategy=strategy, bucket_rows=1))
    assert math.isnan(desc[0][2]) and desc[1][2] == float("inf")


def test_null_policy_error(spark):
    df = _one_column(spark, [None, 2.0, 1.0])
    with pytest.raises(Exception):
        rank_statistics(df, [1], nulls="error").collect()


@pytest.mark.parametrize("strategy", WIDE)
def test_empty_input_and_empty_ranks(spark, strategy):
    empty = _one_column(spark, [])
    out = rank_statistics(empty, [1, 2], strategy=strategy, bucket_rows=1)
    assert out.count() == 0 and out.columns == ["col_index", "col_name", "rank", "value"]
    assert rank_statistics(_one_column(spark, [1.0]), [], strategy=strategy).count() == 0


@pytest.mark.parametrize("bad", [[0], [-1], [1, 0], [1.5], [True]])
def test_bad_ranks_rejected(spark, bad):
    with pytest.raises(ValueError):
        rank_statistics(_one_column(spark, [1.0]), bad)


def test_bad_partition_count_rejected(spark):
    df = _one_column(spark, [1.0, 2.0])
    with pytest.raises(ValueError):
        rank_statistics(df, [1], strategy="secondary_sort", partitions=0)
    assert _pairs(rank_statistics(df, [2], strategy="secondary_sort", partitions=3)) == [(0, 2, 2.0)]


def test_boolean_and_bad_text_columns_fail(spark):
    flags = spark.createDataFrame([(True,)], "flag boolean")
    with pytest.raises(ValueError):
        rank_statistics(flags, [1], ["flag"])
    text = spark.createDataFrame([(" 1.5 ",), ("2e1",), ("n/a",)], "t string")
    with pytest.raises(Exception):
        rank_statistics(text, [1], ["t"]).collect()
    good = spark.createDataFrame([(" 1.5 ",), ("2e1",), (None,)], "t string")
    assert _pairs(rank_statistics(good, [1, 2], ["t"])) == [(0, 1, 1.5), (0, 2, 20.0)]


def test_float_and_big_integer_conversion(spark):
    df = spark.createDataFrame([(0.1, 2**53 + 1)], "f float, b bigint")
    got = {r["col_name"]: r["value"] for r in rank_statistics(df, [1]).collect()}
    assert got == {"f": 0.1, "b": float(2**53)}


@pytest.mark.parametrize("strategy", ["auto", "distinct", "bucketed", "range_sort"])
def test_weighted_ranks(spark, strategy):
    df = spark.createDataFrame([(1.0, 2), (4.0, 3), (1.0, 1), (9.0, 1), (7.0, 0), (8.0, None)], "value double, w bigint")
    df = df.withColumn("k", F.lit("a"))
    out = select_ranks(df, ["k"], [3, 4, 7, 8], weight="w", strategy=strategy, bucket_rows=1)
    assert _pairs(out, "k") == [("a", 3, 1.0), ("a", 4, 4.0), ("a", 7, 9.0)]


def test_rank_function_of_size(spark):
    df = spark.createDataFrame([("a", float(v)) for v in range(1, 11)] + [("b", 5.0)], "k string, value double")
    median = lambda n: F.array(((n + 1) / 2).cast("long"))
    for strategy in ["auto", "window", "distinct", "grouped_array", "range_sort"]:
        out = select_ranks(df, ["k"], median, strategy=strategy, with_size=True, bucket_rows=1)
        assert sorted((r["k"], r["rank"], r["value"], r["n"]) for r in out.collect()) == [("a", 5, 5.0, 10), ("b", 1, 5.0, 1)]


def test_iterative_selection_matches_sorting(spark):
    import random

    rng = random.Random(3)
    rows = [("a", float(rng.randint(0, 50))) for _ in range(3000)] + [("b", rng.random()) for _ in range(2000)]
    rows += [("b", float("nan")), ("a", float("inf"))]
    df = spark.createDataFrame(rows, "k string, value double")
    ranks = lambda n: F.array(F.lit(1).cast("long"), ((n + 1) / 2).cast("long"), n)
    out = iterative_select(df, ["k"], ranks, settle_rows=50, n_buckets=8)
    by_key = {}
    for k, v in rows:
        by_key.setdefault(k, []).append(v)
    for r in out.collect():
        vals = sorted(by_key[r["k"]], key=lambda v: (math.isnan(v), v))
        want = vals[r["rank"] - 1]
        assert (math.isnan(want) and math.isnan(r["value"])) or want == r["value"]
        assert r["rounds"] >= 2


def test_values_by_column_orders_by_rank(spark):
    places = spark.createDataFrame(list(zip(*PLACES.values(), strict=True)), [*PLACES])
    lists = {r["col_name"]: r["values"] for r in values_by_column(rank_statistics(places, [5, 2, 2, 99])).collect()}
    assert lists == {name: [sorted(column)[1], sorted(column)[4]] for name, column in PLACES.items()}


def test_positions_for_many_keys_match_sorting(spark):
    import random

    from rankforge.operators.positions import sorted_positions

    rng = random.Random(11)
    rows = [(k, float(rng.choice([rng.random() * 100, -rng.random(), 0.0, -0.0, 7.0])), i) for i, k in
            enumerate(rng.randint(0, 399) for _ in range(6000))]
    rows += [(1, float("nan"), 10_001), (1, float("inf"), 10_002), (1, float("-inf"), 10_003)]
    df = spark.createDataFrame(rows, "k int, value double, id long")
    got = {(r["k"], r["id"]): r["position"] for r in sorted_positions(df, ["k"], ["value", "id"]).collect()}
    per = {}
    for k, v, i in rows:
        per.setdefault(k, []).append((math.isnan(v), 0.0 if v == 0 else v, i))
    for k, vals in per.items():
        for pos, (_, _, i) in enumerate(sorted(vals), start=1):
            assert got[(k, i)] == pos


def test_positions_for_many_keys_with_close_values(spark):
    from rankforge.operators.positions import sorted_positions

    # Distinct values close enough to share magnitude buckets, with ids in the opposite order.
    rows = [(k, 1.0 + i * 1e-9, 10_000 - i) for k in range(300) for i in range(5)]
    df = spark.createDataFrame(rows, "k int, value double, id long")
    got = {(r["k"], r["id"]): r["position"] for r in sorted_positions(df, ["k"], ["value", "id"]).collect()}
    for k in range(300):
        for i in range(5):
            assert got[(k, 10_000 - i)] == i + 1


def test_positions_for_many_keys_with_heavy_ties(spark):
    from rankforge.operators.positions import sorted_positions

    # One value held by most rows of every key, plus a few close values and -0.0 / 0.0 ties.
    rows = []
    for k in range(300):
        for i in range(12):
            v = 5.0 if i < 8 else (5.0 + (i - 7) * 1e-12 if i < 10 else (-0.0 if i == 10 else 0.0))
            rows.append((k, v, (k * 7919 + i * 104729) % 100_003))
    df = spark.createDataFrame(rows, "k int, value double, id long")
    got = {(r["k"], r["id"]): r["position"] for r in sorted_positions(df, ["k"], ["value", "id"]).collect()}
    per = {}
    for k, v, i in rows:
        per.setdefault(k, []).append((0.0 if v == 0 else v, i))
    for k, vals in per.items():
        for pos, (_, i) in enumerate(sorted(vals), start=1):
            assert got[(k, i)] == pos


@pytest.mark.parametrize("strategy", ["secondary_sort", "grouped_array", "distinct", "range_sort"])
@pytest.mark.parametrize("ascending", [True, False])
def test_strategies_with_many_keys_and_one_heavy_value(spark, strategy, ascending):
    rows = [(k, float(v)) for k in range(300) for v in (3, 1, 2)] + [(7, 5.0)] * 5000 + [(7, 1.0 + i * 1e-12) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, value double")
    ranks = [1, 3, 30, 45, 4000, 5043]
    per = {}
    for k, v in rows:
        per.setdefault(k, []).append(v)
    want = sorted((k, r, sorted(vs, reverse=not ascending)[r - 1]) for k, vs in per.items() for r in ranks if r <= len(vs))
    out = select_ranks(df, ["k"], ranks, strategy=strategy, ascending=ascending, bucket_rows=50)
    assert sorted((r["k"], r["rank"], r["value"]) for r in out.collect()) == want


def test_iterative_selection_narrows_around_a_dominant_value(spark):
    heavy = spark.range(20_000).selectExpr("1 AS k", "5.0D AS value")
    rare = spark.range(1, 301).selectExpr("1 AS k", "id / 100.0D AS value")
    many = spark.range(300).selectExpr("int(id + 2) AS k", "double(id) AS value")
    nan = spark.createDataFrame([(1, float("nan"))], "k int, value double")
    df = heavy.union(rare).union(many).union(nan)
    out = iterative_select(df, ["k"], lambda n: F.array(F.lit(1).cast("long"), F.lit(7).cast("long"), n - 1, n), settle_rows=1, n_buckets=4)
    got = {(r["k"], r["rank"]): r["value"] for r in out.collect()}
    assert len(got) == 304 and got[(1, 1)] == 0.01 and got[(1, 7)] == 0.07
    assert got[(1, 20_300)] == 5.0 and math.isnan(got[(1, 20_301)]) and got[(31, 1)] == 29.0


def test_positions_keep_null_keys_and_split_one_value(spark):
    from rankforge.operators.positions import sorted_positions

    rows = [(None, 2.0, 1), (None, 1.0, 2)] + [(1, 4.0, i) for i in range(500)]
    df = spark.createDataFrame(rows, "k int, value double, id long")
    out = sorted_positions(df, ["k"], ["value", "id"], bucket_rows=20)
    got = {(r["k"], r["id"]): r["position"] for r in out.collect()}
    assert got == {(None, 1): 2, (None, 2): 1} | {(1, i): i + 1 for i in range(500)}
