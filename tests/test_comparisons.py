"""Percentiles, correlations and distances between distributions, on small tables with known answers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from rankforge.jobs import comparisons, readings, sketches, survey
from rankforge.jobs.reference import reference_sql
from rankforge.operators.distributions import running_counts
from rankforge.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


def write_rows(spark, folder, name, rows):
    """Made-up rows given as dictionaries; columns that they leave out are null."""
    schema = SCHEMAS[name]
    full = [tuple(row.get(f) for f in schema.fieldNames()) for row in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")


def test_jobs_match_their_sql(spark, data_root):
    for folder in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        for job, sql in [
            (comparisons.weight_percentile_for_age, "weight_percentiles"),
            (comparisons.measure_rank_correlations, "measure_correlations"),
            (comparisons.source_agreement, "source_distances"),
            (readings.outlier_readings, "outliers"),
        ]:
            assert_same_rows(job(spark, folder), reference_sql(sql), folder)
    folder = f"{data_root}/sf0.001"
    small = comparisons.weight_percentile_for_age(spark, folder, bucket_rows=5)
    assert_same_rows(small, reference_sql("weight_percentiles"), folder)


def test_running_counts_with_ties_and_nan(spark):
    rows = [("a", 1.0, 2), ("a", 3.0, 1), ("a", math.nan, 4), ("a", -math.inf, 1), ("b", 0.0, 5)]
    freq = spark.createDataFrame(rows, "k string, value double, freq long")
    got = {(r.k, str(r.value)): (r.freq_upto, r.freq_total) for r in running_counts(freq, ["k"], bucket_rows=1).collect()}
    assert got == {("a", "-inf"): (1, 8), ("a", "1.0"): (3, 8), ("a", "3.0"): (4, 8), ("a", "nan"): (8, 8), ("b", "0.0"): (5, 5)}


def test_growth_chart(spark, tmp_path):
    born = dt.date(2020, 2, 29)
    write_rows(spark, tmp_path, "pandas", [
        {"panda_id": 1, "sex": " f", "born_on": born}, {"panda_id": 2, "sex": "F", "born_on": born},
        {"panda_id": 3, "sex": "U", "born_on": born}, {"panda_id": 4, "sex": "M", "born_on": None},
    ])
    before, after = dt.datetime(2022, 2, 28, 12), dt.datetime(2022, 3, 1, 12)
    weights = [(1, 1, after, 10.0), (2, 2, after, 20.0), (3, 2, after, 20.0), (4, 1, after, None), (5, 1, before, 9.0),
               (6, 3, after, 5.0), (7, 4, after, 5.0), (8, 9, after, 5.0), (9, 1, dt.datetime(2019, 1, 1), 5.0), (10, 1, after, math.nan)]
    write_rows(spark, tmp_path, "panda_scores", [
        {"score_id": i, "panda_id": p, "surveyed_at": t, "weight_kg": w} for i, p, t, w in weights
    ])
    got = {r.score_id: (r.sex, r.age_years, r.n_peers, round(r.percentile, 6)) for r in comparisons.weight_percentile_for_age(spark, str(tmp_path)).collect()}
    assert got == {1: ("F", 2, 3, 33.333333), 2: ("F", 2, 3, 100.0), 3: ("F", 2, 3, 100.0), 5: ("F", 1, 1, 100.0)}


def test_correlations_with_nan_and_constant_columns(spark, tmp_path):
    rows = []
    for i, (a, b) in enumerate([(1.0, 9.0), (2.0, 7.0), (2.0, 7.5), (math.nan, 1.0), (5.0, None)]):
        rows.append({"score_id": i, "calmness": a, "playfulness": b, "coat_softness": 4.0, "appetite": float(i), "weight_kg": 1.0 + i,
                     "bamboo_g": i, "keeper_rating": 3, "girth_cm": f" {i}.5"})
    write_rows(spark, tmp_path, "panda_scores", rows)
    got = {(r.col_a, r.col_b): (r.n, r.rho) for r in comparisons.measure_rank_correlations(spark, str(tmp_path)).collect()}
    assert len(got) == 28 and {n for n, _ in got.values()} == {4}
    assert got["calmness", "coat_softness"][1] is None and got["coat_softness", "keeper_rating"][1] is None
    assert math.isclose(got["appetite", "girth_cm"][1], 1)
    # Ranks 1, 2.5, 2.5, 4 against 4, 2, 3, 1.
    assert math.isclose(got["calmness", "playfulness"][1], -4.5 / math.sqrt(4.5 * 5))


def test_sketches_of_readings(spark, data_root):
    folder = f"{data_root}/sf0.01"
    cells = readings.clean_readings(spark, folder, ("attribute", "value", "read_at")).toPandas()
    shares = cells.fillna(-1e9).groupby("attribute").value.value_counts(normalize=True)
    got = {(r.attribute, r.value): r.share_approx for r in sketches.approx_heavy_values(spark, folder).collect()}
    assert {k for k, s in shares.items() if s >= 0.05} <= set(got) and all(abs(shares[k] - s) < 0.01 for k, s in got.items())
    assert all(shares[k] >= 0.04 for k in got)

    answers = sketches.quantiles_over_day_ranges(spark, folder).where(F.dayofmonth("last_day") == 5).collect()
    cells = cells.dropna(subset="value")
    cells["day"] = cells.read_at.dt.date
    assert answers
    for r in answers[::7]:
        own = cells[(cells.attribute == r.attribute) & (cells.day <= r.last_day) & (cells.day > r.last_day - dt.timedelta(30))].value.sort_values().to_numpy()
        assert r.n == len(own)
        at = math.ceil(r.q * r.n)
        low, high = (own.searchsorted(r.value, side) for side in ("left", "right"))
        assert low < high and low + 1 - at <= 0.01 * r.n + 1 and at - high <= 0.01 * r.n + 1


def test_no_surveys_no_pairs(spark, tmp_path):
    write_rows(spark, tmp_path, "panda_scores", [])
    assert comparisons.measure_rank_correlations(spark, str(tmp_path)).count() == 0
    assert len(survey.MEASURES) == 8
