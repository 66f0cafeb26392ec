"""Physical plans of the rank jobs have the shape that keeps them scalable."""

import contextlib
import io

import pytest

from rankforge.jobs import readings, survey, traits


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def _no_slow_paths(plan):
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_small_ranks_limit_each_key_before_the_shuffle(spark, folder):
    for df in (survey.rank_statistics_desc(spark, folder), readings.keyed_top_k(spark, folder)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan
        _no_slow_paths(plan)


def test_flagship_reads_only_its_columns_and_splits_keys_into_buckets(spark, folder):
    plan = _plan(survey.rank_statistics_job(spark, folder))
    _no_slow_paths(plan)
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("height_cm" not in s and "is_sleeping" not in s and "score_id" not in s for s in scan)
    # The selection window runs per (column, bucket), never over a whole column.
    assert "hashpartitioning(col_index" in plan and "bucket" in plan


def test_keyed_ranks_and_medians_have_no_python_or_pairs(spark, folder):
    for df in (
        readings.keyed_rank_statistics(spark, folder),
        readings.median_per_attribute_month(spark, folder),
        readings.rank_stats_combined_sources(spark, folder),
        survey.interquartile_range(spark, folder),
    ):
        _no_slow_paths(_plan(df))


def test_training_is_one_aggregation(spark, folder):
    plan = _plan(traits.nb_train(spark, folder))
    _no_slow_paths(plan)
    assert "ReadSchema: struct<label:double,features:struct" in plan
