"""Daily ranks of a readings stream: any batch sizes, restarts, late readings and closed days."""

import pyarrow.parquet as pq
import pytest

from rankforge.jobs.reference import reference_sql
from rankforge.streaming import day_ranks as D
from rankforge.streaming import jobs as S
from rankforge.streaming import queries as Q
from tests.helpers import assert_same_rows, rows_of


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_days_in_one_batch(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    assert_same_rows(Q.rank_statistics_streaming_windows(spark, root), reference_sql("attribute_day_ranks"), root)


def test_restarts_after_every_batch(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.001"
    table = pq.read_table(f"{root}/attribute_readings.parquet")
    source, out = tmp_path / "source", f"{tmp_path}/out"
    source.mkdir()
    cuts = [0, table.num_rows // 2, table.num_rows // 2 + 7, table.num_rows]
    for i, (start, end) in enumerate(zip(cuts, cuts[1:])):
        pq.write_table(table.slice(start, end - start), source / f"attribute_readings.parquet.{i}")
        S.run_to_end(D.start_day_counts(spark, str(source), out, f"{tmp_path}/counted"))
        S.run_to_end(D.start_day_ranks(spark, out, f"{tmp_path}/ranked"))
    assert_same_rows(D.day_ranks_result(spark, out), reference_sql("attribute_day_ranks"), root)

    late = D.late_readings_result(spark, out)
    ids = [r.reading_id for r in late.select("reading_id").collect()]
    firsts = S.dedup_readings_result(spark, out).limit(0)
    assert late.columns == firsts.columns and len(ids) == len(set(ids)) > 0
    every = rows_of(spark.read.parquet(f"{root}/attribute_readings.parquet").select("reading_id").distinct())
    assert len(ids) < len(every)

    kept = spark.read.format("statestore").option("stateVarName", "counts").load(f"{tmp_path}/ranked")
    days = D.day_ranks_result(spark, out).select("attribute", "window_start").distinct().count()
    assert 0 < kept.count() < days / 2
