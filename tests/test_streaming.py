"""Streaming jobs end with the same rows as their batch counterparts, also across restarts."""

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from rankforge.jobs import notes, readings
from rankforge.jobs.reference import reference_sql
from rankforge.streaming import jobs as S
from rankforge.streaming import queries as Q
from rankforge.streaming.epochs import committed_epochs
from tests.helpers import assert_same_rows, rows_of


def _same(a, b):
    got, want = sorted(map(repr, rows_of(a))), sorted(map(repr, rows_of(b)))
    assert got == want


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_stream_dedup_matches_batch(spark, folder):
    assert_same_rows(Q.streaming_dedup_readings(spark, folder), reference_sql("readings_first_arrivals"), folder)


def test_stream_top_k_and_ranks(spark, folder):
    top = Q.streaming_keyed_top_k(spark, folder)
    from rankforge.plans.selection import select_ranks

    cells = readings.clean_readings(spark, folder, ("attribute", "value"))
    _same(top, select_ranks(cells, ["attribute"], [1, 2, 3, 4, 5], ascending=False))
    _same(Q.streaming_rank_statistics(spark, folder), select_ranks(cells, ["attribute"], [1, 8, 1000]))


def test_stream_value_frequencies(spark, folder):
    assert_same_rows(Q.streaming_value_frequencies(spark, folder), reference_sql("attribute_value_frequencies"), folder)


def test_stream_tallies_dates_and_nb(spark, folder):
    assert_same_rows(Q.streaming_tally_merge(spark, folder), reference_sql("tally_totals"), folder)
    assert_same_rows(Q.streaming_application_dates(spark, folder), reference_sql("application_dates"), folder)
    assert_same_rows(Q.streaming_nb_train(spark, folder), reference_sql("trait_model_parameters"), folder)


def test_stream_note_scoring(spark, folder):
    _same(Q.streaming_note_scoring(spark, folder), notes.note_classifier_predict(spark, folder))


def test_stream_windowed_medians_runs(spark, folder):
    out = Q.streaming_windowed_medians(spark, folder).collect()
    assert out and all(r["n"] >= 1 and r["median"] is not None for r in out)


def test_stream_state_partitions_keep_their_own_write_buffers(spark, folder, tmp_path):
    pool = "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB"
    spark.conf.set(pool, "1")  # a shared pool this small would be full at once
    try:
        query = S.start_dedup_readings(spark, folder, str(tmp_path / "out"), str(tmp_path / "ckpt"))
        S.run_to_end(query)
    finally:
        spark.conf.unset(pool)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert sum(state["numRowsUpdated"] for state in states) > 0
    assert sum(state["customMetrics"]["rocksdbTotalBytesWrittenByFlush"] for state in states) == 0


def _split_source(folder, name, parts):
    """A scratch source folder receiving the table in ``parts`` slices, in file order."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    src = tempfile.mkdtemp(prefix="rankforge-src-")
    step = (table.num_rows + parts - 1) // parts
    slices = [table.slice(i * step, step) for i in range(parts)]
    return src, slices


def test_dedup_resumes_without_duplicates_or_losses(spark, folder):
    src, slices = _split_source(folder, "attribute_readings", 3)
    work = tempfile.mkdtemp(prefix="rankforge-run-")
    try:
        for i, piece in enumerate(slices):
            pq.write_table(piece, f"{src}/attribute_readings.parquet.{i}")
            # A restart after every slice: same output and checkpoint folders.
            S.run_to_end(S.start_dedup_readings(spark, src, f"{work}/out", f"{work}/ckpt"))
        # A rerun with nothing new changes nothing.
        S.run_to_end(S.start_dedup_readings(spark, src, f"{work}/out", f"{work}/ckpt"))
        assert_same_rows(S.dedup_readings_result(spark, f"{work}/out"), reference_sql("readings_first_arrivals"), folder)
    finally:
        shutil.rmtree(src)
        shutil.rmtree(work)


def test_small_files_share_a_batch(spark, folder, tmp_path):
    table = pq.read_table(f"{folder}/attribute_readings.parquet").slice(0, 1000)
    (tmp_path / "source").mkdir()
    for i in range(5):
        pq.write_table(table.slice(200 * i, 200), tmp_path / f"source/attribute_readings.parquet.{i}")
    S.run_to_end(S.start_dedup_readings(spark, f"{tmp_path}/source", f"{tmp_path}/out", f"{tmp_path}/ckpt"))
    assert committed_epochs(spark, f"{tmp_path}/out") == [0]
    assert S.dedup_readings_result(spark, f"{tmp_path}/out").count() == len(set(table["reading_id"].to_pylist()))


def test_counts_and_tallies_resume(spark, folder):
    work = tempfile.mkdtemp(prefix="rankforge-run-")
    srcs = []
    try:
        src, slices = _split_source(folder, "score_tallies", 3)
        srcs.append(src)
        for i, piece in enumerate(slices):
            pq.write_table(piece, f"{src}/score_tallies.parquet.{i}")
            S.run_to_end(S.start_tally_merge(spark, src, f"{work}/t", f"{work}/tc"))
        assert_same_rows(S.tally_merge_result(spark, f"{work}/t"), reference_sql("tally_totals"), folder)

        src, slices = _split_source(folder, "attribute_readings", 3)
        srcs.append(src)
        for i, piece in enumerate(slices):
            pq.write_table(piece, f"{src}/attribute_readings.parquet.{i}")
            S.run_to_end(S.start_value_frequencies(spark, src, f"{work}/f", f"{work}/fc"))
            S.run_to_end(S.start_keyed_extremes(spark, src, f"{work}/k", f"{work}/kc", k=5, ascending=False))
        assert_same_rows(
            S.value_frequencies_result(spark, f"{work}/f"), reference_sql("attribute_value_frequencies"), folder
        )
        from rankforge.plans.selection import select_ranks

        cells = readings.clean_readings(spark, folder, ("attribute", "value"))
        _same(
            S.keyed_extremes_result(spark, f"{work}/k", [1, 2, 3, 4, 5], ascending=False),
            select_ranks(cells, ["attribute"], [1, 2, 3, 4, 5], ascending=False),
        )

        src, slices = _split_source(folder, "trait_vectors", 2)
        srcs.append(src)
        for i, piece in enumerate(slices):
            pq.write_table(piece, f"{src}/trait_vectors.parquet.{i}")
            S.run_to_end(S.start_nb_counts(spark, src, f"{work}/n", f"{work}/nq", f"{work}/nc"))
        assert_same_rows(S.nb_counts_result(spark, f"{work}/n"), reference_sql("trait_model_parameters"), folder)
    finally:
        for s in srcs:
            shutil.rmtree(s)
        shutil.rmtree(work)


def test_reading_streams_on_odd_rows(spark, data_root):
    odd = f"{data_root}/odd"
    from rankforge.plans.selection import select_ranks

    assert_same_rows(Q.streaming_value_frequencies(spark, odd), reference_sql("attribute_value_frequencies"), odd)
    assert_same_rows(Q.streaming_dedup_readings(spark, odd), reference_sql("readings_first_arrivals"), odd)
    cells = readings.clean_readings(spark, odd, ("attribute", "value"))
    _same(Q.streaming_keyed_top_k(spark, odd), select_ranks(cells, ["attribute"], [1, 2, 3, 4, 5], ascending=False))
    _same(Q.streaming_rank_statistics(spark, odd), select_ranks(cells, ["attribute"], [1, 8, 1000]))
    assert_same_rows(Q.streaming_tally_merge(spark, odd), reference_sql("tally_totals"), odd)
    assert_same_rows(Q.streaming_nb_train(spark, odd), reference_sql("trait_model_parameters"), odd)


def test_windowed_medians_close_by_watermark_and_drop_late_rows(spark):
    import datetime as dt

    import pyarrow as pa

    from rankforge.sources.tables import SCHEMAS

    src = tempfile.mkdtemp(prefix="rankforge-src-")
    work = tempfile.mkdtemp(prefix="rankforge-run-")
    t0 = dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)

    def reading(i, minutes, value, arrival_minutes):
        return (i, 7, "Heart_Rate ", value, "collar", t0 + dt.timedelta(minutes=minutes), t0 + dt.timedelta(minutes=arrival_minutes))

    # Made-up readings delivered as three files in arrival order.
    files = [
        [reading(1, 5, 60.0, 5), reading(2, 20, 70.0, 20), reading(3, 50, 80.0, 50), reading(4, 65, 90.0, 65)],
        [reading(5, 240, 100.0, 240)],
        # Reading 6 arrives after the watermark passed its event time: dropped.
        [reading(6, 10, 1.0, 241), reading(7, 600, 50.0, 600)],
    ]
    schema = SCHEMAS["attribute_readings"]
    arrow_schema = pa.schema([(f.name, pa.int64() if f.name in ("reading_id", "panda_id") else
                               pa.float64() if f.name == "value" else
                               pa.timestamp("us", tz="UTC") if f.name.endswith("_at") else pa.string()) for f in schema])
    try:
        for i, rows in enumerate(files):
            cols = list(zip(*rows))
            table = pa.table({f.name: pa.array(cols[j], arrow_schema.field(f.name).type) for j, f in enumerate(schema)})
            pq.write_table(table, f"{src}/attribute_readings.parquet.{i}")
            S.run_to_end(S.start_windowed_medians(spark, src, f"{work}/out", f"{work}/ckpt"))
        got = {(r["window_start"].hour, r["n"], r["median"]) for r in S.windowed_medians_result(spark, f"{work}/out").collect()}
        # 08:00-09:00 holds readings 1-3 (the late reading 6 is dropped); 09:00-10:00 holds 4;
        # 12:00-13:00 closes only when the watermark passes 13:00, after the last file.
        assert (8, 3, 70.0) in got
        assert (9, 1, 90.0) in got
        assert all(r[0] != 18 for r in got)
    finally:
        shutil.rmtree(src)
        shutil.rmtree(work)
