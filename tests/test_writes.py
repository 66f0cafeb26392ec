"""Versioned result tables and the command line."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from rankforge import cli
from rankforge.plans.writes import read_latest, write_version


def test_versions_replace_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="rankforge-out-")
    a = spark.createDataFrame([(1, 2.0)], "k int, v double")
    b = spark.createDataFrame([(1, 3.0), (2, 4.0)], "k int, v double")
    write_version(a, root)
    # A stopped run: a version folder without the completion marker is skipped by readers.
    os.makedirs(f"{root}/version=1")
    pq.write_table(pa.table({"k": [9], "v": [9.0]}), f"{root}/version=1/part-0.parquet")
    assert sorted(tuple(r) for r in read_latest(spark, root).collect()) == [(1, 2.0)]
    write_version(b, root)
    assert sorted(tuple(r) for r in read_latest(spark, root).collect()) == [(1, 3.0), (2, 4.0)]


def test_cli_runs_a_job(spark, data_root):
    out = tempfile.mkdtemp(prefix="rankforge-cli-")
    cli.main(["survey.rank_statistics_desc", "--tables", f"{data_root}/sf0.001", "--output", out])
    rows = read_latest(spark, out).collect()
    assert rows and {r["rank"] for r in rows} <= {1, 2, 3, 8, 1000}
    cli.main(["adoptions.split_application_dates", "--tables", f"{data_root}/sf0.001", "--output", out + "/dates"])
    assert read_latest(spark, out + "/dates/quarantine").count() > 0


def test_cli_writes_model_and_quarantine(spark, data_root):
    out = tempfile.mkdtemp(prefix="rankforge-cli-")
    cli.main(["traits.nb_train_with_quarantine", "--tables", f"{data_root}/sf0.01", "--output", out])
    assert read_latest(spark, out + "/result").count() % 512 == 0
    assert read_latest(spark, out + "/quarantine").count() > 0


def test_latest_readings_upsert_is_idempotent(spark, data_root):
    from rankforge.jobs import readings

    state = tempfile.mkdtemp(prefix="rankforge-state-") + "/latest"
    first = sorted(tuple(r) for r in readings.upsert_latest_readings(spark, f"{data_root}/sf0.001", state).collect())
    again = sorted(tuple(r) for r in readings.upsert_latest_readings(spark, f"{data_root}/sf0.001", state).collect())
    assert first == again
    want = sorted(tuple(r) for r in readings.latest_reading_per_panda_attribute(spark, f"{data_root}/sf0.001").collect())
    assert first == want


def test_tally_merge_counts_a_batch_once(spark, data_root):
    from rankforge.jobs import tallies

    state = tempfile.mkdtemp(prefix="rankforge-state-") + "/totals"
    folder = f"{data_root}/sf0.001"
    once = sorted(tuple(r) for r in tallies.merge_tally_totals(spark, folder, state).collect())
    twice = sorted(tuple(r) for r in tallies.merge_tally_totals(spark, folder, state).collect())
    assert once == twice == sorted(tuple(r) for r in tallies.tally_value_totals(spark, folder).collect())
