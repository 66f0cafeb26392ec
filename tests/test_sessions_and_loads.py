"""Results do not depend on the session's time zone, line terminators, or how input is split into loads."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rankforge import cli
from rankforge.functions.dates import parse_mdy
from rankforge.functions.numeric import is_number_text
from rankforge.functions.text import tokenize
from rankforge.jobs import readings, tallies
from rankforge.sources.tables import SCHEMAS
from rankforge.streaming.queries import streaming_dedup_readings

UTC = dt.timezone.utc


def reading(i, attribute, value, read_at, arrived=0, panda=1):
    at = dt.datetime(2024, 1, 31, 23, 30, tzinfo=UTC) if read_at is None else read_at
    return (i, panda, attribute, value, "manual", at, at + dt.timedelta(minutes=arrived))


def write(spark, root, name, rows, files=1):
    spark.createDataFrame(rows, SCHEMAS[name]).repartition(files).write.parquet(f"{root}/{name}.parquet")


def test_few_readings_have_one_row_per_decile(spark, tmp_path):
    write(spark, tmp_path, "attribute_readings", [reading(i, "x", float(i), None) for i in range(1, 6)])
    rows = readings.rank_statistics_deciles(spark, str(tmp_path)).collect()
    assert sorted((r.q, r["rank"], r.value) for r in rows) == [(q, -(-q * 5 // 10), float(-(-q * 5 // 10))) for q in range(1, 10)]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Tokyo"])
def test_days_and_months_are_utc_in_any_session(spark, tmp_path, zone):
    first = dt.datetime(2024, 1, 1, 2, tzinfo=UTC)
    write(spark, tmp_path, "attribute_readings", [reading(1, "x", 1.0, None), reading(2, "x", 3.0, first)])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        months = [r.month for r in readings.median_per_attribute_month(spark, str(tmp_path)).collect()]
        days = sorted(r.day for r in readings.late_readings_by_day(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert months == [dt.date(2024, 1, 1)]
    assert days == [dt.date(2024, 1, 1), dt.date(2024, 1, 31)]


@pytest.mark.parametrize("end", [" ", "\u0085"])
def test_other_line_terminators_are_ordinary_characters(spark, end):
    text = spark.createDataFrame([(f"x {end}", f"5/20/2025{end}", f"1.5{end}")], "t string, d string, n string")
    row = text.select(tokenize(F.col("t")).alias("t"), parse_mdy(F.col("d")).alias("d"), is_number_text(F.col("n")).alias("n")).first()
    assert (row.t, row.d, row.n) == (["x", end], None, False)


def test_copy_of_a_reading_in_a_later_load_changes_nothing(spark, tmp_path):
    write(spark, tmp_path / "a", "attribute_readings", [reading(1, "x", 1.0, None)])
    write(spark, tmp_path / "b", "attribute_readings", [reading(1, "x", 9.0, None, arrived=60)])
    state = str(tmp_path / "state")
    for load in "abba":
        found = readings.upsert_latest_readings(spark, str(tmp_path / load), state).collect()
        assert [r.value for r in found] == [1.0]


def test_batch_in_two_loads_counts_in_full(spark, tmp_path):
    at = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(i, 7, "x", 2.0, 10 + i, at) for i in range(4)]
    for load, part in (("a", rows[:2]), ("b", rows[1:])):
        write(spark, tmp_path / load, "score_tallies", part)
    state = str(tmp_path / "state")
    for load in "abab":
        cli.main(["tallies.merge_tally_totals", "--tables", str(tmp_path / load), "--state", state])
    found = tallies.merge_tally_totals(spark, str(tmp_path / "a"), state).collect()
    assert [(r.total_freq, r.n_batches) for r in found] == [(46, 1)]


def test_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    write(spark, tmp_path, "attribute_readings", [reading(i % 6, "x", 1.0, None) for i in range(12)], files=4)
    assert streaming_dedup_readings(spark, str(tmp_path)).count() == 6


def test_stream_of_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streaming_dedup_readings(spark, str(tmp_path))
