"""Exact rank statistics per attribute and measurement day while readings arrive as a stream.

Two streaming queries work in line. The first takes each reading at its first arrival, sets late ones
aside and counts the values of the others per attribute and day. The second keeps the counts of every
open day in Spark's state store, answers the ranks anew whenever a day gets readings, and drops the
day when the watermark passes its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from rankforge.functions.dates import utc_date
from rankforge.sources.tables import stream_table
from rankforge.streaming.epochs import read_log, write_epoch
from rankforge.streaming.jobs import READINGS, clean_batch, new_first_arrivals, start

#: Ranks answered for each day, beside the lower median's.
DAY_RANKS = (1, 10, 100)
#: Readings that arrive this long after the end of their day are late.
LATENESS_HOURS = 2
_DAY_SECONDS = 24 * 3600

_COUNTS = "attribute string, day int, value double, freq long, arrived timestamp, epoch long"
_RANKS = (
    T.StructType()
    .add("attribute", "string")
    .add("window_start", "timestamp")
    .add("rank", "long")
    .add("value", "double")
    .add("n", "long")
)


def start_day_counts(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write late readings to ``output``/late and value counts of the others to ``output``/counts."""
    firsts = new_first_arrivals(stream_table(spark, source, "attribute_readings"), READINGS.fieldNames()[1:])

    def handle(batch: DataFrame, epoch: int) -> None:
        end = (F.unix_date(utc_date(F.col("read_at"))) + 1).cast("long") * _DAY_SECONDS
        late = F.unix_micros("ingested_at") >= (end + LATENESS_HOURS * 3600) * 1_000_000
        rows = clean_batch(batch).withColumn("late", late).persist()
        write_epoch(rows.where("late").select(*READINGS.fieldNames()), f"{output}/late", epoch)
        days = rows.where(~F.col("late")).withColumn("day", F.unix_date(utc_date(F.col("read_at"))))
        counts = days.groupBy("attribute", "day", "value").agg(F.count(F.lit(1)).alias("freq"), F.max("ingested_at").alias("arrived"))
        # All counts of an attribute's day go to one file, so the second query gets them together.
        write_epoch(counts.repartition("attribute", "day"), f"{output}/counts", epoch)
        rows.unpersist()

    return start(firsts, handle, checkpoint, available_now, "update")


class DayRanks(StatefulProcessor):
    """Value counts of one attribute's day, as sorted lists, until the watermark closes the day."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.counts = handle.getValueState("counts", "value array<double>, freq array<long>, epoch long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        attribute, day = key
        known = self.counts.get() if self.counts.exists() else ([], [], -1)
        parts = [pd.DataFrame({"value": list(known[0]), "freq": list(known[1])}, dtype="float64")]
        # Counts written again after a failure have an epoch that the state has seen.
        parts += [part.loc[part.epoch > known[2], ["value", "freq", "epoch"]] for part in rows]
        merged = pd.concat(parts)
        last = merged["epoch"].max() if "epoch" in merged else np.nan
        if np.isnan(last):
            return
        total = merged.groupby("value", dropna=False, sort=True)["freq"].sum()  # NaN comes last
        values, freqs = total.index.to_numpy(), total.to_numpy().astype("int64")
        self.counts.update((values.tolist(), freqs.tolist(), int(last)))
        self.handle.registerTimer((int(day) + 1) * _DAY_SECONDS * 1000)
        upto = np.cumsum(freqs)
        n = int(upto[-1])
        ranks = [r for r in sorted({*DAY_RANKS, (n + 1) // 2}) if r <= n]
        start_of_day = pd.Timestamp(int(day) * _DAY_SECONDS, unit="s", tz="UTC")
        yield pd.DataFrame({
            "attribute": attribute, "window_start": start_of_day, "rank": ranks,
            "value": values[np.searchsorted(upto, ranks)], "n": n,
        })

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.counts.clear()
        return iter(())

    def close(self) -> None:
        pass


def start_day_ranks(spark: SparkSession, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Turn the counts below ``output`` into ranks of every day they touch, in ``output``/ranks."""
    counts = spark.readStream.schema(_COUNTS).parquet(f"{output}/counts")
    keyed = counts.withWatermark("arrived", f"{LATENESS_HOURS} hours").groupBy("attribute", "day")
    ranks = keyed.transformWithStateInPandas(DayRanks(), _RANKS, "Update", "EventTime")

    def handle(batch: DataFrame, epoch: int) -> None:
        # pandas writes NaN as null, and no value is null.
        write_epoch(batch.fillna(float("nan"), ["value"]), f"{output}/ranks", epoch)

    return start(ranks, handle, checkpoint, available_now, "update")


def day_ranks_result(spark: SparkSession, output: str) -> DataFrame:
    """(attribute, window_start, rank, value, n) of every day, closed or open, as of its last readings."""
    answers = read_log(spark, f"{output}/ranks", _RANKS)
    newest = answers.groupBy("attribute", "window_start").agg(F.max("n").alias("n"))
    return answers.join(newest, ["attribute", "window_start", "n"], "left_semi").select(*_RANKS.fieldNames())


def late_readings_result(spark: SparkSession, output: str) -> DataFrame:
    """The readings that came too late for their day, each once."""
    return read_log(spark, f"{output}/late", READINGS)
