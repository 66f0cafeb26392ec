"""Structured Streaming jobs over the reserve tables read as file streams.

Each ``start_*`` function starts a streaming query that reads a table as files arrive in the
folder ``source`` and writes to the folder ``output``, keeping its progress in ``checkpoint``.
Run again with the same folders, a query resumes where it stopped: Spark's checkpoint holds the
consumed offsets and the state store, and every write is keyed by the micro-batch id (see
:mod:`rankforge.streaming.epochs`), so a batch replayed after a failure is neither lost nor counted
twice. A batch writes what it adds - rows, counts, its own largest values - and never reads earlier
output; readers put the parts together.

The ``*_result`` functions read what a query has written as a batch DataFrame, and
:func:`run_to_end` processes everything available and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rankforge.functions.keys import normalize_name
from rankforge.functions.numeric import zero_normalized
from rankforge.jobs import adoptions, notes, tallies
from rankforge.operators import naive_bayes as nb
from rankforge.sources.tables import SCHEMAS, stream_table
from rankforge.streaming.epochs import read_log, write_epoch


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


#: State lives in RocksDB on the executors' disks: it outgrows their memory, each batch saves only what it
#: changed, and timers need it. Every state partition has small write buffers of its own. With one pool for
#: an executor, idle partitions fill it, and the busy ones write a file for every few rows. Rows are not
#: counted, as that looks up every key once more.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "false",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Set the state store, which a query takes from the session when it starts."""
    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    try:
        for name, value in _STATE_STORE.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def start(stream: DataFrame, handler: Callable, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    """Start a query that hands every micro-batch to ``handler``."""
    writer = stream.writeStream.foreachBatch(handler).outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _state_on_disk(stream.sparkSession):
        return writer.start()


# --- first arrivals -------------------------------------------------------------------------

READINGS = SCHEMAS["attribute_readings"]


def new_first_arrivals(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per micro-batch, the first arrival of every reading_id that no earlier batch had.

    Spark's state store keeps the earliest copy of each reading_id with the time of the batch that
    brought it. Files come in arrival order, so only the first batch of an id has its first arrival.
    A replayed batch keeps its time and so gives the same rows again.
    """
    rows = stream.select("reading_id", "ingested_at", F.struct(*columns).alias("row"), F.current_timestamp().alias("batch_time"))
    firsts = rows.groupBy("reading_id").agg(F.min_by("row", "ingested_at").alias("row"), F.min("batch_time").alias("batch_time"))
    return firsts.where(F.col("batch_time") == F.current_timestamp()).select("reading_id", "row.*")


def start_dedup_readings(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Append each reading's first arrival to ``output``; later copies of a seen reading_id are dropped."""
    firsts = new_first_arrivals(stream_table(spark, source, "attribute_readings"), READINGS.fieldNames()[1:])

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, output, epoch)

    return start(firsts, handle, checkpoint, available_now, "update")


def dedup_readings_result(spark: SparkSession, output: str) -> DataFrame:
    """Every reading's first arrival written so far."""
    return read_log(spark, output, READINGS)


# --- top-k and small ranks per attribute ----------------------------------------------------

TOPK = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("reading_id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def clean_batch(batch: DataFrame) -> DataFrame:
    """Readings with a normalized attribute and one zero; rows without attribute or value are left out."""
    rows = batch.withColumn("attribute", normalize_name(F.col("attribute")))
    rows = rows.where(F.col("attribute").isNotNull() & F.col("value").isNotNull())
    return rows.withColumn("value", zero_normalized(F.col("value")))


def _extremes(rows: DataFrame, ascending: bool) -> DataFrame:
    """``rows`` with ``rank`` per attribute, from the smallest or largest value on, ties by reading_id."""
    order = F.col("value").asc() if ascending else F.col("value").desc()
    w = Window.partitionBy("attribute").orderBy(order, F.col("reading_id").asc())
    return rows.withColumn("rank", F.row_number().over(w))


def start_keyed_extremes(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    k: int,
    ascending: bool,
    available_now: bool = True,
):
    """Write the ``k`` smallest (or largest) new readings per attribute of every micro-batch.

    These hold the ``k`` best of all readings, whatever the batches are. A repeat is never counted,
    whether or not its first copy was among the best.
    """
    firsts = new_first_arrivals(stream_table(spark, source, "attribute_readings"), ["attribute", "value"])

    def handle(batch: DataFrame, epoch: int) -> None:
        best = _extremes(clean_batch(batch), ascending).where(F.col("rank") <= k)
        write_epoch(best.select("attribute", "reading_id", "value"), output, epoch)

    return start(firsts, handle, checkpoint, available_now, "update")


def keyed_extremes_result(spark: SparkSession, output: str, ranks: list[int], ascending: bool) -> DataFrame:
    """(attribute, rank, value) of the requested ranks over all batches so far."""
    ranked = _extremes(read_log(spark, output, TOPK), ascending).where(F.col("rank") <= max(ranks))
    return ranked.where(F.col("rank").isin(ranks)).select("attribute", F.col("rank").cast("long").alias("rank"), "value")


# --- value frequencies ----------------------------------------------------------------------

FREQ_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("freq", T.LongType()),
    ]
)


def start_value_frequencies(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Count the first arrivals of every micro-batch per (attribute, value)."""
    firsts = new_first_arrivals(stream_table(spark, source, "attribute_readings"), ["attribute", "value"])

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(clean_batch(batch).groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("freq")), output, epoch)

    return start(firsts, handle, checkpoint, available_now, "update")


def value_frequencies_result(spark: SparkSession, output: str) -> DataFrame:
    """(attribute, value, freq) as of the last completed batch."""
    return read_log(spark, output, FREQ_SCHEMA).groupBy("attribute", "value").agg(F.sum("freq").alias("freq"))


# --- event-time medians ---------------------------------------------------------------------

MEDIAN_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n", T.LongType()),
        T.StructField("median", T.DoubleType()),
    ]
)


def start_windowed_medians(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    lateness: str = "2 hours",
    available_now: bool = True,
):
    """Hourly event-time lower medians per attribute, emitted when the watermark closes a window.

    Readings whose ``read_at`` is older than the watermark (``lateness`` behind the latest
    event time seen) when they arrive are dropped, as are repeats of a reading_id within the
    watermark.
    """
    stream = stream_table(spark, source, "attribute_readings").withWatermark("read_at", lateness)
    stream = stream.dropDuplicatesWithinWatermark(["reading_id"])
    rows = stream.select(
        "read_at", normalize_name(F.col("attribute")).alias("attribute"), zero_normalized(F.col("value")).alias("value")
    ).where(F.col("attribute").isNotNull() & F.col("value").isNotNull())
    hourly = rows.groupBy(F.window("read_at", "1 hour"), "attribute").agg(
        F.count(F.lit(1)).alias("n"), F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").alias("median")
    )
    medians = hourly.select(
        "attribute",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "n",
        "median",
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, output, epoch)

    return start(medians, handle, checkpoint, available_now)


def windowed_medians_result(spark: SparkSession, output: str) -> DataFrame:
    """The hourly medians of every window closed so far."""
    return read_log(spark, output, MEDIAN_SCHEMA)


# --- note scoring ---------------------------------------------------------------------------

PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("raw_prediction", T.ArrayType(T.DoubleType())),
        T.StructField("prediction", T.IntegerType()),
    ]
)


def start_note_scoring(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    model: PipelineModel,
    available_now: bool = True,
):
    """Score notes as they arrive with a mood classifier trained beforehand."""

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(notes.predict_moods(model, batch.select("note_id", "body")), output, epoch)

    return start(stream_table(spark, source, "keeper_notes"), handle, checkpoint, available_now)


def note_scoring_result(spark: SparkSession, output: str) -> DataFrame:
    """(note_id, raw_prediction, prediction) of every note scored so far."""
    return read_log(spark, output, PREDICTION_SCHEMA)


# --- tally merging --------------------------------------------------------------------------

CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("attribute", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("freq", T.LongType()),
    ]
)


def start_tally_merge(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True):
    """Add up the tallies of every micro-batch per (attribute, value, tally batch).

    A tally row delivered again (same tally_id) is dropped by Spark's streaming deduplication,
    whose seen ids live in the checkpointed state store.
    """
    stream = stream_table(spark, source, "score_tallies").dropDuplicates(["tally_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("attribute", normalize_name(F.col("attribute"))).where(
            F.col("attribute").isNotNull()
            & F.col("value").isNotNull()
            & F.col("freq").isNotNull()
            & (F.col("freq") >= 1)
        )
        write_epoch(tallies.batch_contributions(rows), output, epoch)

    return start(stream, handle, checkpoint, available_now)


def tally_merge_result(spark: SparkSession, output: str) -> DataFrame:
    """(attribute, value, total_freq, n_batches) as of the last completed batch."""
    parts = read_log(spark, output, CONTRIBUTION_SCHEMA)
    return tallies.totals_from_state(tallies.batch_contributions(parts))


# --- application dates ----------------------------------------------------------------------

DATE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("applied_on", T.StringType()),
        T.StructField("applied_date", T.DateType()),
        T.StructField("valid", T.BooleanType()),
    ]
)


def start_application_dates(
    spark: SparkSession, source: str, parsed: str, quarantine: str, checkpoint: str, available_now: bool = True
):
    """Parse application dates as requests arrive: valid rows to ``parsed``, the rest to ``quarantine``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        typed = adoptions.with_applied_date(batch.select("request_id", "applied_on")).select(
            "request_id", "applied_on", "applied_date", "valid"
        ).persist()
        write_epoch(typed.where("valid"), parsed, epoch)
        write_epoch(typed.where(~F.col("valid")), quarantine, epoch)
        typed.unpersist()

    return start(stream_table(spark, source, "adoption_requests"), handle, checkpoint, available_now)


def application_dates_result(spark: SparkSession, parsed: str, quarantine: str) -> DataFrame:
    """Parsed and quarantined requests so far, with their valid flag."""
    return read_log(spark, parsed, DATE_SCHEMA).unionByName(read_log(spark, quarantine, DATE_SCHEMA))


# --- naive Bayes counts ---------------------------------------------------------------------

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("label", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("vector_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_nb_counts(
    spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str, width: int = 512, available_now: bool = True
):
    """Write the class and (class, feature) counts of every micro-batch; quarantine unfit rows."""

    def handle(batch: DataFrame, epoch: int) -> None:
        train = nb.training_rows(batch, "label", "features", width)
        write_epoch(nb.sufficient_statistics(train, "label", "features"), output, epoch)
        bad = nb.quarantined_rows(batch, "label", "features", width).select("vector_id", "label", "reason")
        write_epoch(bad, quarantine, epoch)

    return start(stream_table(spark, source, "trait_vectors"), handle, checkpoint, available_now)


def nb_counts_result(spark: SparkSession, output: str, width: int = 512) -> DataFrame:
    """The naive Bayes parameters from the counts of every vector seen so far."""
    counts = read_log(spark, output, COUNT_SCHEMA).groupBy("label", "feature").agg(F.sum("n").alias("n"))
    return nb.parameters_from_counts(counts, width)
