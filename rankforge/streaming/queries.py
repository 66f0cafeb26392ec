"""Streaming jobs run to the end of the available input, for scheduled (available-now) runs.

Each function reads the table in ``root`` as a stream, writes under a fresh folder below
``spark.checkpoint.dir``, stops when all available files are processed and returns what the
stream wrote, as a batch DataFrame. Use :mod:`rankforge.streaming.jobs` directly to keep a
query running or to resume one from fixed folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankforge.jobs import notes
from rankforge.session import run_folder
from rankforge.streaming import day_ranks as D
from rankforge.streaming import jobs as S


def _folders(spark: SparkSession, name: str, *outputs: str) -> tuple[str, ...]:
    base = run_folder(spark, name)
    return (f"{base}/checkpoint", *[f"{base}/{o}" for o in outputs])


def streaming_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings read as a stream, each reading_id written once at its first arrival."""
    ckpt, out = _folders(spark, "streaming_dedup_readings", "readings")
    S.run_to_end(S.start_dedup_readings(spark, root, out, ckpt))
    return S.dedup_readings_result(spark, out)


def streaming_keyed_top_k(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` largest readings per attribute, kept as bounded state while readings stream in."""
    ckpt, out = _folders(spark, "streaming_keyed_top_k", "top")
    S.run_to_end(S.start_keyed_extremes(spark, root, out, ckpt, k=k, ascending=False))
    return S.keyed_extremes_result(spark, out, list(range(1, k + 1)), ascending=False)


STREAM_RANKS = [1, 8, 1000]


def streaming_rank_statistics(spark: SparkSession, root: str, ranks=STREAM_RANKS) -> DataFrame:
    """Small ranks per attribute answered from the bounded smallest-values state of a stream."""
    ckpt, out = _folders(spark, "streaming_rank_statistics", "smallest")
    S.run_to_end(S.start_keyed_extremes(spark, root, out, ckpt, k=max(ranks), ascending=True))
    return S.keyed_extremes_result(spark, out, list(ranks), ascending=True)


def streaming_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Running reading counts per attribute and value over a stream."""
    ckpt, out = _folders(spark, "streaming_value_frequencies", "counts")
    S.run_to_end(S.start_value_frequencies(spark, root, out, ckpt))
    return S.value_frequencies_result(spark, out)


def streaming_windowed_medians(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time medians per attribute, closed by a watermark."""
    ckpt, out = _folders(spark, "streaming_windowed_medians", "medians")
    S.run_to_end(S.start_windowed_medians(spark, root, out, ckpt))
    return S.windowed_medians_result(spark, out)


def streaming_note_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Mood predictions for notes arriving as a stream, from a classifier trained once beforehand."""
    model = notes.fit_mood_classifier(spark, root)
    ckpt, out = _folders(spark, "streaming_note_scoring", "predictions")
    S.run_to_end(S.start_note_scoring(spark, root, out, ckpt, model))
    return S.note_scoring_result(spark, out)


def streaming_tally_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per-value totals merged from tally batches as they arrive."""
    ckpt, out = _folders(spark, "streaming_tally_merge", "contributions")
    S.run_to_end(S.start_tally_merge(spark, root, out, ckpt))
    return S.tally_merge_result(spark, out)


def streaming_application_dates(spark: SparkSession, root: str) -> DataFrame:
    """Application dates parsed as requests arrive, unusable text routed to quarantine."""
    ckpt, parsed, bad = _folders(spark, "streaming_application_dates", "parsed", "quarantine")
    S.run_to_end(S.start_application_dates(spark, root, parsed, bad, ckpt))
    return S.application_dates_result(spark, parsed, bad)


def streaming_nb_train(spark: SparkSession, root: str) -> DataFrame:
    """Naive Bayes parameters kept current as labelled vectors arrive."""
    ckpt, counts, bad = _folders(spark, "streaming_nb_train", "counts", "quarantine")
    S.run_to_end(S.start_nb_counts(spark, root, counts, bad, ckpt))
    return S.nb_counts_result(spark, counts)


def rank_statistics_streaming_windows(spark: SparkSession, root: str) -> DataFrame:
    """Exact ranks per attribute and measurement day; readings that come too late are set aside."""
    counted, ranked, out = _folders(spark, "rank_statistics_streaming_windows", "ranked", "days")
    S.run_to_end(D.start_day_counts(spark, root, out, counted))
    S.run_to_end(D.start_day_ranks(spark, out, ranked))
    return D.day_ranks_result(spark, out)
