"""Quality scores by co-training of two views: what a text says, and what its record says about it.

The content view is a logistic regression over words and text statistics. The record view is a
naive Bayes classifier with a weight for every value of columns such as the source. In every round
each view labels the documents it is sure about for the other, among all that nobody has labelled.
Both are calibrated on labelled documents kept aside, and their evidence is added.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.llm.expressions import let, words
from rankforge.llm.quality_rules import FEATURES, text_statistics
from rankforge.plans.reuse import materialize

#: Width of the hashed word features.
WORD_FEATURES = 1 << 15
#: Log-odds from which on a view is sure, with and without the share of good documents.
SURE = 2.0
#: Documents that the overall share of good ones counts for in the weight of a record's value.
PRIOR_ROWS = 10
#: Labelled documents kept aside that calibrate the views, at most; chosen by the hash of their ids.
CALIBRATION_ROWS = 20_000


@dataclass
class CoTrained:
    """Both views, the log-odds of a good document, and (slope, offset) of each view.

    ``content`` is missing if the labels have not both kinds; ``record`` has (place, value, evidence)
    for each value of the record's columns, which are counted from 0.
    """

    content: LogisticRegressionModel | None
    record: DataFrame | None
    prior: float
    calibration: tuple[tuple[float, float], tuple[float, float]] = ((1.0, 0.0), (1.0, 0.0))


def add_content(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the vector ``content`` of its text instead of ``text``; null counts as empty."""
    shares, sizes = [n for n in FEATURES if n.endswith("share")], ("n_words", "mean_word")
    shape = let(
        text_statistics(F.col(text)),
        lambda s: F.array(*(F.sqrt(s[n]) for n in shares), *(F.log1p(s[n]) / 10 for n in sizes)),
    )
    parts = docs.drop("content").withColumns({"_shape": array_to_vector(shape), "_words": words(F.lower(text))})
    parts = HashingTF(numFeatures=WORD_FEATURES, binary=True, inputCol="_words", outputCol="_hashed").transform(parts)
    parts = VectorSizeHint(inputCol="_shape", size=len(shares) + len(sizes)).transform(parts)  # else it looks for a first row
    joined = VectorAssembler(inputCols=["_shape", "_hashed"], outputCol="content").transform(parts)
    return joined.drop("_words", "_shape", "_hashed", text)


def _platt(odds: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (not below zero) and offset that turn ``odds`` into log-odds of the labels, by Newton steps."""
    if not len(odds):
        return 1.0, 0.0
    x, weights = np.stack([odds, np.ones_like(odds)], axis=1), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        weights += np.clip(np.linalg.solve(curve, x.T @ (labels - p) - 0.1 * weights), -3, 3)
    return max(float(weights[0]), 0.0), float(weights[1])


def _fit_content(rows: DataFrame, label: Column) -> LogisticRegressionModel:
    taught = rows.select("content", label.cast("double").alias("label")).where("label IS NOT NULL")
    learner = LogisticRegression(featuresCol="content", maxIter=20, regParam=0.01, standardization=False)
    return learner.fit(taught).setPredictionCol("").setProbabilityCol("").setRawPredictionCol("_raw")


def _fit_record(rows: DataFrame, label: Column, record: list[str], prior: float) -> DataFrame:
    """Evidence of every value: log-odds of its documents, less those of all."""
    share = 1 / (1 + np.exp(-prior))
    values = [F.struct(F.lit(i).alias("place"), F.col(c).cast("string").alias("value")) for i, c in enumerate(record)]
    taught = rows.select(label.alias("label"), F.inline(F.array(*values))).where("label IS NOT NULL")
    counts = taught.groupBy("place", "value").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n"))
    odds = F.log((F.col("good") + PRIOR_ROWS * share) / (F.col("n") - F.col("good") + PRIOR_ROWS * (1 - share)))
    return materialize(counts.select("place", "value", (odds - prior).alias("evidence")), "record-evidence")


def _add_odds(rows: DataFrame, model: CoTrained, record: list[str]) -> DataFrame:
    """``rows`` with the calibrated ``content_odds`` and ``record_odds``; unseen values are no evidence."""
    odds = [F.lit(model.prior), F.lit(model.prior)]
    if model.content is not None:
        rows = model.content.transform(rows)
        odds[0] = vector_to_array("_raw")[1]
    for i, column in enumerate(record if model.record is not None else []):
        weights = model.record.where(F.col("place") == i).select(F.col("value").alias("_value"), F.col("evidence").alias(f"_evidence{i}"))
        rows = rows.join(weights, rows[column].cast("string").eqNullSafe(F.col("_value")), "left").drop("_value")
        odds[1] = odds[1] + F.coalesce(f"_evidence{i}", F.lit(0.0))
    scaled = [o * slope + offset for o, (slope, offset) in zip(odds, model.calibration, strict=True)]
    found = rows.withColumns({"content_odds": scaled[0], "record_odds": scaled[1]})
    return found.drop("_raw", *(f"_evidence{i}" for i in range(len(record))))


def _sure(odds: str, prior: float) -> Column:
    """1 or 0 where a view is sure, both of the label and that it is not just the more common one."""
    alone = F.col(odds) - prior
    return F.when(F.least(odds, alone) >= SURE, 1).when(F.greatest(odds, alone) <= -SURE, 0)


def add_labels(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", quality: str = "quality") -> DataFrame:
    """``docs`` with ``n_good`` and ``n_bad``, how many of its ``labels`` (id, 0 or 1) say so; others are ignored.

    Labels grow with the documents, so they are never sent whole to every executor.
    """
    marks = labels.where(F.col(quality).isin(0, 1)).select(F.col(doc_id).alias("_marked"), (F.col(quality) == 1).alias("_good"))
    counts = marks.groupBy("_marked").agg(F.count_if("_good").alias("n_good"), F.count_if(~F.col("_good")).alias("n_bad"))
    joined = docs.drop("n_good", "n_bad").join(counts.hint("merge"), F.col(doc_id) == F.col("_marked"), "left").drop("_marked")
    return joined.fillna(0, ["n_good", "n_bad"])


def fit(docs: DataFrame, labels: DataFrame, record: list[str], doc_id: str = "doc_id", quality: str = "quality", rounds: int = 3) -> CoTrained:
    """Both views from ``docs`` with ``content`` (see :func:`add_content`) and ``labels`` (id, 0 or 1)."""
    labelled = add_labels(docs.select(doc_id, "content", *record), labels, doc_id, quality)
    return fit_labelled(materialize(labelled, "co-training"), record, doc_id, rounds)


def fit_labelled(docs: DataFrame, record: list[str], doc_id: str = "doc_id", rounds: int = 3) -> CoTrained:
    """Both views from ``docs`` with ``content`` and the counts of :func:`add_labels`, which are read many times.

    Every labelled document takes part, and every other one that a view is sure about. A document
    with several labels counts once for each. The rounds end early when the record view has the
    same labels to give as before.
    """
    own_labels = F.concat(*(F.array_repeat(F.lit(i), F.col(n).cast("int")) for i, n in enumerate(("n_bad", "n_good"))))
    rows = docs.select(doc_id, "content", *record, F.explode_outer(own_labels).alias("_label"))
    rows = rows.withColumn("_aside", (F.pmod(F.xxhash64(doc_id), F.lit(4)) == 0) & F.col("_label").isNotNull())
    good, n = rows.where("NOT _aside").agg(F.coalesce(F.sum("_label"), F.lit(0)), F.count("_label")).first()
    prior = float(np.log((good + 1) / (n - good + 1)))
    if good in (0, n):
        return CoTrained(None, None, prior)

    def calibrated(content: LogisticRegressionModel, evidence: DataFrame) -> CoTrained:
        model = CoTrained(content, evidence, prior)
        kept = rows.where("_aside").orderBy(F.xxhash64(doc_id), doc_id).limit(CALIBRATION_ROWS)
        found = np.array(_add_odds(kept, model, record).select("content_odds", "record_odds", "_label").collect(), float).reshape(-1, 3)
        model.calibration = (_platt(found[:, 0], found[:, 2]), _platt(found[:, 1], found[:, 2]))
        return model

    taught = rows.where("NOT _aside")
    own = F.col("_label")
    model = calibrated(_fit_content(taught, own), _fit_record(taught, own, record, prior))
    given = (0, 0)
    for _ in range(rounds):
        judged = _add_odds(taught, model, record)
        by_content, by_record = (F.coalesce(own, _sure(odds, prior)) for odds in ("content_odds", "record_odds"))
        new = tuple(judged.where("_label IS NULL").agg(F.count_if(by_record == 1), F.count_if(by_record == 0)).first())
        evidence = _fit_record(judged, by_content, record, prior)
        content = model.content if new == given else _fit_content(judged, by_record)
        model, done, given = calibrated(content, evidence), new == given, new
        if done:
            break
    return model


def score_quality(docs: DataFrame, model: CoTrained, record: list[str]) -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and the log-odds of each view, without ``content``.

    Columns named ``quality_score``, ``content_odds`` or ``record_odds`` are replaced.
    """
    scored = _add_odds(docs, model, record)
    together = F.col("content_odds") + F.col("record_odds") - model.prior
    return scored.withColumn("quality_score", 1 / (1 + F.exp(-together))).drop("content")
