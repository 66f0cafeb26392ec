"""Bernoulli naive Bayes as a Spark ML estimator and model, with its parameter tables.

With N training rows, K = largest label + 1 classes, n(c) rows of class c and m(c, j) rows of
class c whose feature j is active (stored value non-zero):

- prior ``log_prior(c) = ln n(c) - ln(N + K)``, and -Infinity for a class with no rows; the
  priors deliberately sum to N / (N + K), below 1;
- ``p(c, j) = (m(c, j) + 1) / (n(c) + 2)``, so an unseen pair has p = 1 / (n(c) + 2);
- the raw score of a row for class c is
  ``log_prior(c) + sum_j [ln p(c, j) if j is active else ln(1 - p(c, j))]``,
  and the prediction is the highest-scoring class, the lowest class on ties.

Training is one aggregation: class counts and (class, feature) counts of the exploded active
entries, with a partial aggregation before its shuffle. The parameter grid (K x F rows)
is generated from the class table, never by joining two tables without a key. Scoring is
narrow: the score is ``const(c) + sum over active j of w(c, j)`` with
``const(c) = log_prior(c) + sum_j ln(1 - p(c, j))`` and ``w = ln p - ln(1 - p)``. The weights
(K x F numbers, bounded by the model, not the data) are broadcast once, and an Arrow-batched
pandas UDF gathers the active weights of a whole batch with numpy, so vectors are never
densified and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasRawPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.operators.text_features import active_indices, sparse_parts

# Largest model (classes x features) that fit() brings to the driver and broadcasts for scoring.
MAX_MODEL_WEIGHTS = 50_000_000

NEG_INF = float("-inf")


def label_ok(label: Column) -> Column:
    """A usable class label: not null, a whole number, at least 0."""
    return label.isNotNull() & (label >= 0) & (label == F.floor(label)) & ~F.isnan(label)


def features_ok(df: DataFrame, features: str, width: int) -> Column:
    """True where the features are not null and have ``width`` entries."""
    size, _, _ = sparse_parts(features, df.schema[features].dataType)
    return F.col(features).isNotNull() & (size == width)


def widest_features(df: DataFrame, label: str, features: str) -> int:
    """Entries of the longest feature vector among the rows with a usable label."""
    size, _, _ = sparse_parts(features, df.schema[features].dataType)
    width = df.where(label_ok(F.col(label)) & F.col(features).isNotNull()).agg(F.max(size)).first()[0]
    if not width:
        raise ValueError("no row trains: every row lacks a valid label or features")
    return int(width)


def training_rows(df: DataFrame, label: str, features: str, width: int) -> DataFrame:
    """Rows that train: a usable label and non-null features of size ``width``."""
    return df.where(label_ok(F.col(label)) & features_ok(df, features, width))


def quarantined_rows(df: DataFrame, label: str, features: str, width: int) -> DataFrame:
    """Rows with a non-null label that cannot train, with a ``reason``."""
    size, _, _ = sparse_parts(features, df.schema[features].dataType)
    reason = (
        F.when(~label_ok(F.col(label)), F.lit("label is not a whole number >= 0"))
        .when(F.col(features).isNull(), F.lit("features are null"))
        .when(size != width, F.concat(F.lit("features have width "), size.cast("string"), F.lit(f", not {width}")))
    )
    return df.where(F.col(label).isNotNull()).withColumn("reason", reason).where(F.col("reason").isNotNull())


def training_profile(df: DataFrame, label: str, features: str) -> DataFrame:
    """One row: n_rows, n_bad_label, n_classes, min_width, max_width over labelled rows with features."""
    size, _, _ = sparse_parts(features, df.schema[features].dataType)
    rows = df.where(F.col(label).isNotNull() & F.col(features).isNotNull())
    good = label_ok(F.col(label))
    return rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~good).alias("n_bad_label"),
        (F.max(F.when(good, F.col(label))) + 1).cast("int").alias("n_classes"),
        F.min(size).cast("int").alias("min_width"),
        F.max(size).cast("int").alias("max_width"),
    )


def class_counts(train: DataFrame, label: str) -> DataFrame:
    """(label int, n): training rows per label present."""
    return train.groupBy(F.col(label).cast("int").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def active_features(df: DataFrame, features: str, keep: list[str]) -> DataFrame:
    """(keep..., feature int): one row per stored entry with a non-zero value."""
    return df.select(*keep, F.explode(active_indices(features, df.schema[features].dataType)).alias("feature"))


def class_feature_counts(train: DataFrame, label: str, features: str) -> DataFrame:
    """(label int, feature int, n): training rows of each class with each feature active."""
    active = active_features(train.select(F.col(label).cast("int").alias("label"), features), features, ["label"])
    return active.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("n"))


def class_table(train: DataFrame, label: str) -> DataFrame:
    """(label, n, log_prior) for every class 0..K-1, including classes without rows."""
    counts = class_counts(train, label)
    # One row per class: a tiny table, so a window over all of it is cheap.
    everything = Window.partitionBy()
    stats = counts.select(
        "label", F.sum("n").over(everything).alias("total"), F.max("label").over(everything).alias("top")
    )
    grid = stats.where(F.col("label") == F.col("top")).select(
        F.explode(F.sequence(F.lit(0), F.col("top"))).alias("label"),
        F.col("total"),
        (F.col("top") + 1).alias("k"),
    )
    table = grid.join(counts, "label", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    log_prior = F.when(F.col("n") == 0, F.lit(NEG_INF)).otherwise(
        F.log(F.col("n")) - F.log(F.col("total") + F.col("k"))
    )
    return table.select("label", "n", log_prior.alias("log_prior"))


# Feature number of the rows of the statistics table that count a class's training rows.
CLASS_ROW = -1


def sufficient_statistics(train: DataFrame, label: str, features: str, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., label int, feature int, n): the model's counts, for each key its own, in one aggregation.

    Each training row contributes one row per active feature and one row with feature
    :data:`CLASS_ROW`, so n is m(c, j) for features and n(c) for the class rows. The result has
    at most K x (F + 1) rows whatever the number of training rows.
    """
    dtype = train.schema[features].dataType
    entries = F.concat(F.array(F.lit(CLASS_ROW)), active_indices(features, dtype))
    rows = train.select(*keys, F.col(label).cast("int").alias("label"), F.explode(entries).alias("feature"))
    return rows.groupBy(*keys, "label", "feature").agg(F.count(F.lit(1)).alias("n"))


def parameters_from_counts(counts: DataFrame, width: int) -> DataFrame:
    """(label, feature, log_prior, log_p, log_q) for classes 0..K-1 and features 0..width-1.

    ``counts`` is a :func:`sufficient_statistics` table (or a sum of several).
    """
    classes = counts.where(F.col("feature") == CLASS_ROW).select("label", "n")
    # One row per class: a tiny table, so a window over all of it is cheap.
    everything = Window.partitionBy()
    stats = classes.select("label", F.sum("n").over(everything).alias("total"), F.max("label").over(everything).alias("top"))
    grid = stats.where(F.col("label") == F.col("top")).select(
        F.explode(F.sequence(F.lit(0), F.col("top"))).alias("label"), "total", (F.col("top") + 1).alias("k")
    )
    table = grid.join(classes, "label", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    log_prior = F.when(F.col("n") == 0, F.lit(NEG_INF)).otherwise(F.log("n") - F.log(F.col("total") + F.col("k")))
    table = table.select("label", "n", log_prior.alias("log_prior"))
    m = counts.where(F.col("feature") != CLASS_ROW).withColumnRenamed("n", "m")
    full = table.select("label", "n", "log_prior", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("feature"))
    joined = full.join(m, ["label", "feature"], "left").withColumn("m", F.coalesce(F.col("m"), F.lit(0)))
    denom = F.col("n") + 2
    return joined.select(
        "label",
        "feature",
        "log_prior",
        F.log((F.col("m") + 1) / denom).alias("log_p"),
        F.log((F.col("n") - F.col("m") + 1) / denom).alias("log_q"),
    )


def model_parameters(train: DataFrame, label: str, features: str, width: int) -> DataFrame:
    """(label, feature, log_prior, log_p, log_q): one row per class 0..K-1 and feature 0..width-1."""
    return parameters_from_counts(sufficient_statistics(train, label, features), width)


class _NBParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasRawPredictionCol):
    numFeatures = Param(
        Params._dummy(),
        "numFeatures",
        "vector width; rows of another width neither train nor get a prediction",
        typeConverter=TypeConverters.toInt,
    )

    def getNumFeatures(self) -> int:
        return self.getOrDefault(self.numFeatures)


class BernoulliNaiveBayes(Estimator, _NBParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator: fit Bernoulli naive Bayes on (label, features) rows of a fixed width.

    ``features`` may be an ML vector column or a struct<size, indices, values>. Rows whose label
    is null are ignored; rows with an invalid label or features are left out of training (see
    :func:`quarantined_rows`). Fitting fails when no row trains. Without ``numFeatures``, one more
    pass over the rows takes the width of the longest vector.
    """

    @keyword_only
    def __init__(
        self,
        *,
        featuresCol: str = "features",
        labelCol: str = "label",
        predictionCol: str = "prediction",
        rawPredictionCol: str = "rawPrediction",
        numFeatures: int | None = None,
    ):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BernoulliNaiveBayesModel":
        given = self.isSet(self.numFeatures)
        width = self.getNumFeatures() if given else widest_features(dataset, self.getLabelCol(), self.getFeaturesCol())
        train = training_rows(dataset, self.getLabelCol(), self.getFeaturesCol(), width)
        # One job over the training rows; the driver receives at most K x (F + 1) counts.
        stats = sufficient_statistics(train, self.getLabelCol(), self.getFeaturesCol())
        counts = stats.limit(MAX_MODEL_WEIGHTS + 1).toPandas()
        if len(counts) > MAX_MODEL_WEIGHTS:
            raise ValueError(f"more than {MAX_MODEL_WEIGHTS} (class, feature) counts: the model is too large to hold")
        model = BernoulliNaiveBayesModel.from_counts(counts, width)
        return self._copyValues(model)


class BernoulliNaiveBayesModel(Model, _NBParams, MLReadable, MLWritable):
    """Model: appends ``rawPrediction`` (vector of K scores) and ``prediction`` (double), as evaluators expect.

    Both are null for rows without features of the model's width.
    """

    def __init__(self, log_prior: np.ndarray | None = None, log_p: np.ndarray | None = None, log_q: np.ndarray | None = None):
        super().__init__()
        self.log_prior = log_prior
        self.log_p = log_p
        self.log_q = log_q

    @classmethod
    def from_counts(cls, counts: pd.DataFrame, width: int) -> "BernoulliNaiveBayesModel":
        """Build the model from collected :func:`sufficient_statistics` rows."""
        if counts.empty:
            raise ValueError("no row trains: every row lacks a valid label or features of the right width")
        k = int(counts["label"].max()) + 1
        if k * width > MAX_MODEL_WEIGHTS:
            raise ValueError(f"model of {k} classes x {width} features is too large to hold")
        lab = counts["label"].to_numpy(dtype=np.int64)
        feat = counts["feature"].to_numpy(dtype=np.int64)
        cnt = counts["n"].to_numpy(dtype=np.float64)
        is_class = feat == CLASS_ROW
        n = np.zeros(k)
        n[lab[is_class]] = cnt[is_class]
        m = np.zeros((k, width))
        keep = ~is_class & (feat >= 0) & (feat < width)
        m[lab[keep], feat[keep]] = cnt[keep]
        total = n.sum()
        with np.errstate(divide="ignore"):
            log_prior = np.where(n > 0, np.log(np.maximum(n, 1)) - np.log(total + k), NEG_INF)
        denom = (n + 2)[:, None]
        model = cls(log_prior, np.log((m + 1) / denom), np.log((n[:, None] - m + 1) / denom))
        model._set(numFeatures=width)
        return model

    @classmethod
    def from_parameters(cls, params: DataFrame, width: int) -> "BernoulliNaiveBayesModel":
        """Build the model from a (label, feature, log_prior, log_p, log_q) table."""
        pdf = params.select("label", "feature", "log_prior", "log_p", "log_q").limit(MAX_MODEL_WEIGHTS + 1).toPandas()
        if len(pdf) > MAX_MODEL_WEIGHTS:
            raise ValueError(f"more than {MAX_MODEL_WEIGHTS} parameters: the model is too large to hold")
        if pdf.empty:
            raise ValueError("no row trains: every row lacks a valid label or features of the right width")
        k = int(pdf["label"].max()) + 1
        if k * width > MAX_MODEL_WEIGHTS:
            raise ValueError(f"model of {k} classes x {width} features is too large to hold")
        log_prior = np.full(k, NEG_INF)
        log_p = np.zeros((k, width))
        log_q = np.zeros((k, width))
        lab = pdf["label"].to_numpy(dtype=np.int64)
        feat = pdf["feature"].to_numpy(dtype=np.int64)
        log_prior[lab] = pdf["log_prior"].to_numpy()
        log_p[lab, feat] = pdf["log_p"].to_numpy()
        log_q[lab, feat] = pdf["log_q"].to_numpy()
        model = cls(log_prior, log_p, log_q)
        model._set(numFeatures=width)
        return model

    @property
    def num_classes(self) -> int:
        return len(self.log_prior)

    def parameters(self, spark: SparkSession) -> DataFrame:
        """The model as a (label, feature, log_prior, log_p, log_q) table."""
        k, width = self.log_p.shape
        labels = np.repeat(np.arange(k), width)
        pdf = pd.DataFrame(
            {
                "label": labels.astype(np.int32),
                "feature": np.tile(np.arange(width), k).astype(np.int32),
                "log_prior": self.log_prior[labels],
                "log_p": self.log_p.ravel(),
                "log_q": self.log_q.ravel(),
            }
        )
        schema = "label int, feature int, log_prior double, log_p double, log_q double"
        return spark.createDataFrame(pdf, schema=schema)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _weights(self) -> tuple[np.ndarray, np.ndarray]:
        with np.errstate(invalid="ignore"):
            const = self.log_prior + self.log_q.sum(axis=1)
        delta = self.log_p - self.log_q
        return const, delta

    def raw_scores(self, dataset: DataFrame) -> Column:
        """array<double> Column of the K class scores; null for rows of another width or null features."""
        features = self.getFeaturesCol()
        width = self.getNumFeatures()
        active = active_indices(features, dataset.schema[features].dataType)
        ok = features_ok(dataset, features, width)
        const, delta = self._weights()
        raw = _broadcast_scorer(dataset.sparkSession, const, delta)(active)
        return F.when(ok, raw)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        raw_col = self.getRawPredictionCol()
        out = dataset.withColumn(raw_col, self.raw_scores(dataset))
        raw = F.col(raw_col)
        out = out.withColumn(self.getPredictionCol(), predictions_from_raw(raw).cast("double"))
        return out.withColumn(raw_col, F.when(raw.isNotNull(), array_to_vector(F.coalesce(raw, F.array().cast("array<double>")))))


class _ModelWriter(MLWriter):
    """Writes a model's settings and its parameter table."""

    def __init__(self, model: BernoulliNaiveBayesModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.parameters(self.sparkSession).write.parquet(f"{path}/parameters")


class _ModelReader(MLReader):
    def load(self, path: str) -> BernoulliNaiveBayesModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        table = self.sparkSession.read.parquet(f"{path}/parameters")
        model = BernoulliNaiveBayesModel.from_parameters(table, metadata["paramMap"]["numFeatures"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def _broadcast_scorer(spark: SparkSession, const: np.ndarray, delta: np.ndarray):
    """A pandas UDF scoring arrays of active indices against broadcast weights, batch by batch."""
    shared = spark.sparkContext.broadcast((const, delta))

    @F.pandas_udf("array<double>")
    def score(active: pd.Series) -> pd.Series:
        c, d = shared.value
        lengths = active.map(lambda a: 0 if a is None else len(a)).to_numpy()
        flat = np.concatenate([np.asarray(a, dtype=np.int64) for a in active if a is not None and len(a)] or [np.zeros(0, np.int64)])
        sums = np.zeros((len(active), len(c)))
        if flat.size:
            rows = np.repeat(np.arange(len(active)), lengths)
            np.add.at(sums, rows, d[:, flat].T)
        out = sums + c
        return pd.Series([None if a is None else out[i].tolist() for i, a in enumerate(active)])

    return score


def predictions_from_raw(raw: Column) -> Column:
    """The highest-scoring class of a raw score array, the lowest class on ties."""
    return (F.array_position(raw, F.array_max(raw)) - 1).cast("int")


def plain_predictions(scored: DataFrame, *keep: str) -> DataFrame:
    """(keep..., raw_prediction array<double>, prediction int) of rows that a model has scored."""
    return scored.select(
        *keep, vector_to_array("rawPrediction").alias("raw_prediction"), F.col("prediction").cast("int").alias("prediction")
    )


__all__ = [
    "BernoulliNaiveBayes",
    "BernoulliNaiveBayesModel",
    "active_features",
    "class_counts",
    "class_feature_counts",
    "class_table",
    "model_parameters",
    "parameters_from_counts",
    "sufficient_statistics",
    "quarantined_rows",
    "training_profile",
    "training_rows",
    "plain_predictions",
    "predictions_from_raw",
    "widest_features",
]
