"""Jobs over ``trait_vectors``: training, inspecting and applying a Bernoulli naive Bayes model.

Training rows have a whole-number label >= 0 and non-null features of width 512; rows with
a null label are the ones to score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import naive_bayes as nb
from rankforge.sources.tables import read_table

WIDTH = 512


def vectors(spark: SparkSession, root: str) -> DataFrame:
    """The trait vectors with their labels and sparse features."""
    return read_table(spark, root, "trait_vectors", ["vector_id", "label", "features"])


def training_set(spark: SparkSession, root: str) -> DataFrame:
    """Trait vectors that train: whole-number label >= 0 and features of width 512."""
    return nb.training_rows(vectors(spark, root), "label", "features", WIDTH)


def training_set_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: n_rows, n_bad_label, n_classes, min_width, max_width of the labelled vectors."""
    return nb.training_profile(vectors(spark, root), "label", "features")


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """(label, n): training vectors per class."""
    return nb.class_counts(training_set(spark, root), "label")


def active_features(spark: SparkSession, root: str) -> DataFrame:
    """(vector_id, label, feature): one row per non-zero stored entry of every vector."""
    df = vectors(spark, root).where(F.col("features").isNotNull())
    return nb.active_features(df, "features", ["vector_id", "label"])


def class_feature_counts(spark: SparkSession, root: str) -> DataFrame:
    """(label, feature, n): training vectors of each class with each feature active."""
    return nb.class_feature_counts(training_set(spark, root), "label", "features")


def nb_log_priors(spark: SparkSession, root: str) -> DataFrame:
    """(label, n, log_prior) for every class 0..K-1."""
    return nb.class_table(training_set(spark, root), "label")


def nb_parameters(spark: SparkSession, root: str) -> DataFrame:
    """(label, feature, log_prior, log_p, log_q) of the model fitted on the training vectors."""
    return nb.model_parameters(training_set(spark, root), "label", "features", WIDTH)


def nb_log_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """(label, feature, log_p) for every class and feature, unseen pairs included."""
    return nb_parameters(spark, root).select("label", "feature", "log_p")


def nb_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """(vector_id, label, reason): labelled rows that cannot train."""
    return nb.quarantined_rows(vectors(spark, root), "label", "features", WIDTH).select("vector_id", "label", "reason")


def nb_train(spark: SparkSession, root: str) -> DataFrame:
    """(label, feature, log_prior, log_p, log_q): the fitted model's parameters.

    Fails when no row trains.
    """
    if training_set(spark, root).isEmpty():
        raise ValueError("no trait vector trains: none has a valid label and 512 features")
    return nb_parameters(spark, root)


def fit_model(spark: SparkSession, root: str) -> nb.BernoulliNaiveBayesModel:
    """The model fitted on all training vectors."""
    return nb.BernoulliNaiveBayes(labelCol="label", featuresCol="features", numFeatures=WIDTH).fit(
        vectors(spark, root)
    )


def _scored(spark: SparkSession, root: str, model=None) -> DataFrame:
    model = model or fit_model(spark, root)
    df = vectors(spark, root)
    return model.transform(df.where(nb.features_ok(df, "features", WIDTH)))


def nb_predict(spark: SparkSession, root: str) -> DataFrame:
    """(vector_id, raw_prediction, prediction) for every vector of width 512, labelled or not."""
    return nb.plain_predictions(_scored(spark, root), "vector_id")


def nb_raw_scores(spark: SparkSession, root: str) -> DataFrame:
    """(vector_id, label, score): each scorable vector's score for every class."""
    scored = nb.plain_predictions(_scored(spark, root), "vector_id")
    return scored.select("vector_id", F.posexplode("raw_prediction").alias("label", "score")).select(
        "vector_id", F.col("label").cast("int").alias("label"), "score"
    )


def nb_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """(label, prediction, n): true against predicted class over the training vectors."""
    model = fit_model(spark, root)
    scored = nb.plain_predictions(model.transform(training_set(spark, root)), "label")
    return scored.groupBy(F.col("label").cast("int").alias("label"), "prediction").agg(F.count(F.lit(1)).alias("n"))


def nb_train_with_quarantine(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(parameters, quarantine): the model's parameter table and the labelled rows unfit to train."""
    return nb_train(spark, root), nb_quarantine(spark, root)
