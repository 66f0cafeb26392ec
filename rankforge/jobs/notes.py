"""Jobs over ``keeper_notes`` and ``note_labels``: tokens, hashed term vectors and a mood classifier.

The classifier is a Spark ML pipeline: :class:`NoteTokenizer`, ``HashingTF`` with 1,024
buckets and :class:`BernoulliNaiveBayes`, trained on notes whose labels agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.text import non_empty
from rankforge.operators.cross_validation import held_out_predictions
from rankforge.operators.naive_bayes import BernoulliNaiveBayes, plain_predictions
from rankforge.operators.positions import top_k_rows
from rankforge.operators.text_features import NoteTokenizer, hashed_counts, tokens_of, vector_entries, vector_struct
from rankforge.plans.reuse import materialize
from rankforge.plans.selection import select_ranks
from rankforge.plans.writes import write_version
from rankforge.session import run_folder
from rankforge.sources.tables import read_table

CLASSIFIER_FEATURES = 1024


def notes(spark: SparkSession, root: str, columns=("note_id", "body")) -> DataFrame:
    """The keeper notes table, pruned to ``columns``."""
    return read_table(spark, root, "keeper_notes", list(columns))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """(note_id, tokens) for every note."""
    return tokens_of(notes(spark, root)).select("note_id", "tokens")


def hashing_tf(spark: SparkSession, root: str, num_features: int = 262_144) -> DataFrame:
    """(note_id, bucket, tf): per note, the count of its tokens hashed to each bucket."""
    counted = hashed_counts(tokens_of(notes(spark, root)), num_features=num_features)
    return vector_entries(counted, "tf", ["note_id"])


def note_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """(note_id, size, indices, values): each note as a sparse vector of 1,024 hashed term counts."""
    counted = hashed_counts(tokens_of(notes(spark, root)), num_features=CLASSIFIER_FEATURES)
    return vector_struct(counted, "tf", ["note_id"])


def resolve_labels(labels: DataFrame) -> DataFrame:
    """(note_id, mood, n_labels, conflict): one row per note with a non-null mood label."""
    rows = labels.where(F.col("mood").isNotNull())
    out = rows.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("n_labels"), F.min("mood").alias("lo"), F.max("mood").alias("hi")
    )
    conflict = F.col("lo") != F.col("hi")
    return out.select("note_id", F.when(~conflict, F.col("lo")).alias("mood"), "n_labels", conflict.alias("conflict"))


def resolve_note_labels(spark: SparkSession, root: str) -> DataFrame:
    """(note_id, mood, n_labels, conflict): one agreed mood per labelled note, or a conflict flag."""
    return resolve_labels(read_table(spark, root, "note_labels", ["note_id", "mood"]))


def training_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes of keeper_notes with one agreed mood: (note_id, body, mood)."""
    moods = resolve_note_labels(spark, root).where(~F.col("conflict")).select("note_id", "mood")
    return notes(spark, root).join(moods, "note_id")


def mood_pipeline(num_features: int = CLASSIFIER_FEATURES) -> Pipeline:
    """Tokenize, hash to ``num_features``, fit Bernoulli naive Bayes on ``mood`` as wide as the vectors are."""
    return Pipeline(
        stages=[
            NoteTokenizer(inputCol="body", outputCol="tokens"),
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
            BernoulliNaiveBayes(labelCol="mood", featuresCol="features"),
        ]
    )


def fit_mood_classifier(spark: SparkSession, root: str) -> PipelineModel:
    """The mood pipeline (tokenizer, 1,024-bucket hashing, naive Bayes) fitted on the notes with an agreed mood."""
    return mood_pipeline().fit(training_notes(spark, root))


def note_classifier_train(spark: SparkSession, root: str) -> DataFrame:
    """(label, feature, log_prior, log_p, log_q): the fitted mood model's parameters."""
    model = fit_mood_classifier(spark, root)
    return model.stages[-1].parameters(spark)


def predict_moods(model: PipelineModel, notes_df: DataFrame) -> DataFrame:
    """(note_id, raw_prediction, prediction) for the given notes."""
    return plain_predictions(model.transform(notes_df), "note_id")


def note_classifier_predict(spark: SparkSession, root: str) -> DataFrame:
    """Mood scores and prediction for every note, labelled or not."""
    return predict_moods(fit_mood_classifier(spark, root), notes(spark, root))


def note_classifier_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """(mood, n, n_correct): per mood, training notes and those predicted correctly."""
    model = fit_mood_classifier(spark, root)
    scored = model.transform(training_notes(spark, root))
    return scored.groupBy("mood").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("mood")).alias("n_correct")
    )


def id_digit(note_id: str = "note_id") -> Column:
    """A number from 0 to 15 that depends on the id alone, to split notes the same way every time."""
    return F.conv(F.substring(F.md5(F.col(note_id).cast("string").cast("binary")), 1, 1), 16, 10).cast("int")


def note_classifier_holdout(spark: SparkSession, root: str) -> DataFrame:
    """(split, n, n_correct, accuracy): the mood classifier on notes it was trained on and on others.

    Three sixteenths of the labelled notes are held out.
    """
    labelled = training_notes(spark, root).withColumn("split", F.when(id_digit() < 3, "holdout").otherwise("train"))
    model = mood_pipeline().fit(labelled.where("split = 'train'"))
    return _accuracy(model.transform(labelled), "split")


def _accuracy(scored: DataFrame, *keys: str) -> DataFrame:
    counted = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("mood")).alias("n_correct")
    )
    return counted.withColumn("accuracy", F.col("n_correct") / F.nullif(F.col("n"), F.lit(0)))


# Numbers of hash buckets to choose from, and the folds that judge them.
CANDIDATE_FEATURES = [64, 256, 1024, 4096, 262_144]
FOLDS = 4


def compare_widths(spark: SparkSession, root: str, candidates=CANDIDATE_FEATURES) -> DataFrame:
    """(num_features, n, n_correct, accuracy, chosen): cross-validated accuracy of each number of buckets.

    Every note is predicted by a model that has not seen its fold. The most accurate candidate is
    chosen, the smallest on ties.
    """
    labelled = tokens_of(training_notes(spark, root)).select("mood", "tokens", (id_digit() % FOLDS).alias("fold"))
    labelled = materialize(labelled, "labelled-notes")
    results = []
    for width in candidates:
        hashed = hashed_counts(labelled, out="features", num_features=width).drop("tokens")
        scored = held_out_predictions(hashed, "fold", FOLDS, label="mood")
        results.append(_accuracy(scored.withColumn("num_features", F.lit(width)), "num_features"))
    table = materialize(reduce(DataFrame.union, results), "accuracies")
    best = table.orderBy(F.desc("n_correct"), "num_features").first()
    return table.withColumn("chosen", F.col("num_features") == F.lit(best["num_features"] if best else None))


def suspect_labels(labelled: DataFrame, num_features: int = CLASSIFIER_FEATURES) -> DataFrame:
    """(note_id, mood, suggested_mood, margin) of the notes whose ``mood`` a model finds unlikely.

    ``labelled`` has note_id, body and mood. The model of a note has not seen its fold, so a wrong
    label cannot confirm itself. ``margin`` is how far the suggested mood scores above the label; it is
    infinite where no other fold has that label. Notes without labelled ones in other folds are left out.
    """
    tokens = tokens_of(labelled).select("note_id", "mood", "tokens", (id_digit() % FOLDS).alias("fold"))
    hashed = materialize(hashed_counts(tokens, out="features", num_features=num_features).drop("tokens"), "labelled-notes")
    if hashed.isEmpty():
        return hashed.select("note_id", "mood", F.col("mood").alias("suggested_mood"), F.lit(0.0).alias("margin"))
    scored = plain_predictions(held_out_predictions(hashed, "fold", FOLDS, label="mood"), "note_id", "mood")
    scores = F.col("raw_prediction")
    margin = F.array_max(scores) - F.coalesce(F.get(scores, F.col("mood")), F.lit(float("-inf")))
    wrong = scored.where(F.col("prediction") != F.col("mood"))
    return wrong.select("note_id", "mood", F.col("prediction").alias("suggested_mood"), margin.alias("margin"))


def suspect_note_labels(spark: SparkSession, root: str) -> DataFrame:
    """Mood labels that are probably wrong, to be checked before the classifier is trained on them."""
    return suspect_labels(training_notes(spark, root))


def note_classifier_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Choose the number of hash buckets, refit with it, save the model and predict every note with it.

    Returns the comparison of :func:`compare_widths`. The model and the predictions are written below
    ``spark.checkpoint.dir``; use :func:`refit_and_predict` to write them elsewhere.
    """
    compared = compare_widths(spark, root)
    chosen = compared.where("chosen").first()["num_features"]
    folder = run_folder(spark, "mood-classifier")
    refit_and_predict(spark, root, chosen, f"{folder}/model", f"{folder}/predictions")
    return compared


def refit_and_predict(spark: SparkSession, root: str, num_features: int, model: str, predictions: str) -> None:
    """Fit on all labelled notes, save the whole pipeline in ``model``, load it and write ``predictions``."""
    mood_pipeline(num_features).fit(training_notes(spark, root)).save(model)
    write_version(predict_moods(PipelineModel.load(model), notes(spark, root)), predictions)


def _note_tokens(spark: SparkSession, root: str, columns=("note_id", "body")) -> DataFrame:
    return tokens_of(notes(spark, root, columns))


def note_term_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """(token, n_occurrences, n_notes) over the non-empty tokens of all notes."""
    toks = _note_tokens(spark, root).select("note_id", F.explode(non_empty(F.col("tokens"))).alias("token"))
    per_note = toks.groupBy("token", "note_id").agg(F.count(F.lit(1)).alias("k"))
    return per_note.groupBy("token").agg(
        F.sum("k").cast("long").alias("n_occurrences"), F.count(F.lit(1)).alias("n_notes")
    )


def top_terms_per_mood(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """(mood, rank, token, n_notes): the ``k`` tokens in the most notes of each agreed mood."""
    labelled = tokens_of(training_notes(spark, root))
    distinct_tokens = labelled.select("mood", F.explode(F.array_distinct(non_empty(F.col("tokens")))).alias("token"))
    counts = distinct_tokens.groupBy("mood", "token").agg(F.count(F.lit(1)).alias("n_notes"))
    top = top_k_rows(counts, ["mood"], [F.col("n_notes").desc(), F.col("token").asc()], k)
    return top.select("mood", F.col("rank").cast("int").alias("rank"), "token", "n_notes")


def note_length_rank_statistics(spark: SparkSession, root: str, ranks=(1, 2, 10, 100)) -> DataFrame:
    """(lang, rank, n_tokens): the n-th longest note per language by non-empty token count."""
    toks = _note_tokens(spark, root, ("note_id", "lang", "body")).where(F.col("lang").isNotNull())
    lengths = toks.select("lang", F.size(non_empty(F.col("tokens"))).cast("double").alias("value"))
    stats = select_ranks(lengths, ["lang"], list(ranks), ascending=False)
    return stats.select("lang", "rank", F.col("value").cast("long").alias("n_tokens"))
