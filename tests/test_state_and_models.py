"""Latest-state upserts, model persistence and quarantine splits on small built rows."""

import datetime as dt
import tempfile

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from rankforge.jobs import survey, traits
from rankforge.operators.dedup import latest_per_key, upsert_latest
from rankforge.operators.naive_bayes import BernoulliNaiveBayes, BernoulliNaiveBayesModel
from rankforge.operators.text_features import NoteTokenizer

COLS = ["value", "read_at", "reading_id"]


def _t(h):
    return dt.datetime(2024, 1, 1, h)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_keeps_newest_and_is_idempotent(spark):
    schema = "panda_id long, attribute string, value double, read_at timestamp, reading_id long"
    first = spark.createDataFrame([(1, "a", 1.0, _t(5), 10), (1, "b", 2.0, _t(5), 11)], schema)
    state = latest_per_key(first, ["panda_id", "attribute"], ["read_at", "reading_id"], COLS)
    # A late arrival older than the current reading, a newer one, and a tie broken by reading_id.
    late = spark.createDataFrame(
        [(1, "a", 9.0, _t(4), 99), (1, "b", 3.0, _t(6), 12), (1, "a", 4.0, _t(5), 13)], schema
    )
    once = upsert_latest(state, late, ["panda_id", "attribute"], ["read_at", "reading_id"], COLS)
    assert _rows(once) == [(1, "a", 4.0, _t(5), 13), (1, "b", 3.0, _t(6), 12)]
    twice = upsert_latest(once, late, ["panda_id", "attribute"], ["read_at", "reading_id"], COLS)
    assert _rows(twice) == _rows(once)


@pytest.fixture(scope="module")
def labelled(spark):
    # Three-feature vectors of two classes, dense and sparse forms mixed.
    rows = [
        (1, 0.0, Vectors.dense([1.0, 0.0, 0.0])),
        (2, 0.0, Vectors.sparse(3, [0, 1], [1.0, 1.0])),
        (3, 0.0, Vectors.dense([1.0, 0.0, 0.0])),
        (4, 1.0, Vectors.sparse(3, [1, 2], [1.0, 1.0])),
        (5, 1.0, Vectors.dense([0.0, 0.0, 1.0])),
    ]
    return spark.createDataFrame(rows, ["id", "label", "features"])


def test_bernoulli_scores_on_dense_and_sparse_vectors(spark, labelled):
    model = BernoulliNaiveBayes(numFeatures=3).fit(labelled)
    probe = spark.createDataFrame(
        [(1, Vectors.dense([1.0, 0.0, 0.0])), (2, Vectors.sparse(3, [1, 2], [1.0, 1.0])), (3, Vectors.sparse(3, [], []))],
        ["id", "features"],
    )
    got = {r["id"]: (r["rawPrediction"].toArray().tolist(), r["prediction"]) for r in model.transform(probe).collect()}
    assert got[1][0] == pytest.approx([-1.804411, -4.718499], abs=1e-6) and got[1][1] == 0
    assert got[2][0] == pytest.approx([-4.982464, -2.521274], abs=1e-6) and got[2][1] == 1
    assert got[3][0] == pytest.approx([-3.190705, -3.619887], abs=1e-6) and got[3][1] == 0


def test_model_save_and_load_round_trip(spark, labelled):
    model = BernoulliNaiveBayes(numFeatures=3).fit(labelled)
    path = tempfile.mkdtemp(prefix="rankforge-model-") + "/model"
    model.save(path)
    loaded = BernoulliNaiveBayesModel.load(path)
    assert loaded.log_prior.tolist() == model.log_prior.tolist()
    assert loaded.log_p.tolist() == model.log_p.tolist() and loaded.log_q.tolist() == model.log_q.tolist()


def test_width_comes_from_the_data_and_evaluators_take_the_output(spark, labelled):
    scored = BernoulliNaiveBayes().fit(labelled).transform(labelled)
    assert MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored) == 1.0
    assert BinaryClassificationEvaluator().evaluate(scored) == 1.0
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("features", VectorUDT())])
    odd = spark.createDataFrame([(1, Vectors.dense([1.0])), (2, None)], schema)
    rows = BernoulliNaiveBayes().fit(labelled).transform(odd).collect()
    assert all(r["rawPrediction"] is None and r["prediction"] is None for r in rows)


def test_fitted_pipeline_saves_and_loads(spark):
    rows = [("warm sun", 0.0), ("warm day", 0.0), ("cold rain", 1.0), (None, None)]
    texts = spark.createDataFrame(rows, "body string, label double")
    stages = [NoteTokenizer(inputCol="body", outputCol="tokens"), HashingTF(inputCol="tokens", outputCol="features", numFeatures=64)]
    fitted = Pipeline(stages=[*stages, BernoulliNaiveBayes()]).fit(texts)
    path = tempfile.mkdtemp(prefix="rankforge-model-") + "/pipeline"
    fitted.save(path)
    again = PipelineModel.load(path).transform(texts).collect()
    assert again == fitted.transform(texts).collect()


def test_fit_fails_without_training_rows(spark):
    rows = spark.createDataFrame([(1, -1.0, Vectors.dense([1.0])), (2, 0.5, Vectors.dense([0.0]))], ["id", "label", "features"])
    with pytest.raises(ValueError):
        BernoulliNaiveBayes(numFeatures=1).fit(rows)


def test_quarantines(spark, data_root):
    folder = f"{data_root}/sf0.01"
    good, bad = survey.split_bad_heights(spark, folder)
    assert dict(good.dtypes)["height_cm"] == "double"
    total = spark.read.parquet(f"{folder}/panda_scores.parquet").count()
    assert good.count() + bad.count() == total and bad.count() > 0
    q = traits.nb_quarantine(spark, folder).collect()
    assert q and all(r["reason"] for r in q)


def test_training_fails_when_no_vector_trains(spark, data_root, tmp_path):
    vectors = spark.read.parquet(f"{data_root}/sf0.001/trait_vectors.parquet")
    vectors.where("label IS NULL").write.parquet(str(tmp_path / "trait_vectors.parquet"))
    with pytest.raises(ValueError, match="no trait vector trains"):
        traits.nb_train(spark, str(tmp_path))
