"""Cross-validation of the naive Bayes classifier from one count of the training rows.

A model is a table of counts, so the model without a fold is all counts less the fold's own. The
rows are counted once, whatever the number of folds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.naive_bayes import (
    MAX_MODEL_WEIGHTS,
    BernoulliNaiveBayesModel,
    sufficient_statistics,
    training_rows,
    widest_features,
)


def held_out_predictions(rows: DataFrame, fold: str, folds: int, label: str = "label", features: str = "features") -> DataFrame:
    """``rows`` with ``rawPrediction`` and ``prediction`` by a model fitted on all rows of the other folds.

    ``fold`` is a column of whole numbers from 0 to ``folds`` - 1. Only the counts of the models reach
    the driver. Where a fold holds every row that trains, its rows have no prediction.
    """
    width = widest_features(rows, label, features)
    train = training_rows(rows, label, features, width)
    counts = sufficient_statistics(train, label, features, [fold]).limit(MAX_MODEL_WEIGHTS + 1).toPandas()
    if len(counts) > MAX_MODEL_WEIGHTS:
        raise ValueError(f"more than {MAX_MODEL_WEIGHTS} counts: the models are too large to hold")
    total = counts.groupby(["label", "feature"]).n.sum()
    scored = []
    for i in range(folds):
        own = counts[counts[fold] == i].set_index(["label", "feature"]).n
        others = total.sub(own, fill_value=0)
        others, kept = others[others > 0], rows.where(F.col(fold) == i)
        if others.empty:
            scored.append(kept.withColumns({"rawPrediction": F.lit(None).cast(VectorUDT()), "prediction": F.lit(None).cast("double")}))
            continue
        model = BernoulliNaiveBayesModel.from_counts(others.rename("n").reset_index(), width)
        model._set(featuresCol=features, labelCol=label)
        scored.append(model.transform(kept))
    return reduce(DataFrame.unionByName, scored)
