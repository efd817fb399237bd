"""Tests for computation shared across cross-validation folds."""

import pytest
from pyspark.ml.linalg import Vectors

from foldline.models import boosting

STUMP_SETTINGS = boosting.BoostSettings(rounds=1, max_depth=1)


def test_sparse_and_dense_vectors_have_equal_scores(spark):
    vectors = [
        Vectors.dense(0, 0),
        Vectors.dense(0, 3),
        Vectors.sparse(2, {}),
        Vectors.sparse(2, {1: 3}),
    ]
    train_df = spark.createDataFrame(
        list(zip([0, 1, 0, 1], vectors)), ["label", "features"]
    )
    scores = [
        row.prediction
        for row in boosting.fit_boosted_binary(train_df, STUMP_SETTINGS)
        .score(train_df)
        .collect()
    ]
    assert scores[:2] == scores[2:] and scores[0] < 0.5 < scores[1]
