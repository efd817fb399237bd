"""Accuracy tests for the media classifiers, using the largest sample tables so the holdout set is big enough."""

import pytest
from foldline.streaming import cards

QUALITY_THRESHOLDS = {"xray": 0.8, "card": 0.7, "bird": 0.6}


def test_streaming_card_scoring_meets_accuracy_threshold(spark, large_dir):
    scored = (
        cards.replay_card_scoring(spark, large_dir, epochs=8)
        .where("readable")
        .toPandas()
    )
    assert (
        scored.predicted == scored.file_path.str.split("/").str[-2]
    ).mean() >= QUALITY_THRESHOLDS["card"]
