"""Tests for custom scorers and transformer model files. All review texts here are synthetic."""

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from foldline.models.transformer import build_transformer_scorer
from foldline.operators.scoring import RowScorer, ScoringError, apply_row_scorer
from foldline.plans.reviews import sentiment
from tests import onnx_graphs
from tests.comparing import assert_rows

EMBEDDINGS = {
    "[UNK]": [0.0, 0.25, 0.0],
    "good": [0.0, 0.0, 1.0],
    "bad": [1.0, 0.0, 0.0],
}


@pytest.fixture(scope="module")
def model_files(tmp_path_factory):
    """Write a tokenizer and an ONNX model that sums unmasked token embeddings, and return their paths."""
    model_dir = tmp_path_factory.mktemp("transformer")
    tokenizer = Tokenizer(
        models.WordLevel(
            {token: token_id for token_id, token in enumerate(EMBEDDINGS)}, "[UNK]"
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    nodes = [
        onnx_graphs.make_node("x", "Gather", "table", "input_ids"),
        onnx_graphs.make_node("mask", "Cast", "attention_mask", to=onnx_graphs.FLOAT),
        onnx_graphs.make_node("logits", "Einsum", "x", "mask", equation="btd,bt->bd"),
    ]
    inputs = dict.fromkeys(("input_ids", "attention_mask"), onnx_graphs.INT64)
    (model_dir / "net.onnx").write_bytes(
        onnx_graphs.model(
            inputs, {"table": np.array([*EMBEDDINGS.values()])}, nodes, "logits"
        )
    )
    return {
        "model_path": str(model_dir / "net.onnx"),
        "tokenizer_path": str(model_dir / "tokenizer.json"),
    }


def probabilities(*tokens):
    exp_logits = np.exp(np.sum([EMBEDDINGS[token] for token in tokens], axis=0))
    return exp_logits / exp_logits.sum()


def test_row_failure_does_not_fail_batch(spark):
    inverse_scorer = RowScorer(
        lambda: lambda values: [(1 / (value % 50),) for value in values],
        "inverse double",
        batch_size=16,
    )
    result_df = apply_row_scorer(
        spark.range(100, numPartitions=2), "id", inverse_scorer
    )
    expected_error = repr(ZeroDivisionError("division by zero"))
    assert_rows(
        result_df,
        [
            (i, 1 / (i % 50), None) if i % 50 else (i, None, expected_error)
            for i in range(100)
        ],
    )


@pytest.mark.parametrize("split_long", [False, True])
def test_long_texts_are_rejected_or_scored_in_chunks(
    spark, table, model_files, split_long
):
    texts_df = table(
        "text string", ["good", "bad bad soup", "good good bad bad bad", " ", None]
    ).coalesce(1)
    scorer = build_transformer_scorer(
        spark, **model_files, columns="abc", max_tokens=3, split_long=split_long
    )
    weighted_mean = (
        3 * probabilities("good", "good", "bad") + 2 * probabilities("bad", "bad")
    ) / 5
    expected = [
        (*probabilities("good"), None),
        (*probabilities("bad", "bad", "[UNK]"), None),
    ]
    expected += [(None, None, None, "no_text")] * 2 + [
        (*weighted_mean, None) if split_long else (None, None, None, "too_long")
    ]
    assert_rows(apply_row_scorer(texts_df, "text", scorer).drop("text"), expected)


def test_transformer_job_preserves_all_reviews(spark, odd_dir, model_files):
    reviews = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    scored = reviews.merge(
        sentiment.transformer_sentiment(spark, odd_dir, **model_files).toPandas(),
        validate="1:1",
    )
    assert (
        len(scored) == len(reviews)
        and (scored.label.isna() == scored.error.notna()).all()
    )
    labels = dict(zip(scored.review_text, scored.label))
    assert (labels["bad"], labels["NA"], labels["good " * 513]) == (
        "negative",
        "neutral",
        "positive",
    )


def test_default_transformer_sentiment_correlates_with_ratings(spark, data_dir):
    reviews = pd.read_parquet(f"{data_dir}/reviews.parquet")
    scored = (
        sentiment.transformer_sentiment(spark, data_dir)
        .toPandas()
        .merge(reviews, validate="1:1")
    )
    assert len(scored) == len(reviews) and set(scored.error.dropna()) == {"no_text"}
    mean_p_positive = scored.groupby("score").p_positive.mean()
    assert mean_p_positive[5] > mean_p_positive[1] + 0.2


def test_scoring_job_accepts_custom_model(spark, odd_dir, tmp_path):
    def score_batch(texts):
        if any(len(text) > 20 for text in texts):
            raise ScoringError("too_long")
        return [(0.25, 0.25, 0.5)] * len(texts)

    model = RowScorer(
        lambda: score_batch, "model_neg double, model_neu double, model_pos double"
    )
    scored = sentiment.run_sentiment_scoring(
        spark, odd_dir, str(tmp_path), model=model
    ).toPandas()
    should_fail = ~(scored.review_text.str.len() <= 20)
    assert (scored.error.notna() == should_fail).all()
    assert (
        scored[list(sentiment.SCORE_COLUMNS)]
        .isna()
        .eq(should_fail, axis=0)
        .all(axis=None)
    )
    assert sorted(pd.read_parquet(tmp_path / "errors").review_id) == sorted(
        scored.review_id[should_fail]
    )
    assert (
        sentiment.model_sentiment(spark, odd_dir, model).count() == (~should_fail).sum()
    )
