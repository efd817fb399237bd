"""Review sentiment scoring with a lexicon and a pretrained model, and analysis by star rating."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.models.transformer import build_transformer_scorer, with_top_label
from foldline.operators.joins import lookup_join
from foldline.operators.ordering import argmax_row
from foldline.operators.profile import group_means_ci, pairwise_histograms
from foldline.operators.scoring import (
    RowScorer,
    apply_row_scorer,
    nullify_failed_scores,
)
from foldline.operators.sentiment import (
    LEXICON_SCORES,
    MODEL_LABELS,
    MODEL_SCORES,
    LexiconScorer,
    TokenModelScorer,
    score_tokens,
)
from foldline.operators.shaping import attach_column_names, unpivot_columns
from foldline.plans.reviews.corpus import KEY, TEXT, read_reviews
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table

SCORE_COLUMNS = (*LEXICON_SCORES, *MODEL_SCORES)


def load_lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """Build a scorer from the ``lexicon`` table."""
    return LexiconScorer(read_table(spark, data_dir, "lexicon"))


def load_model_scorer(spark: SparkSession, data_dir: str) -> TokenModelScorer:
    """Load the sentiment model from the ``model_weights`` table."""
    return TokenModelScorer(read_table(spark, data_dir, "model_weights"))


def score_reviews(
    reviews: DataFrame,
    lexicon: LexiconScorer,
    model: TokenModelScorer | RowScorer,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the key, ``keep_cols``, all seven scores and ``error``. Scores are null for failed reviews.

    A ``RowScorer`` must declare the columns ``model_neg``, ``model_neu`` and ``model_pos``.
    """
    if isinstance(model, RowScorer):
        scored = score_tokens(
            apply_row_scorer(reviews, TEXT, model),
            KEY,
            TEXT,
            [lexicon],
            [*keep_cols, *MODEL_SCORES, "error"],
        )
    else:
        scored = score_tokens(reviews, KEY, TEXT, [lexicon, model], keep_cols)
    return nullify_failed_scores(scored, SCORE_COLUMNS).select(
        KEY, *keep_cols, *SCORE_COLUMNS, "error"
    )


def get_failed_reviews(scored: DataFrame) -> DataFrame:
    """Return the ID and error for each review that could not be scored."""
    return scored.filter(F.col("error").isNotNull()).select(KEY, "error")


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rated = read_reviews(spark, data_dir).filter(F.col("score").isNotNull())
    scored = score_reviews(
        rated,
        load_lexicon_scorer(spark, data_dir),
        load_model_scorer(spark, data_dir),
        ["score"],
    )
    return scored.filter(F.col("error").isNull())


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each review's negative, neutral and positive proportions and compound score using the lexicon."""
    return score_tokens(
        read_reviews(spark, data_dir), KEY, TEXT, [load_lexicon_scorer(spark, data_dir)]
    )


def model_sentiment(
    spark: SparkSession, data_dir: str, scorer: RowScorer | None = None
) -> DataFrame:
    """Return the class probabilities, predicted label and confidence for each successfully scored review.

    A custom ``scorer`` declares its own output columns.
    """
    reviews = read_reviews(spark, data_dir).select(KEY, TEXT)
    if scorer is None:
        scored = score_tokens(reviews, KEY, TEXT, [load_model_scorer(spark, data_dir)])
    else:
        scored = apply_row_scorer(reviews, TEXT, scorer)
    return scored.filter(F.col("error").isNull()).drop(TEXT, "error")


def transformer_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
    tokenizer_path: str | None = None,
    labels: Sequence[str] = MODEL_LABELS,
) -> DataFrame:
    """Score reviews with a transformer, returning ``p_LABEL`` per class, ``label``, ``confidence`` and ``error``.

    The model and tokenizer default to the files under ``sentiment/`` in ``model_files``. Reviews that exceed the
    model's context window are split into chunks rather than truncated. Writes the ``scores`` table.
    """
    if bool(model_path) != bool(tokenizer_path):
        raise ValueError("Name both the model and its tokenizer, or neither.")
    columns = [f"p_{label}" for label in labels]
    model_files = None if model_path else read_table(spark, data_dir, "model_files")
    paths = (
        model_path or "sentiment/model.onnx",
        tokenizer_path or "sentiment/tokenizer.json",
    )
    scorer = build_transformer_scorer(
        spark, *paths, columns, split_long=True, collection=model_files
    )
    scored = with_top_label(
        apply_row_scorer(read_reviews(spark, data_dir).select(KEY, TEXT), TEXT, scorer),
        columns,
        labels,
    )
    return OutputFolder(spark, output_dir).table(
        "scores", scored.select(KEY, *columns, "label", "confidence", "error")
    )


def run_sentiment_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    lexicon: LexiconScorer | None = None,
    model: TokenModelScorer | RowScorer | None = None,
) -> DataFrame:
    """Return each review with its lexicon and model scores, or an ``error`` if model scoring failed.

    Both scorers are loaded from the input tables by default. Writes all rows to ``scored_reviews`` and the
    failures to ``errors``.
    """
    outputs = OutputFolder(spark, output_dir)
    reviews = read_reviews(spark, input_dir, verify=True)
    scorers = lexicon or load_lexicon_scorer(
        spark, input_dir
    ), model or load_model_scorer(spark, input_dir)
    scored = outputs.table(
        "scored_reviews", score_reviews(reviews, *scorers, reviews.drop(KEY).columns)
    )
    outputs.table("errors", get_failed_reviews(scored))
    return scored


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviews and mean lexicon scores per star rating, with 95% confidence intervals."""
    rated = read_reviews(spark, data_dir).filter(F.col("score").isNotNull())
    scored = score_tokens(
        rated, KEY, TEXT, [load_lexicon_scorer(spark, data_dir)], ["score"]
    )
    return group_means_ci(scored, ["score"], LEXICON_SCORES)


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise histograms of the six class scores per rating to show where the scorers disagree."""
    measures = [name for name in SCORE_COLUMNS if name != "lex_compound"]
    return pairwise_histograms(_read_valid_scores(spark, data_dir), measures, ["score"])


def extreme_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most positive and most negative review per rating and scorer, joining text only for those rows."""
    measures = ("lex_pos", "lex_neg", "model_pos", "model_neg")
    unpivoted = unpivot_columns(
        _read_valid_scores(spark, data_dir), measures, ["score", KEY]
    )
    rounded = unpivoted.withColumn("measure_value", F.round("value", 9))
    top_reviews = attach_column_names(
        argmax_row(rounded, "measure_value", KEY, ["score", "column_no"]),
        measures,
        "measure",
    )
    # A review can rank first on all four measures, so aggregate to one row per join key.
    measures_by_review = top_reviews.groupBy(KEY).agg(
        F.collect_list(F.struct("measure", "measure_value")).alias("titles")
    )
    joined = lookup_join(
        read_table(spark, data_dir, "reviews"), measures_by_review, [KEY], how="inner"
    ).select("*", F.inline("titles"))
    return joined.select("score", "measure", KEY, "measure_value", TEXT)
