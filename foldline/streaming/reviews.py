"""Score a stream of reviews and incrementally update each product's mean sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldline.operators.scoring import RowScorer
from foldline.operators.sentiment import LexiconScorer, TokenModelScorer
from foldline.plans.reviews.sentiment import (
    get_failed_reviews,
    load_lexicon_scorer,
    load_model_scorer,
    score_reviews,
)
from foldline.runtime import repartition_small_scan
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table
from foldline.streaming.feeds import REPLAY_BATCHES, replay_as_stream, start
from foldline.streaming.sinks import UpsertTable, append_batch

_TOTALS_COLUMN_TYPES = {
    "n_reviews": "bigint",
    "n_failed": "bigint",
    "n_rated": "bigint",
    "compound": "double",
    "model_pos": "double",
    "stars": "bigint",
}


def _totals_table(output_dir: str) -> UpsertTable:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in ({"product_id": "string"} | _TOTALS_COLUMN_TYPES).items()
    )
    sums = [F.sum(name).alias(name) for name in _TOTALS_COLUMN_TYPES]
    return UpsertTable(f"{output_dir}/product_totals", schema, ["product_id"], sums)


def _aggregate_product_totals(scored: DataFrame) -> DataFrame:
    """Compute per-product counts and sums, which, unlike means, are additive across batches."""
    return (
        scored.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.count("error").alias("n_failed"),
            F.count("score").alias("n_rated"),
            F.sum("lex_compound").alias("compound"),
            F.sum("model_pos").alias("model_pos"),
            F.sum("score").alias("stars"),
        )
    )


def start_review_scoring(
    reviews: DataFrame,
    lexicon_scorer: LexiconScorer,
    model_scorer: TokenModelScorer | RowScorer,
    output_dir: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each review's scores to ``scored_reviews``, failures to ``errors`` and sums to ``product_totals``.

    Each batch appends only its own rows, so its cost does not grow with the size of the stored tables.
    """
    outputs = OutputFolder(reviews.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores = score_reviews(
            repartition_small_scan(batch_df),
            lexicon_scorer,
            model_scorer,
            ["product_id", "score"],
        )
        scored = append_batch(scores, outputs.path("scored_reviews"), batch_id)
        append_batch(get_failed_reviews(scored), outputs.path("errors"), batch_id)
        _totals_table(output_dir).upsert(_aggregate_product_totals(scored), batch_id)

    return start(reviews.writeStream.foreachBatch(process_batch), outputs, interval)


def read_product_sentiment(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current review counts, mean sentiment and mean rating for each product."""
    n_scored = F.col("n_reviews") - F.col("n_failed")
    totals = _totals_table(output_dir).read(spark)
    return totals.select(
        "product_id",
        "n_reviews",
        "n_failed",
        F.try_divide("compound", n_scored).alias("mean_compound"),
        F.try_divide("model_pos", n_scored).alias("mean_model_pos"),
        F.try_divide("stars", "n_rated").alias("mean_score"),
    )


def replay_review_scoring(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay all reviews through the scoring job and return the per-product sentiment."""
    output_dir = OutputFolder(spark).location
    reviews = replay_as_stream(read_table(spark, data_dir, "reviews"), batches)
    start_review_scoring(
        reviews,
        load_lexicon_scorer(spark, data_dir),
        load_model_scorer(spark, data_dir),
        output_dir,
    ).awaitTermination()
    return read_product_sentiment(spark, output_dir)
