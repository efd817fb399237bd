"""Classify a stream of card images using a saved model and the same preprocessing as in training."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foldline.media.backbone import Backbone
from foldline.media.classification import (
    classify_files,
    store_embeddings,
    untrained_head,
)
from foldline.models.network import Network
from foldline.models.training import train_network
from foldline.operators.encoders import class_labels
from foldline.plans.images.classifiers import CARD_TRAINING, read_backbone
from foldline.plans.images.pictures import build_preprocessing_steps
from foldline.runtime import repartition_small_scan
from foldline.sources.files import parse_class_folders
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table
from foldline.streaming.feeds import REPLAY_BATCHES, replay_as_stream, start
from foldline.streaming.sinks import append_batch


def classify_cards(files: DataFrame, network: Network, backbone: Backbone) -> DataFrame:
    """Return a ``readable`` flag for each file and, for readable files, the ``predicted`` card and ``confidence``."""
    classified = classify_files(
        files.select("file_path", "content"),
        build_preprocessing_steps("card"),
        backbone,
        network,
    )
    return classified.select(
        "file_path",
        F.col("error").isNull().alias("readable"),
        "predicted",
        "confidence",
    )


def start_card_scoring(
    files: DataFrame,
    model_path: str,
    backbone: Backbone,
    output_dir: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming file's result to ``predictions``. Unreadable files do not fail the query."""
    outputs = OutputFolder(files.sparkSession, output_dir)
    network = Network.load(files.sparkSession, model_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            classify_cards(repartition_small_scan(batch_df), network, backbone),
            outputs.path("predictions"),
            batch_id,
        )

    return start(files.writeStream.foreachBatch(process_batch), outputs, interval)


def replay_card_scoring(
    spark: SparkSession,
    data_dir: str,
    batches: int = REPLAY_BATCHES,
    epochs: int = CARD_TRAINING.epochs,
) -> DataFrame:
    """Train and save a model on the ``train/`` files, then score the rest as a stream and return the predictions."""
    outputs = OutputFolder(spark)
    files = read_table(spark, data_dir, "card_files")
    backbone = read_backbone(spark, data_dir)
    is_train = F.col("file_path").startswith("train/")
    train_df = store_embeddings(
        repartition_small_scan(parse_class_folders(files.filter(is_train))),
        build_preprocessing_steps("card"),
        backbone,
        outputs,
    )
    head = untrained_head(train_df, class_labels(train_df, "label"))
    train_network(
        head, train_df, None, replace(CARD_TRAINING, epochs=epochs)
    ).best.save(spark, outputs.path("model"))
    file_stream = replay_as_stream(files.filter(~is_train), batches)
    start_card_scoring(
        file_stream, outputs.path("model"), backbone, outputs.location
    ).awaitTermination()
    return spark.read.parquet(outputs.path("predictions")).drop("batch_id")
