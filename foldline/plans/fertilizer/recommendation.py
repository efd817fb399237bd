"""Top-3 fertilizer recommendations for each plot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.columns import index_of
from foldline.functions.scores import top_k_classes, join_top_k_labels
from foldline.models.boosting import (
    BoostSettings,
    repartition_examples,
    fit_boosted_multiclass,
    fit_with_early_stopping,
    log_loss_curve,
)
from foldline.models.inputs import FeatureEncoder
from foldline.operators.encoders import class_labels
from foldline.operators.metrics import map_at_k
from foldline.operators.shaping import union_tables
from foldline.operators.splits import stratified_split
from foldline.plans.fertilizer.plots import CATEGORIES, KEY, LABEL, MEASURES
from foldline.sources.csv import write_predictions
from foldline.sources.outputs import OutputFolder
from foldline.sources.tables import read_table

# Tuned hyperparameters for the recommender, with early stopping on validation log loss.
RECOMMENDER_PARAMS = BoostSettings(
    rounds=3000,
    patience=100,
    learning_rate=0.1,
    max_depth=20,
    min_leaf_rows=10,
    row_share=0.83,
    column_share=0.26,
)


def run_recommendation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostSettings = RECOMMENDER_PARAMS,
) -> DataFrame:
    """Train the recommender and predict class probabilities and the top 3 fertilizers for labelled and test plots.

    Holds out 20% of the labelled plots for validation. Writes the ``predictions`` table, the ``submission`` CSV
    and the ``validation`` report, which includes MAP@3 and the class names in probability array order.
    """
    outputs = OutputFolder(spark, output_dir)
    plots_df = read_table(spark, input_dir, "fertilizer", verify=True)
    labelled_df = plots_df.filter(
        (F.col("origin") == "train") & F.col(LABEL).isNotNull()
    )
    class_names = class_labels(labelled_df, LABEL)
    split_df = stratified_split(labelled_df, LABEL, KEY, test=0, val=0.2)
    is_train = F.col("subset") == "train"
    is_val = F.col("subset") == "val"
    encoder = FeatureEncoder.fit(split_df.filter(is_train), MEASURES, CATEGORIES)
    combined_df = union_tables(
        split_df,
        plots_df.filter(F.col("origin") == "test").withColumn("subset", F.lit("test")),
    )
    columns = [
        KEY,
        "origin",
        "subset",
        index_of(class_names, LABEL).alias("label"),
        encoder.features(combined_df),
    ]
    examples_df = repartition_examples(
        combined_df, [KEY], labelled_df.count() * encoder.size, *columns
    )
    model, losses = fit_with_early_stopping(
        lambda trial_settings: fit_boosted_multiclass(
            examples_df.filter(is_train), len(class_names), trial_settings
        ),
        lambda fitted_model, already_evaluated: log_loss_curve(
            fitted_model, examples_df.filter(is_val), already_evaluated
        ),
        settings,
    )
    scored_df = (
        model.score(examples_df)
        .drop("features")
        .withColumn("top3", join_top_k_labels("probabilities", class_names, 3))
    )
    predictions_df = outputs.table("predictions", scored_df)
    top3_classes = top_k_classes("probabilities", 3)
    n_val, map_at_3 = map_at_k(
        predictions_df.filter(is_val), F.array("label"), top3_classes
    ).first()
    outputs.report(
        "validation",
        n=n_val,
        map_at_3=map_at_3,
        log_loss=min(losses, default=None),
        rounds=model.rounds,
        names=class_names,
    )
    test_df = predictions_df.filter(F.col("subset") == "test")
    write_predictions(
        test_df, outputs.path("submission"), KEY, {"Fertilizer Name": "top3"}
    )
    return predictions_df.drop("label")
