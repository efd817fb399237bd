"""End-to-end job tests on the sample tables, covering result rows, holdout metrics and output files."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from foldline import cli
from foldline.models.boosting import BoostSettings
from foldline.plans.fertilizer import recommendation
from foldline.streaming import sql as streaming_sql
from tests.comparing import run_sql


def report(output_dir, name):
    return json.loads((output_dir / f"{name}.json").read_text())


def read_exported_csv(output_dir):
    return pd.concat(pd.read_csv(file) for file in sorted(output_dir.glob("*.csv")))


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def auc(labels, scores):
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.fixture(scope="module")
def readings(data_dir):
    """Return the readings with a column for each zone's mean load before the test period."""
    pdf = run_sql(streaming_sql.CURRENT_SERIES, data_dir).to_pandas()
    return pdf.assign(
        zone_mean=pdf.zone_id.map(
            pdf[pdf.ts < "2015"].groupby("zone_id").load_mw.mean()
        )
    )


@pytest.fixture(scope="module")
def loans(data_dir):
    return pd.read_parquet(f"{data_dir}/loans.parquet")


def test_fertilizer_recommendation(spark, data_dir, tmp_path):
    fast_settings = BoostSettings(
        rounds=8, patience=3, learning_rate=0.7, max_depth=4, min_leaf_rows=10
    )
    result_df = recommendation.run_recommendation(
        spark, data_dir, str(tmp_path), settings=fast_settings
    )
    scored = result_df.toPandas().merge(
        pd.read_parquet(f"{data_dir}/fertilizer.parquet")
    )
    class_names = sorted(scored.fertilizer_name.dropna().unique())
    val = scored[scored.subset == "val"]
    assert (
        val.fertilizer_name.value_counts() - 0.2 * scored.fertilizer_name.value_counts()
    ).abs().max() < 0.5
    top3_indices = np.argsort(-np.stack(scored.probabilities), kind="stable")[:, :3]
    assert scored.top3.tolist() == [
        " ".join(class_names[i] for i in indices) for indices in top3_indices
    ]
    labels_and_predictions = zip(val.fertilizer_name, val.top3.str.split())
    map_at_3 = np.mean(
        [
            1 / (top3.index(label) + 1) if label in top3 else 0
            for label, top3 in labels_and_predictions
        ]
    )
    assert pytest.approx(map_at_3) == report(tmp_path, "validation")["map_at_3"] > 0.5
    assert (
        read_exported_csv(tmp_path / "submission")["Fertilizer Name"].count()
        == (scored.origin == "test").sum()
    )


def test_cli_runs_job(spark, tiny_dir, tmp_path):
    cli.main(["review-export", tiny_dir, str(tmp_path), "--set", "single_file=true"])
    assert list(read_exported_csv(tmp_path / "reviews")) == [
        "id",
        "product_id",
        "score",
        "review_text",
    ]
