"""Tests for the ordinal quality model and toxicity classifier chain on held-out documents. All texts are synthetic."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from foldline.llm import queries, toxicity
from foldline.llm.fitting import SampleLimits, minimize_lbfgs
from foldline.llm.quality_classifier import OrdinalQualityModel
from foldline.llm.toxicity import ClassifierChain
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, abusive, junk, prose, replace_words


@pytest.fixture(scope="module")
def half_labelled(large_dir, tmp_path_factory):
    """Return a data directory with labels for even IDs only, and the held-out labels for odd IDs."""
    train_dir = tmp_path_factory.mktemp("half")
    labels = pd.read_parquet(f"{large_dir}/labels.parquet")
    docs = pd.read_parquet(f"{large_dir}/documents.parquet")
    docs[docs.doc_id.isin(labels.doc_id)].to_parquet(train_dir / "documents.parquet")
    labels[labels.doc_id % 2 == 0].to_parquet(train_dir / "labels.parquet")
    return str(train_dir), labels[labels.doc_id % 2 == 1]


def test_quality_model_generalizes_to_held_out_documents(spark, half_labelled):
    predictions = (
        queries.quality_grades(spark, half_labelled[0])
        .toPandas()
        .merge(half_labelled[1])
    )
    keep_rate = predictions.groupby("quality").kept.mean()
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.1


def test_toxicity_model_generalizes_to_held_out_documents(spark, half_labelled):
    predictions = (
        queries.toxicity_scores(spark, half_labelled[0])
        .toPandas()
        .merge(half_labelled[1])
    )
    rejection_rate = predictions.groupby("toxic").rejected.mean()
    assert rejection_rate[1] > 0.9 and rejection_rate[0] < 0.005


def test_ordinal_model_predicts_grades_from_single_score(table, docs_of):
    texts = [
        f"{prose(i, 30 * (i % 4))} {junk(i, 90 - 30 * (i % 4))}" for i in range(400)
    ]
    docs = docs_of([*texts, *EDGE_CASE_TEXTS, prose(0, 50_000)])
    edge_case_ratings = [(1, 1), (201, None), (202, 9), (None, 0)]
    ratings = table(
        "doc_id long, grade int", [(i, i % 4) for i in range(200)] + edge_case_ratings
    )
    model = OrdinalQualityModel.fit(docs.union(docs), ratings, 4)
    predictions = model.score(docs, min_grade=2).toPandas().set_index("doc_id")
    held_out = predictions.loc[range(200, 400)]
    assert (np.diff(model.thresholds) > 0).all() and (
        held_out.expected_grade.round() == held_out.index % 4
    ).mean() > 0.95
    assert (held_out.kept == (held_out.index % 4 >= 2)).mean() > 0.95 and (
        predictions["size"] == "size"
    ).all()
    tail_probs = 1 / (
        1 + np.exp(model.thresholds - predictions.quality_score.to_numpy()[:, None])
    )
    assert_allclose(
        predictions[["expected_grade", "tail_probability"]],
        np.column_stack([tail_probs.sum(axis=1), tail_probs[:, 1]]),
    )


@pytest.fixture(scope="module")
def threats(table, docs_of):
    """Return documents and labels. Every fourth text is abusive; ``threat`` is mostly null, else equals ``insult``."""
    docs = docs_of([(prose if i % 4 else abusive)(i, 40 + i % 200) for i in range(600)])
    rows = [
        (i, int(i % 4 == 0), int(i % 4 == 0) if i < 24 else None) for i in range(400)
    ]
    return docs, table(
        "doc_id long, insult int, threat int",
        [*rows, rows[0], (None, 1, 1), (401, None, None)],
    )


def test_downstream_classifier_uses_upstream_predictions(threats, docs_of):
    docs, labels = threats
    chain = ClassifierChain.fit(docs, labels, ["insult", "threat"])
    held_out = chain.score(docs.where("doc_id >= 400"), ["threat"]).toPandas()
    assert (
        chain.links[1].dense_weights[-1] > 1
        and (held_out.rejected == (held_out.doc_id % 4 == 0)).mean() > 0.97
    )
    non_toxic_texts = [*EDGE_CASE_TEXTS, prose(1, 50_000)]
    toxic_suffix_text = prose(2, 3000) + " GRUBNIK! (snarvelon) vexworts," * 10
    accepted = chain.accepted(
        docs_of([*non_toxic_texts, toxic_suffix_text]), ["insult"]
    )
    assert accepted.columns == docs.columns
    assert_rows(
        accepted.select("doc_id"), [(doc_id,) for doc_id in range(len(non_toxic_texts))]
    )


def test_downstream_classifiers_train_on_out_of_fold_probabilities(
    table, docs_of, monkeypatch
):
    random_labels = np.random.default_rng(5).integers(2, size=300)
    fit_calls = []
    docs = docs_of([replace_words(prose(i, 200), [f"own{i}"], i) for i in range(300)])
    labels = table(
        "doc_id long, first int, second int",
        list(zip(range(300), random_labels.tolist(), random_labels.tolist())),
    )
    original_fit = toxicity.LogisticClassifier.fit

    def spy_fit(features, n_terms, y_true, *penalties):
        fit_calls.append((features, y_true))
        return original_fit(features, n_terms, y_true, *penalties)

    monkeypatch.setattr(toxicity.LogisticClassifier, "fit", spy_fit)
    chain = ClassifierChain.fit(docs, labels, ["first", "second"])
    (base_features, y_true), (chained_features, _) = fit_calls[0], fit_calls[-1]
    assert np.corrcoef(chain.links[0].predict(base_features), y_true)[0, 1] > 0.9
    assert np.corrcoef(chained_features.dense[:, -1], y_true)[0, 1] < 0.5


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_keeps_all_documents_when_labels_are_empty(table, docs_of, texts):
    docs = docs_of(texts)
    labels = table("doc_id long, grade int, toxic int", [])
    assert ClassifierChain.fit(docs, labels, ["grade", "toxic"]).accepted(
        docs, ["toxic"]
    ).count() == len(texts)
    assert OrdinalQualityModel.fit(docs, labels, 3).score(docs, 2).where(
        "kept"
    ).count() == len(texts)


def test_sample_respects_row_and_feature_limits(threats):
    docs, labels = threats
    limits = SampleLimits(max_rows=50, max_features=30)
    sample = limits.draw(docs, labels.withColumnRenamed("insult", "label"))
    assert (
        sample.count() == 50
        and len(limits.collect(sample.withColumn("features", F.lit([1, 2, 3, 4])))) == 7
    )


def test_lbfgs_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimize_lbfgs(
        lambda x: (scales @ (x - 2) ** 2, 2 * scales * (x - 2)), np.zeros(3), 60
    )
    assert_allclose(solution, 2, atol=1e-5)
