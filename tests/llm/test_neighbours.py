"""Tests for nearest-neighbour search over learned partitions against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from foldline.llm import neighbours, partitioning, queries
from foldline.llm.neighbours import PartitionIndex
from tests.comparing import assert_rows

SCHEMA = "vec_id long, embedding array<double>, rank string"


def make_clustered_vectors(n_vectors):
    rng = np.random.default_rng(1)
    return rng.normal(size=(16, 12))[rng.integers(16, size=n_vectors)] + rng.normal(
        0, 0.2, (n_vectors, 12)
    )


def test_recall_is_at_least_90_percent_with_exact_scores(spark, data_dir):
    actual = (
        queries.nearest_neighbours(spark, data_dir)
        .toPandas()
        .sort_values(["query_id", "rank"])
    )
    vectors = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    matrix = np.stack(vectors).astype(float)
    scores = pd.DataFrame(matrix @ matrix.T, vectors.index, vectors.index)
    recalls = []
    assert set(actual.query_id) == {
        vec_id for vec_id in vectors.index if vec_id % 20 == 0
    }
    for query_id, top_k in actual.groupby("query_id"):
        assert (
            top_k["rank"].tolist() == list(range(1, 21))
            and top_k.score.is_monotonic_decreasing
        )
        assert_allclose(top_k.score, scores[query_id][top_k.vec_id], atol=1e-14)
        recalls.append(
            top_k.vec_id.isin(scores[query_id].drop(query_id).nlargest(20).index).mean()
        )
    assert np.mean(recalls) >= 0.9


def test_partitions_are_balanced_with_low_edge_cut():
    graph = partitioning.build_knn_graph(
        partitioning.l2_normalize(make_clustered_vectors(1000))
    )
    partition_ids = partitioning.partition_graph(graph, 3, seed=1)
    assert (
        np.bincount(partition_ids).max() == 125
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.7
    )


def test_clustered_vectors_need_few_probes(table):
    index = PartitionIndex(
        table(
            SCHEMA,
            [
                (vec_id, vector, "")
                for vec_id, vector in enumerate(make_clustered_vectors(1200).tolist())
            ],
        )
    )
    assert (
        index.n_partitions == 32
        and index.rows.count() == 1200
        and index.probes_for(10) <= 6
    )


def test_duplicate_vectors_across_blocks_break_ties_by_id(
    table, large_scale, monkeypatch
):
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 16)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 4)
    matrix = make_clustered_vectors(150)
    matrix[::3] = 3 * matrix[0]
    index = PartitionIndex(
        table(
            SCHEMA,
            [(vec_id, vector, "") for vec_id, vector in enumerate(matrix.tolist())],
        )
    )
    actual = index.search(index.rows.where("vec_id < 12"), 5, index.n_partitions)
    expected = []
    for query_id in range(12):
        ranked = sorted(
            (-sum(matrix[query_id] * matrix[vec_id]), vec_id)
            for vec_id in range(150)
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    assert_rows(actual.drop("partition"), expected)


@pytest.mark.parametrize("usable", [[], [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0])]])
def test_invalid_vectors_are_excluded(table, usable):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors = table(
        SCHEMA,
        [
            (*row, "")
            for row in [
                *usable,
                (None, [1.0, 1.0]),
                *enumerate(invalid_vectors, start=10),
            ]
        ],
    )
    index = PartitionIndex(vectors)
    actual = index.search(vectors.distinct(), 20, index.probes_for(20)).drop(
        "partition"
    )
    assert_rows(actual, [(1, 1, 2, 3.0), (2, 1, 1, 3.0)] if usable else [])
