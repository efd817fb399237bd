"""Tests for the size-aware Jaccard join and connected components against brute-force references."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from foldline.llm import jaccard, queries, sql
from foldline.llm.components import connected_components
from foldline.llm.jaccard import JaccardJoin
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, replace_words


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, percent):
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a]) + len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap, total - overlap)
        for a, b, overlap, total in pair_sizes
        if overlap and 100 * overlap >= percent * (total - overlap)
    ]


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b, *_ in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = (
            [low if root == high else root for root in roots] if low != high else roots
        )
    return roots


@pytest.fixture(scope="module")
def texts():
    """Return incrementally edited texts of varying length, texts sharing a long prefix, and borderline duplicates."""
    rng = random.Random(9)
    corpus = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE two three",
        "É",
        "é",
        prose(1, 20_000),
        prose(1, 19_000),
    ]
    for group_id, length in enumerate([2, 5, 8, 9, 13, 20, 40, 90, 200] * 2):
        text = prose(100 + group_id, length)
        for step in range(6):
            shortened = text.partition(" ")[2] or text
            text = rng.choice(
                [
                    text,
                    f"{text} end{step}",
                    replace_words(text, [f"new{step}"], step),
                    shortened,
                ]
            )
            corpus.append(text)
    corpus += [f"{prose(2, 60)} {prose(200 + i, i % 15)}" for i in range(40)]
    corpus += [
        replace_words(prose(3, 100), [f"own{i}"] * (1 + i % 3), i) for i in range(70)
    ]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize(
    ("width", "percent", "boundary"),
    [(5, 80, 0), (5, 80, 60), (5, 80, 10**6), (1, 50, 12)],
)
def test_similar_pairs_match_brute_force_for_any_size_boundary(
    docs_of, texts, width, percent, boundary
):
    sets = [shingles(text, width) for text in texts]
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, percent)
        if all(sets.index(sets[i]) == i for i in pair[:2])
    ]
    join = JaccardJoin(docs_of(texts), width=width, percent=percent, boundary=boundary)
    assert_rows(join.links(), expected)
    assert_rows(
        join.membership(),
        [
            (i, len(shingle_set), sets.index(shingle_set) if shingle_set else i)
            for i, shingle_set in enumerate(sets)
        ],
    )


def test_components_match_brute_force_with_small_blocks_and_no_broadcast(
    docs_of, texts, large_scale, monkeypatch
):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    sets = [shingles(text, 5) for text in texts]
    roots = find_component_roots(len(sets), brute_force_similar_pairs(sets, 80))
    assert_rows(
        JaccardJoin(docs_of(texts)).components(),
        [(i, len(shingle_set), roots[i]) for i, shingle_set in enumerate(sets)],
    )


def test_duplicate_groups_match_sql(spark, data_dir):
    assert_matches_sql(
        queries.duplicate_groups(spark, data_dir), sql.DUPLICATE_GROUPS, data_dir
    )


def test_deduplication_keeps_one_row_per_group(docs_of):
    text, other_text = prose(4, 80), prose(5, 80)
    docs = docs_of(
        [text, text, f"{text} more", "a", "b", other_text, other_text, None, None],
        ids=[1, 1, 2, 3, 3, None, 4, 5, 6],
    )
    deduplicated = JaccardJoin(docs).without_duplicates()
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [
            (1, text),
            (3, "b"),
            (None, other_text),
            (4, other_text),
            (5, None),
            (6, None),
        ],
    )


def test_empty_input_returns_no_rows(docs_of):
    assert JaccardJoin(docs_of([])).components().collect() == []


def test_connected_components_handles_long_paths_and_star_graphs(table):
    shuffled = random.Random(10).sample(range(100, 200), 100)
    edges = [*zip(range(99), range(1, 100)), *zip(shuffled, shuffled[1:]), (5, 4)]
    edges += [(299, node) for node in range(200, 300)]
    actual = connected_components(
        table("a long, b long", edges).withColumn("root", F.lit(0))
    )
    assert_rows(
        actual, [(node, node // 100 * 100) for node in range(300) if node % 100]
    )
