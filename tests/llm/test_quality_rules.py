"""Tests for repetition statistics against SQL, and for the likelihood ratio against reference n-gram counts."""

import math
import random
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.llm import queries, sql
from foldline.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose

STATS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_statistics_match_sql_and_clean_documents_are_kept(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    assert_matches_sql(actual.select(STATS_COLUMNS), sql.TEXT_STATISTICS, data_dir)
    labelled = actual.to_pandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    keep_rate = labelled[~labelled.base_failed].groupby("quality").kept.mean()
    assert (
        keep_rate[1] > 0.99
        and keep_rate[0] < 0.1
        and not labelled[labelled.base_failed].kept.any()
    )


def test_statistics_match_sql_for_edge_case_texts(docs_of, tmp_path):
    rng = random.Random(6)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "A ", "\n", "<#> ", " \n"], k=length))
        for length in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        "a a a",
        "a a a a",
        "a b c a b",
        "ab c d a bc d",
    ]
    texts += [prose(1, 20_000) * 2, "x " * 30_000]
    pd.DataFrame({"doc_id": range(len(texts)), "text": texts}).to_parquet(
        tmp_path / "documents.parquet"
    )
    actual = apply_quality_rules(docs_of(texts), LikelihoodRatio((0,))).toArrow()
    assert_matches_sql(actual.select(STATS_COLUMNS), sql.TEXT_STATISTICS, str(tmp_path))
    assert (
        actual["words"].unique().to_pylist() == ["words"]
        and actual.column_names.count("kept") == 1
    )


def test_log_ratio_matches_multinomial_reference(table, docs_of, large_scale):
    texts = [(prose if i % 5 else junk)(i, 80) for i in range(150)]
    docs = docs_of([*texts, None])
    trusted_ids = [i for i in range(100) if i % 5]
    model = LikelihoodRatio.fit(
        docs, table("doc_id long", [*trusted_ids, 1, None]), buckets=64, prior=2.0
    )
    unigram_hashes = F.transform(F.split("text", " "), lambda word: F.xxhash64(word))
    bigram_hashes = F.transform(
        unigram_hashes,
        lambda word_hash, i: F.xxhash64(word_hash, F.get(unigram_hashes, i + 1)),
    )
    hashed_rows = (
        docs.select("doc_id", F.concat(unigram_hashes, bigram_hashes))
        .dropna()
        .collect()
    )
    ngrams = {
        doc_id: [value % 64 for value in hashes] for doc_id, hashes in hashed_rows
    }
    raw_counts, target_counts = (
        Counter(bucket for doc_id in doc_ids for bucket in ngrams[doc_id])
        for doc_ids in (ngrams, trusted_ids)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    log_ratios = {
        bucket: math.log((target_counts[bucket] + 2) / ((n - 1) * target_fraction + 2))
        for bucket, n in raw_counts.items()
    }
    actual = dict(
        apply_quality_rules(docs, model).select("doc_id", "log_ratio").collect()
    )
    expected = {
        doc_id: sum(map(log_ratios.get, buckets)) / len(buckets)
        for doc_id, buckets in ngrams.items()
    }
    assert actual == pytest.approx(expected | {150: 0}, abs=1e-4)


@pytest.mark.parametrize("texts", [[], [prose(1, 60), prose(1, 60), None]])
def test_only_base_rules_apply_without_trusted_documents(table, docs_of, texts):
    docs = docs_of(texts, ids=[7, 7, None])
    actual = apply_quality_rules(
        docs, LikelihoodRatio.fit(docs, table("doc_id long", []))
    )
    assert_rows(
        actual.select("doc_id", "kept"),
        [(7, True), (7, True), (None, False)][: len(texts)],
    )
