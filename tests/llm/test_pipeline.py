"""End-to-end tests for the five-stage pipeline, and query plan checks for UDF-free operators."""

import pandas as pd
import pytest

import corpus_pipeline
from foldline.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, abusive, prose
from tests.llm.test_packing import assert_contiguous, encode_texts

# Dummy credential for testing redaction.
FAKE_SECRET = "password=made-up-0123"


def write_corpus(output_dir, texts, toxic_labels):
    docs = pd.DataFrame(
        {"doc_id": range(len(texts)), "text": pd.Series(texts, dtype="string")}
    )
    docs = docs.assign(
        source=docs.doc_id.mod(3).map({0: "a", 1: "b"}).astype("string"),
        n_chars=docs.text.str.len(),
    )
    docs = docs.assign(**dict.fromkeys(CONFLICTING_COLUMN_NAMES, 1))
    pd.concat([docs, docs[1:3]]).to_parquet(
        output_dir / "documents.parquet", index=False
    )
    labels = pd.DataFrame(
        {
            "doc_id": range(len(toxic_labels)),
            "quality": 1,
            "toxic": pd.Series(toxic_labels, dtype="int32"),
        }
    )
    labels.to_parquet(output_dir / "labels.parquet")
    return list(docs)


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = [(prose if i % 5 else abusive)(i, 60 + i % 100) for i in range(300)]
    texts += [
        texts[1].encode().upper().decode(),
        f"{texts[2]} more",
        f"{prose(400, 50)} {FAKE_SECRET}",
        *EDGE_CASE_TEXTS,
    ]
    columns = write_corpus(tmp_path, texts, [i % 5 == 0 for i in range(200)])
    packed = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    non_toxic, deduplicated, redacted, mixed = (
        pd.read_parquet(tmp_path / "out" / name) for name in stage_names[:-1]
    )
    assert all(
        list(stage) == columns for stage in (non_toxic, deduplicated, redacted, mixed)
    )
    assert set(non_toxic.doc_id) == {i for i in range(len(texts)) if i % 5 or i >= 300}
    assert sorted(deduplicated.doc_id) == sorted(set(non_toxic.doc_id) - {300, 301})
    changed = redacted[
        redacted.text.fillna("")
        != redacted.doc_id.map(dict(enumerate(texts))).fillna("")
    ]
    assert changed.text.tolist() == [f"{prose(400, 50)} password=[REDACTED]"] and len(
        redacted
    ) == len(deduplicated)
    assert (redacted.n_chars.fillna(0) == redacted.text.str.len().fillna(0)).all()
    assert set(mixed.doc_id.value_counts()) == {1, 2} and set(mixed.text) <= set(
        redacted.text
    )
    token_counts = (
        mixed.assign(n=[len(ids) for ids in encode_texts(mixed.text)])
        .groupby("doc_id")
        .n.sum()
    )
    assert packed.groupby("doc_id").length.sum().to_dict() == token_counts.to_dict()
    assert_contiguous(packed, 2048)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.quality_verdicts,
        lambda spark, data_dir: queries.compute_chat_digests(
            spark.read.parquet(f"{data_dir}/conversations.parquet")
        ),
    ],
)
def test_plan_has_no_python_udfs(spark, tiny_dir, capsys, query):
    query(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not any(
        node in plan for node in ("Python", "Arrow", "Pandas")
    )
