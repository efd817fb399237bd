"""Tests for readers and writers using real files."""

import csv
import random
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from foldline import runtime
from foldline.plans.load.readings import ingest_series
from foldline.plans.loans import intake
from foldline.plans.loans import sql as loans_sql
from foldline.plans.reviews.corpus import export_and_reload
from foldline.sources import files, storage
from foldline.sources.csv import scan_csv, scan_time_series, write_predictions
from foldline.sources.outputs import write_table
from foldline.sources.tables import SchemaMismatchError, read_table
from tests.comparing import assert_matches_sql, assert_rows
from tests.odd_tables import build_edge_case_tables, write_tables


def write_file_tree(root: Path, entries) -> None:
    for path, content in entries:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content or b""
        )


def test_csv_schema_is_inferred_or_explicit(spark, tmp_path):
    write_file_tree(
        tmp_path,
        [
            (
                "a.csv",
                'when,mw,note\n2015-03-08 02:00:00,1.5,"say ""hi"", then go"\nsoon,,\n',
            )
        ],
    )
    assert scan_csv(spark, str(tmp_path)).dtypes == [
        ("when", "string"),
        ("mw", "double"),
        ("note", "string"),
    ]
    series_df = scan_time_series(
        spark, str(tmp_path), "when", "`when` string, mw double, note string"
    )
    assert_rows(
        series_df,
        [(datetime(2015, 3, 8, 2), 1.5, 'say "hi", then go'), (None, None, None)],
    )


def test_read_table_supports_csv(spark, tmp_path):
    write_file_tree(
        tmp_path,
        [("lexicon.csv", "term,kind,tag,weight\ngood,sentiment,valence,1.9\n")],
    )
    assert_rows(
        read_table(spark, str(tmp_path), "lexicon"),
        [("good", "sentiment", "valence", 1.9)],
    )
    with pytest.raises(FileNotFoundError, match="loans"):
        read_table(spark, str(tmp_path), "loans")


def test_schema_drift_is_rejected(spark, tmp_path):
    drifted_pdf = pd.DataFrame(
        {"reading_id": [1], "zone_id": ["north"], "load_mw": [1.0]}
    )
    drifted_pdf.to_parquet(tmp_path / "hourly_load.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="zone_id should be bigint but is string; datetime_text .* absent",
    ):
        ingest_series(spark, str(tmp_path))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random strings from characters that CSV readers treat specially.
    rng, tokens = random.Random(5), [
        *',"\\\r\n\t #\0\ufeff a\U0001f600',
        "\r\n",
        '""',
        "NA",
        "null",
    ]
    texts = tokens + [
        "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(500)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        reviews=[(i, text, "u", "p", 0, 5, text) for i, text in enumerate(texts)],
    )
    for single_file in (False, True):
        reloaded_df = export_and_reload(
            spark, input_dir, str(tmp_path), single_file=single_file
        )
        assert_rows(reloaded_df, [(i, text, 5, text) for i, text in enumerate(texts)])
    (export_path,) = (tmp_path / "reviews").glob("*.csv")
    with export_path.open(newline="", encoding="utf-8") as csv_file:
        assert sorted(row["review_text"] for row in csv.DictReader(csv_file)) == sorted(
            texts
        )


def test_write_predictions_includes_header(table, tmp_path):
    write_predictions(
        table("key int, top string", [(1, "a b")]),
        str(tmp_path),
        "key",
        {"Best Names": "top"},
        single_file=True,
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        "id,Best Names\n1,a b\n"
    ]


def test_csv_directory_input_matches_table_input(spark, odd_dir, tmp_path):
    write_file_tree(
        tmp_path / "in box" / "loan_files", build_edge_case_tables()["loan_files"]
    )
    input_dir = str(tmp_path / "in box")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 64)
    try:
        assert_matches_sql(
            intake.file_schemas(spark, input_dir), loans_sql.FILE_SCHEMAS, odd_dir
        )
        for _ in range(2):
            records_df = intake.ingest_applications(spark, input_dir, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_matches_sql(records_df, loans_sql.INGESTED_APPLICATIONS, odd_dir)
    accepted_pdf, rejected_pdf = (
        pd.read_parquet(tmp_path / name) for name in ("applications", "quarantine")
    )
    assert (
        len(accepted_pdf) + len(rejected_pdf) == records_df.count()
        and accepted_pdf.loan_id.notna().all()
    )
    assert rejected_pdf[rejected_pdf.line == '2,"open'].error.tolist() == [
        "field_count"
    ]


@pytest.mark.parametrize("foreign", ["notes.txt", "_temporary/0/part-0"])
def test_unmanaged_output_directory_is_not_overwritten(
    spark, odd_dir, tmp_path, foreign
):
    write_file_tree(tmp_path / "reviews", [(foreign, "keep me")])
    with pytest.raises(FileExistsError, match="did not write"):
        export_and_reload(spark, odd_dir, str(tmp_path))
    assert (tmp_path / "reviews" / foreign).read_text() == "keep me"


def test_retrying_interrupted_write_archives_previous_output(spark, tmp_path):
    path = str(tmp_path / "numbers")
    write_file_tree(
        Path(storage.claim_output_folder(spark, path)),
        [("_temporary/0/part-0", "half written")],
    )
    for count in (2, 3):
        assert write_table(spark.range(count), path).count() == count
    assert len(list((tmp_path / ".foldline" / "replaced").iterdir())) == 2


def test_ingest_series_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        status_counts = (
            ingest_series(spark, odd_dir, str(tmp_path))
            .toPandas()
            .status.value_counts()
        )
        series_pdf, quarantine_pdf = (
            pd.read_parquet(tmp_path / name) for name in ("series", "quarantine")
        )
        assert (
            len(series_pdf) == status_counts["ok"]
            and not series_pdf.duplicated(["zone_id", "ts"]).any()
        )
        assert (
            quarantine_pdf.reason.value_counts().to_dict()
            == status_counts[["bad_time", "bad_load"]].to_dict()
        )
    assert "2013-02-30 04:00:00" in quarantine_pdf.datetime_text.values


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "state")
    storage.write_bytes_atomic(spark, path, b"first")
    with pytest.raises(FileExistsError):
        storage.write_bytes_atomic(spark, path, b"second")
    assert storage.read_bytes(spark, path) == b"first" and storage.list_names(
        spark, str(tmp_path)
    ) == ["state"]


def test_scratch_paths_are_under_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="More than 3 classes"):
        runtime.collect_bounded(spark.range(4), 3, "classes")
