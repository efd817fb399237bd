"""Tests that genetic bin packing builds valid sequences, round-trips losslessly and uses fewer bins than best fit."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldline.llm import queries
from foldline.llm.genetic import Island
from foldline.llm.packing import EvolutionSettings, assemble_sequences, pack_pieces
from foldline.llm.token_ids import tokenize_into_pieces
from foldline.llm.tokenizer_files import (
    load_tokenizer,
    read_tokenizer_json,
    tokenizer_path,
)
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

PIECES_SCHEMA = "doc_id long, piece int, length long"
# At capacity 100, best-fit decreasing uses 11 bins for these sizes; the optimum is 9.
BEST_FIT_WORST_CASE = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def encode_texts(texts, tokenizer_name=queries.PACKING_TOKENIZER):
    tokenizer = load_tokenizer(read_tokenizer_json(tokenizer_path(tokenizer_name)))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == ordered.offset + ordered.length
    ).all() and end_offsets.max() <= capacity


def test_packing_is_complete_and_near_optimal(spark, tiny_dir):
    actual = queries.packed_documents(spark, tiny_dir).toArrow()
    docs = pd.read_parquet(f"{tiny_dir}/documents.parquet")
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048].tobytes()),
        )
        for doc_id, ids in zip(docs.doc_id, encode_texts(docs.text))
        for start in range(0, len(ids), 2048)
    ]
    assert_rows(
        actual.select(["doc_id", "piece", "start", "length", "ids_crc32"]), expected
    )
    packed = actual.to_pandas()
    assert_contiguous(packed, 2048)
    assert packed.sequence_id.nunique() <= packed.length.sum() // 2048 + 2


@pytest.mark.parametrize(
    "name", [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]
)
def test_edge_case_documents_round_trip_through_packing(docs_of, large_scale, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(1, 5000),
        *(prose(i, i) for i in range(40)),
    ]
    pieces = tokenize_into_pieces(docs_of(texts), tokenizer_path(name), 64, 0)
    packed = pack_pieces(
        pieces, 64, EvolutionSettings(shard_pieces=20, epochs=2)
    ).cache()
    sequences = dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
    restored = [b""] * len(texts)
    for row in packed.orderBy("doc_id", "piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert restored == [ids.tobytes() for ids in encode_texts(texts, name)]


def test_crossover_assigns_every_item_once_within_capacity():
    island = Island(np.random.default_rng(4).integers(1, 101, 300), 100, [1])
    recipient, donor = island.founders(2)
    for _ in range(200):
        recipient, donor = donor, island.cross(recipient, donor)
        bin_loads = np.bincount(donor, island.sizes)
        assert 0 < bin_loads.min() and bin_loads.max() <= 100


def test_genetic_search_beats_best_fit_and_is_deterministic(table):
    assert (
        Island(np.array(BEST_FIT_WORST_CASE), 100, [1]).founders(1)[0].max() + 1 == 11
    )
    pieces = table(
        PIECES_SCHEMA,
        [(doc_id, 0, size) for doc_id, size in enumerate(BEST_FIT_WORST_CASE)],
    )
    settings = EvolutionSettings(generations=150)
    first, second = (
        pack_pieces(pieces.repartition(n_partitions), 100, settings).toArrow()
        for n_partitions in (1, 4)
    )
    assert_contiguous(first.to_pandas(), 100)
    assert len(first["sequence_id"].unique()) < 11 and collect_sorted_rows(
        first
    ) == collect_sorted_rows(second)


def test_each_epoch_repartitions_by_island(table, capsys):
    settings = EvolutionSettings(shard_pieces=10)
    pack_pieces(
        table(PIECES_SCHEMA, [(i, 0, 1 + i % 9) for i in range(400)]), 10, settings
    ).explain()
    partition_counts = re.findall(
        r"island#\d+, (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert (
        len(partition_counts) == settings.epochs
        and min(map(int, partition_counts)) > settings.islands
    )


def test_packs_duplicate_rows_and_preserves_conflicting_columns(table):
    pieces = table(PIECES_SCHEMA, [(1, 0, 6)] * 3 + [(None, None, 4)]).withColumns(
        {"item": F.lit("x"), "offset": F.lit("y")}
    )
    packed = pack_pieces(pieces, 10).toPandas()
    assert_contiguous(packed, 10)
    assert packed.sequence_id.nunique() == 3 and packed["item"].tolist() == ["x"] * 4
    assert pack_pieces(pieces.limit(0), 10).collect() == []


def test_piece_exceeding_capacity_raises(table):
    with pytest.raises(Exception, match="within 1 to 10"):
        pack_pieces(table(PIECES_SCHEMA, [(1, 0, 11)]), 10)
