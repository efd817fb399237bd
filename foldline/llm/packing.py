"""Bin packing of document pieces into bounded-length sequences, using an island-model genetic algorithm.

Pieces are sorted by length and distributed round-robin into shards of bounded size, so every shard has the
corpus's length distribution. Each shard evolves on several islands, one Spark group each. After every epoch, a
shuffle migrates each island's best packing to the next island. Only lengths and bin indices are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldline.functions.columns import quoted
from foldline.functions.randomness import DEFAULT_SEED
from foldline.llm.batches import to_list_array, lengths_to_offsets
from foldline.llm.genetic import Island
from foldline.operators.ordering import with_row_position
from foldline.runtime import materialize, choose_task_count

_POPULATION_SCHEMA = "shard long, island int, sizes array<int>, packing array<int>"
# Minimum number of islands that justifies a task, and maximum number per task.
_ISLANDS_PER_TASK = 2, 512


@dataclass(frozen=True)
class EvolutionSettings:
    """Genetic algorithm settings. Each island runs ``generations`` generations per epoch, with one offspring each."""

    shard_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 30
    seed: int = DEFAULT_SEED


def _column_to_arrays(table: pa.Table, column: str) -> list[np.ndarray]:
    return [
        cell.values.to_numpy().astype(np.int64)
        for cell in table[column]
        if cell.is_valid
    ]


def _run_epoch(
    populations: DataFrame, capacity: int, settings: EvolutionSettings, epoch: int
) -> DataFrame:
    """Evolve every island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        island = Island(
            _column_to_arrays(table, "sizes")[0],
            capacity,
            [settings.seed, shard, island_id, epoch],
        )
        parents = _column_to_arrays(table, "packing") or island.founders(
            settings.population
        )
        survivors = island.evolve(parents, settings.population, settings.generations)
        target_islands = np.array(
            [island_id] * len(survivors) + [(island_id + 1) % settings.islands],
            np.int32,
        )
        packings = np.concatenate([*survivors, survivors[0]]).astype(np.int32)
        return pa.table(
            {
                "shard": [shard] * len(target_islands),
                "island": target_islands,
                "sizes": pa.array(
                    [island.sizes.astype(np.int32)] + [None] * len(survivors),
                    pa.list_(pa.int32()),
                ),
                "packing": to_list_array(
                    packings, np.full(len(target_islands), len(island.sizes))
                ),
            }
        )

    return populations.groupBy("shard", "island").applyInArrow(
        evolve, _POPULATION_SCHEMA
    )


def _compute_placements(
    items: DataFrame, capacity: int, settings: EvolutionSettings
) -> DataFrame:
    """Compute ``sequence_id`` (the sequence's first ``item``) and ``offset`` for items numbered from 0 by ``length``."""
    n_shards = max(math.ceil(items.count() / settings.shard_pieces), 1)
    sizes = F.sort_array(F.collect_list(F.col("length").cast("int"))).alias("sizes")
    shards = items.groupBy((F.col("item") % n_shards).alias("shard")).agg(sizes)
    islands = F.explode(F.sequence(F.lit(0), F.lit(settings.islands - 1))).alias(
        "island"
    )
    populations = shards.select(
        "shard", islands, "sizes", F.lit(None).cast("array<int>").alias("packing")
    )
    # Islands are small but CPU-heavy. Spark sizes tasks by bytes, so it would put thousands of them in one task.
    n_tasks = choose_task_count(n_shards * settings.islands, *_ISLANDS_PER_TASK)
    for epoch in range(settings.epochs):
        populations = _run_epoch(
            populations.repartition(n_tasks, "shard", "island"),
            capacity,
            settings,
            epoch,
        )

    def place_items(table: pa.Table) -> pa.Table:
        island = Island(_column_to_arrays(table, "sizes")[0], capacity, [settings.seed])
        best = min(
            _column_to_arrays(table, "packing"),
            key=lambda packing: (island.cost(packing), packing.tobytes()),
        )
        order = np.argsort(best, kind="stable")
        first_idx = lengths_to_offsets(np.bincount(best))[best[order]]
        item_ids = order * n_shards + table["shard"][0].as_py()
        starts = lengths_to_offsets(island.sizes[order])[:-1]
        return pa.table(
            {
                "item": item_ids,
                "sequence_id": item_ids[first_idx],
                "offset": starts - starts[first_idx],
            }
        )

    return populations.groupBy("shard").applyInArrow(
        place_items, "item long, sequence_id long, offset long"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, settings: EvolutionSettings = EvolutionSettings()
) -> DataFrame:
    """Pack pieces into contiguous sequences of length at most ``capacity``, adding ``sequence_id`` and ``offset``.

    Requires ``doc_id``, ``piece`` and a ``length`` between 1 and ``capacity``; any other length raises an error.
    Every row, including duplicates, is placed exactly once, and empty input gives empty output. The result is
    deterministic for the same rows and seed. Existing output columns are overwritten; all others are preserved.
    """
    if (
        min(
            settings.shard_pieces,
            settings.islands,
            settings.population,
            settings.epochs,
        )
        < 1
    ):
        raise ValueError(
            "A search needs at least one piece per shard, island, packing and epoch."
        )
    is_valid_length = F.col("length").between(1, capacity)
    length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"Lengths must lie within 1 to {capacity}.")
    )
    pieces = pieces.drop("sequence_id", "offset")
    # Materialize first: sorting samples its input, which would otherwise compute the pieces twice.
    rows = materialize(
        pieces.select(F.struct("*").alias("row"), length.alias("length"))
    )
    items = with_row_position(
        rows, ["length", "row.doc_id", "row.piece"], position="item"
    )
    placed = items.join(
        _compute_placements(
            items.filter(F.col("length") < capacity), capacity, settings
        ),
        "item",
        "left",
    )
    return placed.select(
        *[f"row.{quoted(name)}" for name in pieces.columns],
        F.coalesce("sequence_id", "item").alias("sequence_id"),
        F.zeroifnull("offset").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = (
        packed.groupBy("sequence_id")
        .agg(sorted_parts)
        .select("sequence_id", ids, "parts.doc_id", "parts.offset")
    )
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")
