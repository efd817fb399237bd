"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, randomly reordered on every pass. A document's virtual finish time is the
cumulative size of its queue, including the document itself, divided by the source's weight. Sorting all queues by
finish time interleaves the sources in proportion to their weights throughout, so the result can be truncated at
any point. When a source is exhausted, its share is redistributed to the others.

Both running totals are computed over range partitions, so a source of any size is spread across many tasks, and
only ids and sizes are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.randomness import DEFAULT_SEED, seeded_hash
from foldline.llm.expressions import word_count
from foldline.llm.tables import join_result
from foldline.operators.joins import LookupTable, lookup_join
from foldline.operators.ordering import with_row_position, running_totals
from foldline.runtime import materialize

_DOCUMENT_KEY_COLUMNS = ["doc_id", "source"]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with nulls last."""
    ranked_sources = with_row_position(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    weight = F.get(
        F.lit([float(value) for value in weights]),
        (F.col("row_pos") % len(weights)).cast("int"),
    )
    return ranked_sources.select("source", weight.alias("weight"))


class Mixture:
    """A weighted mix of up to ``budget_share`` times the corpus size, using each document at most ``max_passes`` times.

    ``docs`` must also have a ``source`` column; null is treated as a regular source. ``weights`` has one row per
    ``source`` with its ``weight``, and sources without a positive weight are excluded. ``size`` is the document
    size expression and defaults to the word count. Documents are never truncated; those of size 0, such as null
    and empty texts, are never sampled. Rows that share ``doc_id`` and ``source`` are treated as one document with
    their sizes summed. The mix is deterministic given the rows and ``seed``, and empty input yields an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        *,
        budget_share: float = 1.0,
        max_passes: int = 1,
        size: Column | None = None,
        seed: int = DEFAULT_SEED,
    ):
        if budget_share < 0 or max_passes < 1:
            raise ValueError(
                "The budget cannot be negative, and a mix needs at least one pass."
            )
        self._docs = docs
        self._max_passes = max_passes
        self._seed = seed
        doc_size = F.coalesce(
            F.sum(word_count("text") if size is None else size), F.lit(0)
        )
        self._sizes = materialize(
            docs.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(doc_size.alias("size"))
        )
        source_stats = self._sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
        )
        clamped_weights = weights.select(
            "source",
            F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight"),
        )
        self._sources = LookupTable(
            lookup_join(
                source_stats, clamped_weights, ["source"], defaults={"weight": 0.0}
            ),
            ["source"],
            "n_docs",
        )
        self.budget = budget_share * (
            self._sources.table.agg(F.sum("source_size")).first()[0] or 0
        )

    def schedule(self) -> DataFrame:
        """Return one row per sampled copy with ``doc_id``, ``source``, ``pass_no``, ``size`` and ``start`` offset."""
        queued = (
            self._sources.attach(self._sizes)
            .filter((F.col("size") > 0) & (F.col("weight") > 0))
            .select(*_DOCUMENT_KEY_COLUMNS, "size", "weight")
            .withColumn(
                "pass_no", F.explode(F.sequence(F.lit(1), F.lit(self._max_passes)))
            )
            .withColumn("ticket", seeded_hash(self._seed, "pass_no", "doc_id"))
        )
        with_finish_times = running_totals(
            queued, ["pass_no", "ticket", "doc_id"], ["size"], ["source"]
        ).select(
            *_DOCUMENT_KEY_COLUMNS,
            "pass_no",
            "size",
            ((F.col("size_before") + F.col("size")) / F.col("weight")).alias("finish"),
        )
        scheduled = running_totals(
            with_finish_times, ["finish", "source"], ["size"]
        ).withColumnRenamed("size_before", "start")
        within_budget = scheduled.filter(F.col("start") + F.col("size") <= self.budget)
        return within_budget.select(*_DOCUMENT_KEY_COLUMNS, "pass_no", "size", "start")

    def _copies(self) -> DataFrame:
        return (
            self.schedule()
            .groupBy(*_DOCUMENT_KEY_COLUMNS)
            .agg(F.count("*").cast("int").alias("copies"))
        )

    def _target(self) -> Column:
        """Return a source's target size after the unused budget of exhausted sources is redistributed by weight."""
        available_size = F.col("source_size") * self._max_passes
        weighted_sources = self._sources.table.filter(F.col("weight") > 0).select(
            "source", "weight", available_size.alias("supply")
        )
        with_totals = running_totals(
            weighted_sources,
            [F.col("supply") / F.col("weight"), "source"],
            ["supply", "weight"],
        )
        # Assume exactly the preceding sources are exhausted. A wrong cutoff underestimates, so the maximum is correct.
        size_per_weight = F.try_divide(
            self.budget - F.col("supply_before"),
            F.col("weight_total") - F.col("weight_before"),
        )
        return F.least(
            available_size.cast("double"),
            F.col("weight")
            * (with_totals.agg(F.max(size_per_weight)).first()[0] or 0.0),
        )

    def report(self) -> DataFrame:
        """Return per-document sampling statistics.

        Each row has the document's ``size``, number of ``copies`` and total sampled size (``taken``), along with
        the ``source_size`` and ``target`` of its source.
        """
        with_copies = lookup_join(
            self._sources.attach(self._sizes),
            self._copies(),
            _DOCUMENT_KEY_COLUMNS,
            defaults={"copies": 0},
        )
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        target = self._target().alias("target")
        return with_copies.select(
            "doc_id", "size", "source_size", target, sampled_size, "source", "copies"
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows of ``docs`` with all their columns, each repeated once per sampled copy."""
        sampled = join_result(
            self._docs, self._copies(), _DOCUMENT_KEY_COLUMNS, "inner"
        )
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )
