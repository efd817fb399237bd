"""Exact, size-aware set similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Identical sets are deduplicated to one representative. Sets with too many unique shingles are pruned.
2. Shingles that occur in exactly the same sets are interchangeable and are merged into one weighted *element*. A
   shared passage, or the entire overlap of two near-duplicates, is therefore processed once.
3. Prefix filtering generates candidate pairs: with elements sorted by ascending frequency, similar sets must
   overlap within a short prefix of both. *Small* sets enumerate the two-shingle subsets of their prefix and join
   on those. *Large* sets, which have too many subsets, scan the inverted lists of their prefix. The size boundary
   between the two is chosen to minimize the estimated cost.
4. Candidate pairs are verified on all their elements.

No inverted list is truncated or collected into a single task. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldline.llm.batches import (
    to_list_array,
    segment_ids,
    segment_sums,
    iter_text_slices,
    configure_arrow_batch_size,
)
from foldline.llm.components import connected_components
from foldline.llm.hashing import mix64, shingle_sets
from foldline.llm.tables import join_result
from foldline.operators.joins import LookupTable, lookup_join
from foldline.runtime import materialize, run_concurrently

_FINGERPRINT_COLUMNS = ["size", "sum_1", "sum_2"]
# Approximate cost of shuffling one row, relative to scanning one inverted list entry.
_ROW_COST = 10
# Approximate number of sets on each side of a block when scanning an inverted list.
_BLOCK_SETS = 1024


def _map_shingle_sets(
    docs: DataFrame, width: int, schema: str, build_columns: Callable[..., dict]
) -> DataFrame:
    """Shingle the documents and return the columns produced by ``build_columns(ids, shingles, sizes)``."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    build_columns(
                        batch["doc_id"][row_slice],
                        *shingle_sets(batch["text"][row_slice], width),
                    )
                )

    return docs.select("doc_id", "text").mapInArrow(process_batches, schema)


def _build_fingerprint_columns(
    ids: pa.Array, shingles: np.ndarray, sizes: np.ndarray
) -> dict:
    checksums = [
        segment_sums(hashes, sizes).view(np.int64)
        for hashes in (mix64(shingles), mix64(~shingles))
    ]
    return {"doc_id": ids, **dict(zip(_FINGERPRINT_COLUMNS, [sizes, *checksums]))}


def _build_shingle_set_columns(
    ids: pa.Array, shingles: np.ndarray, sizes: np.ndarray
) -> dict:
    return {
        "set_id": ids,
        "size": sizes,
        "shingles": to_list_array(shingles.view(np.int64), sizes),
    }


def _distinct_pairs(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return rows.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    ).distinct()


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` percent.

    ASCII letters are lowercased, and texts of any length are compared in full. A text with fewer than ``width``
    words is a single shingle; a text that is null or has no words has no shingles and matches nothing. Rows with a
    null ``doc_id`` are excluded from matching. Rows that share a ``doc_id`` are treated as one document, using the
    lexicographically greatest text. Other columns are ignored, and empty input yields empty output. ``boundary``
    overrides the maximum size of a small set; it only affects performance, never results.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        width: int = 5,
        percent: int = 80,
        boundary: int | None = None,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must lie within 1 to 100 per cent."
            )
        configure_arrow_batch_size(docs.sparkSession)
        self._docs = docs
        self._width = width
        self._percent = percent
        self._given_boundary = boundary
        self._texts = docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        ).dropna(subset="doc_id")
        self._repeated_ids = materialize(
            self._texts.groupBy("doc_id").count().filter(F.col("count") > 1)
        )
        self._has_repeats = not self._repeated_ids.isEmpty()
        if self._has_repeats:
            self._texts = self._one_row_per_id(self._texts)
        self._members, unique_counts = run_concurrently(
            docs.sparkSession, self._find_equal_sets, self._count_own_shingles
        )
        self._sets = self._weighted_sets(unique_counts)

    def _one_row_per_id(self, docs: DataFrame) -> DataFrame:
        joined = join_result(docs, self._repeated_ids, ["doc_id"])
        is_duplicate = F.col("count").isNotNull()
        deduplicated = (
            joined.filter(is_duplicate)
            .groupBy("doc_id")
            .agg(F.max_by("row", F.struct("row.text")).alias("row"))
        )
        return (
            joined.filter(~is_duplicate)
            .select("row.*")
            .union(deduplicated.select("row.*"))
        )

    def _is_enough(self, overlap: Column) -> Column:
        """Check whether an overlap of this many shingles could meet the similarity threshold for the set."""
        return 100 * overlap >= self._percent * F.col("size")

    def _find_equal_sets(self) -> DataFrame:
        """Return each ``doc_id`` with its ``size`` and ``set_id``, the smallest id with an identical shingle set."""
        schema = "doc_id long, size long, sum_1 long, sum_2 long"
        fingerprints = materialize(
            _map_shingle_sets(
                self._texts, self._width, schema, _build_fingerprint_columns
            )
        )
        groups = fingerprints.filter(F.col("size") > 0).groupBy(*_FINGERPRINT_COLUMNS)
        duplicate_groups = groups.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        ).filter(F.col("n") > 1)
        members = lookup_join(
            fingerprints, duplicate_groups, _FINGERPRINT_COLUMNS, frequency="n"
        )
        return members.select(
            "doc_id", "size", F.coalesce("first", "doc_id").alias("set_id")
        )

    def _count_own_shingles(self) -> DataFrame:
        """Return ``n_own`` per ``set_id``: a lower bound on the number of shingles found in no other document.

        A set with more unique shingles than the threshold allows cannot match. Proving this only requires the
        shingles in a fraction of the hash range somewhat larger than the allowed fraction of unique shingles. If
        the bound is too loose to prune a set, that set simply stays in the join.
        """
        max_hash = np.uint64(min(3 * (100 - self._percent) * 2**64 // 200, 2**64 - 1))

        def build_postings(
            ids: pa.Array, shingles: np.ndarray, sizes: np.ndarray
        ) -> dict:
            is_sampled = shingles <= max_hash
            return {
                "shingle": shingles[is_sampled].view(np.int64),
                "doc_id": ids.take(segment_ids(sizes)[is_sampled]),
            }

        by_shingle = _map_shingle_sets(
            self._texts, self._width, "shingle long, doc_id long", build_postings
        ).groupBy("shingle")
        unique_shingles = by_shingle.agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("n")
        ).filter(F.col("n") == 1)
        return materialize(
            unique_shingles.groupBy("set_id").agg(F.count("*").alias("n_own"))
        )

    def _weighted_sets(self, unique_counts: DataFrame) -> DataFrame:
        """Return the candidate sets with ``set_id``, ``size`` and their shared ``elements`` by ascending frequency.

        An element's ``rest`` is the suffix sum of the weights, including its own. This is the maximum overlap with
        a set that contains none of the preceding elements.
        """
        representatives = self._members.filter(
            (F.col("doc_id") == F.col("set_id")) & (F.col("size") > 0)
        )
        candidates = representatives.join(unique_counts, "set_id", "left").filter(
            self._is_enough(F.col("size") - F.zeroifnull("n_own"))
        )
        texts = lookup_join(
            self._texts, candidates.select("doc_id"), ["doc_id"], how="inner"
        )
        sets = materialize(
            _map_shingle_sets(
                texts,
                self._width,
                "set_id long, size long, shingles array<long>",
                _build_shingle_set_columns,
            )
        )
        postings = sets.select("set_id", "size", F.explode("shingles").alias("element"))

        # Fingerprint each inverted list with two sums of 32-bit hashes to avoid collecting its set ids.
        set_hash = F.xxhash64("set_id")
        list_fingerprints = postings.groupBy("element").agg(
            F.count("*").alias("frequency"),
            F.sum(F.shiftright(set_hash, 32)).alias("sum_1"),
            F.sum(F.shiftright(F.shiftleft(set_hash, 32), 32)).alias("sum_2"),
        )
        by_fingerprint = list_fingerprints.filter(F.col("frequency") > 1).groupBy(
            "frequency", "sum_1", "sum_2"
        )
        elements = by_fingerprint.agg(
            F.min("element").alias("element"), F.count("*").alias("weight")
        ).drop("sum_1", "sum_2")
        shared_postings = lookup_join(
            postings, elements, ["element"], how="inner", frequency="frequency"
        )

        suffix_window = Window.partitionBy("set_id").orderBy(
            F.desc("frequency"), F.desc("element")
        )
        with_suffix_sums = shared_postings.withColumn(
            "rest",
            F.sum("weight").over(
                suffix_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        sorted_elements = F.sort_array(
            F.collect_list(F.struct("frequency", "element", "weight", "rest"))
        )
        weighted_sets = with_suffix_sums.groupBy("set_id", "size").agg(
            sorted_elements.alias("elements")
        )
        return materialize(
            weighted_sets.filter(self._is_enough(F.col("elements")[0]["rest"]))
        )

    def _prefix(self, extra: int = 0) -> Column:
        """Return the prefix of elements that can hold the first ``1 + extra`` shingles shared with a similar set."""
        return F.filter(
            "elements", lambda element: self._is_enough(element["rest"] + extra)
        )

    @cached_property
    def boundary(self) -> int:
        """The maximum size at which a set enumerates subsets instead of scanning inverted lists."""
        if self._given_boundary is not None:
            return self._given_boundary
        rarer_half = F.filter(
            "elements",
            lambda element: 2 * element["rest"] >= F.col("elements")[0]["rest"],
        )
        median_element = F.element_at(rarer_half, -1)
        sets = self._sets.select(
            "size",
            self._prefix()["frequency"].alias("lists"),
            median_element["frequency"].alias("alike"),
        )
        n_lists = F.size("lists").cast("double")
        n_entries = F.aggregate("lists", F.lit(0.0), lambda acc, x: acc + x)
        scan_cost = _ROW_COST * n_lists + n_entries
        # Assume that any two elements occur independently among the sets containing this set's median element.
        enumeration_cost = (
            n_lists
            * (n_lists + 1)
            / 2
            * (_ROW_COST + (n_entries / n_lists) ** 2 / F.col("alike"))
        )
        # With four size buckets per power of two, this collects little more than a hundred rows at most.
        size_buckets = (
            sets.groupBy(F.floor(4 * F.log2("size")))
            .agg(F.max("size"), F.sum(scan_cost - enumeration_cost))
            .collect()
        )
        sizes = [row[1] for row in sorted(size_buckets)]
        savings = [row[2] for row in sorted(size_buckets)]
        return max([(0.0, 0), *zip(accumulate(savings), sizes)])[1]

    def _entries(self) -> DataFrame:
        """Build the inverted index, with one row per ``list_id`` and member set.

        ``reach`` is the maximum size of a matching set whose first overlap with this set is in that list.
        """
        # A set that can match on a single shingle may share no two-shingle subset with its match, so it must scan.
        is_small = (F.col("size") <= self.boundary) & ~self._is_enough(F.lit(1))
        sets = self._sets.withColumn("is_small", is_small)
        first, second = F.col("first"), F.col("second")
        has_multiple_shingles = first["weight"] > 1
        second_elements = F.when(has_multiple_shingles, F.array(first)).otherwise(
            F.slice("prefix", F.col("place") + 2, F.size("prefix"))
        )
        subset_entries = (
            sets.filter("is_small")
            .select("set_id", "size", self._prefix(extra=1).alias("prefix"))
            .select("*", F.posexplode("prefix").alias("place", "first"))
            .filter(self._is_enough(first["rest"]))
            .withColumn("second", F.explode(second_elements))
            .withColumn("list_id", F.xxhash64(first["element"], second["element"]))
            .withColumn(
                "rest",
                F.when(has_multiple_shingles, first["rest"]).otherwise(
                    second["rest"] + 1
                ),
            )
            .select("list_id", "set_id", "size", "rest", F.lit(True).alias("scans"))
        )
        # Small sets that could match a large set are also indexed by element, but do not scan those lists.
        size = F.col("size")
        may_match_large = (100 * size > self._percent * self.boundary) | (
            self._percent**2 * size <= 100**2
        )
        element_entries = (
            sets.filter(~F.col("is_small") | may_match_large)
            .select("set_id", "size", "is_small", F.inline(self._prefix()))
            .select(
                F.col("element").alias("list_id"),
                "set_id",
                "size",
                "rest",
                (~F.col("is_small")).alias("scans"),
            )
        )
        max_match_size = F.expr(
            f"({100 + self._percent} * rest) div {self._percent} - size"
        )
        return subset_entries.unionByName(element_entries).withColumn(
            "reach", max_match_size
        )

    @cached_property
    def _lists(self) -> DataFrame:
        """Index entries that can match within their list, with its ``length`` and ``leader`` (most representative set)."""
        entries = self._entries()
        list_stats = entries.groupBy("list_id").agg(
            F.count("*").alias("length"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.max_by("set_id", F.col("rest") / F.col("size")).alias("leader"),
        )
        with_stats = lookup_join(
            entries,
            list_stats.filter(F.col("length") > 1),
            ["list_id"],
            how="inner",
            frequency="length",
        )
        candidates = with_stats.filter(
            (F.col("reach") >= F.col("least_size"))
            & (F.col("size") <= F.col("most_reach"))
        )
        return materialize(
            candidates.select(
                "list_id", "set_id", "size", "reach", "scans", "length", "leader"
            )
        )

    def _scan(self, entries: DataFrame) -> DataFrame:
        """Return candidate pairs of sets that share a list, pass the size filter and differ in ``group``.

        Members of a list's largest group are not compared with each other, so a list costs its length times the
        number of sets outside that group. Both sides of the join are hash-partitioned into blocks.
        """
        group_counts = entries.groupBy("list_id", "group").count()
        list_stats = group_counts.groupBy("list_id").agg(
            F.max_by("group", "count").alias("largest"),
            F.sum("count").alias("n_all"),
            (F.sum("count") - F.max("count")).alias("n_others"),
        )
        multi_group_entries = lookup_join(
            entries,
            list_stats.filter(F.col("n_others") > 0),
            ["list_id"],
            how="inner",
            frequency="n_all",
        )

        def assign_blocks(
            rows: DataFrame, alias: str, count_col: str, other_count_col: str
        ) -> DataFrame:
            block = F.pmod(F.xxhash64("set_id"), F.ceil(F.col(count_col) / _BLOCK_SETS))
            other_blocks = F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(other_count_col) / _BLOCK_SETS) - 1)
            )
            entry = F.struct(
                "set_id", "size", "reach", "scans", "group", "is_other"
            ).alias(alias)
            return rows.select(
                "list_id",
                entry,
                block.alias(f"block_{count_col}"),
                other_blocks.alias(f"block_{other_count_col}"),
            )

        multi_group_entries = multi_group_entries.withColumn(
            "is_other", F.col("group") != F.col("largest")
        )
        other_entries = assign_blocks(
            multi_group_entries.filter("is_other"), "x", "n_others", "n_all"
        )
        all_entries = assign_blocks(multi_group_entries, "y", "n_all", "n_others")
        candidate_pairs = other_entries.join(
            all_entries, ["list_id", "block_n_others", "block_n_all"]
        ).filter(
            "x.group != y.group AND (x.scans OR y.scans) AND x.size <= y.reach AND y.size <= x.reach"
            " AND (x.set_id < y.set_id OR NOT y.is_other)"
        )
        return _distinct_pairs(candidate_pairs, "x.set_id", "y.set_id")

    @cached_property
    def _contents(self) -> DataFrame:
        weights = F.map_from_arrays("elements.element", "elements.weight")
        return self._sets.select("set_id", "size", weights.alias("weights"))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Keep the pairs that meet the similarity threshold, adding their ``overlap`` and ``union`` sizes."""
        for side in ("a", "b"):
            pairs = pairs.join(
                self._contents.toDF(side, f"size_{side}", f"weights_{side}"), side
            )
        shared_weights = F.map_zip_with(
            "weights_a",
            "weights_b",
            lambda _, weight_a, weight_b: F.nvl2(weight_b, weight_a, F.lit(0)),
        )
        overlap = F.aggregate(
            F.map_values(shared_weights),
            F.lit(0).cast("long"),
            lambda acc, x: acc + F.zeroifnull(x),
        )
        total_size = F.col("size_a") + F.col("size_b")
        is_match = (100 + self._percent) * F.col(
            "overlap"
        ) >= self._percent * total_size
        matches = pairs.withColumn("overlap", overlap).filter(is_match)
        return matches.select(
            "a", "b", "overlap", (total_size - F.col("overlap")).alias("union")
        )

    def membership(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``set_id``, the smallest id with an identical shingle set."""
        return self._members.withColumnRenamed("size", "n_shingles")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ids ``a`` < ``b``, with ``overlap`` and ``union`` sizes."""
        return self._verify(
            self._scan(self._lists.withColumn("group", F.col("set_id")))
        )

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

        This avoids generating a quadratic number of pairs for large clusters of near-duplicates. Each set is first
        verified against the leaders of its shortest and longest lists, which connects most of a cluster. The scan
        then covers all pairs that are still in different components, so no connection is missed.
        """
        non_leaders = self._lists.filter(F.col("leader") != F.col("set_id")).groupBy(
            "set_id"
        )
        leaders = non_leaders.agg(
            F.array(F.min_by("leader", "length"), F.max_by("leader", "length")).alias(
                "leaders"
            )
        )
        leader_pairs = _distinct_pairs(
            leaders.select("set_id", F.explode("leaders").alias("leader")),
            "set_id",
            "leader",
        )
        groups = LookupTable(
            connected_components(self._verify(leader_pairs)).toDF("set_id", "group"),
            ["set_id"],
        )

        def with_group(rows: DataFrame) -> DataFrame:
            return groups.attach(rows).withColumn(
                "group", F.coalesce("group", "set_id")
            )

        cross_group_edges = self._verify(self._scan(with_group(self._lists)))
        for side in ("a", "b"):
            cross_group_edges = (
                with_group(cross_group_edges.withColumnRenamed(side, "set_id"))
                .drop("set_id")
                .withColumnRenamed("group", side)
            )
        merged = lookup_join(
            with_group(self.membership()),
            connected_components(cross_group_edges).toDF("group", "root"),
            ["group"],
        )
        return merged.select(
            "doc_id", "n_shingles", F.coalesce("root", "group").alias("component_id")
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate ``docs`` to one row per component, keeping all columns and any rows with a null ``doc_id``."""
        duplicates = (
            self.components()
            .filter(F.col("doc_id") != F.col("component_id"))
            .drop("n_shingles")
        )
        docs = self._one_row_per_id(self._docs) if self._has_repeats else self._docs
        return (
            join_result(docs, duplicates, ["doc_id"])
            .filter(F.col("component_id").isNull())
            .select("row.*")
        )
