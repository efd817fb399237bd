"""Approximate nearest neighbour search by inner product, using learned partitions.

A classifier assigns each vector to its most probable partition. Each query probes its most probable partitions
and is compared exactly with every vector in them. Indexed vectors and queries are hashed into blocks of bounded
size within each partition, so skew from duplicate vectors or hot partitions only increases the number of blocks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldline.functions.randomness import DEFAULT_SEED, seeded_hash
from foldline.llm.fitting import sample_by_min_hash
from foldline.llm.partitioning import Router, fit_routers
from foldline.models.arrays import matrix_to_list_array, to_matrix
from foldline.operators.ordering import top_k_rows
from foldline.runtime import materialize

_BLOCK_ROWS, _BLOCK_QUERIES = 2048, 1024
# Minimum number of sampled vectors needed to train each partition.
_SAMPLES_PER_PARTITION = 32


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for finite, non-zero vectors without nulls."""
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    return rows.filter(
        F.forall("embedding", lambda x: F.abs(x) < math.inf)
        & F.exists("embedding", lambda x: x != 0)
    )


def _route_to_partitions(router: Router, n_routes: int) -> Column:
    @F.arrow_udf("array<int>")
    def route_udf(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            router.route(to_matrix(embeddings), n_routes), embeddings
        )

    return route_udf("embedding")


def _rerank(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in ``rows``, excluding self-matches."""
    query_ids = np.asarray(queries["vec_id"])
    row_ids = np.asarray(rows["vec_id"])
    query_matrix, row_matrix = (
        to_matrix(table["embedding"].combine_chunks()) for table in (queries, rows)
    )
    not_self = query_ids[:, None] != row_ids
    approx_scores = np.where(not_self, query_matrix @ row_matrix.T, -np.inf)
    # Matrix multiplication rounds differently across blocks, so use it only to select candidates within an error
    # tolerance. Scores are then recomputed in dimension order, so that identical vectors tie exactly.
    tolerance = (
        1e-15
        * query_matrix.shape[1]
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(row_matrix).max()
    )
    cutoff = (
        np.partition(approx_scores, -min(k, len(row_ids)))[:, -min(k, len(row_ids))]
        - tolerance
    )
    query_idx, row_idx = np.nonzero(not_self & ~(approx_scores < cutoff[:, None]))
    scores = np.zeros(len(query_idx))
    for query_dim, row_dim in zip(query_matrix.T.copy(), row_matrix.T.copy()):
        scores += query_dim[query_idx] * row_dim[row_idx]
    top_k = np.lexsort([row_ids[row_idx], -scores, query_idx])[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    columns = {
        "query_id": query_ids[query_idx[top_k]],
        "vec_id": row_ids[row_idx[top_k]],
        "score": scores[top_k],
    }
    return pa.table({**columns, "partition": rows["partition"].take(row_idx[top_k])})


class PartitionIndex:
    """A partitioned index over ``vec_id`` and ``embedding``, trained on at most ``sample_size`` rows.

    ``partitions`` is rounded down to a power of two that the sample is large enough to train. Rows with a null id
    are dropped, as are vectors that are null, all zero, or contain a null or non-finite value. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        partitions: int = 64,
        sample_size: int = 8192,
        seed: int = DEFAULT_SEED,
    ):
        self._seed = seed
        rows = materialize(
            top_k_rows(
                filter_valid_vectors(vectors), [F.desc("embedding")], 1, ["vec_id"]
            ).drop("rank")
        )
        self._width = rows.agg(F.max(F.size("embedding"))).first()[0] or 1
        sample = (
            self._padded(self._sampled(rows, sample_size, "router"))
            .toArrow()["embedding"]
            .combine_chunks()
        )
        # Deduplicate the sample: identical vectors cannot be separated and would only waste partitions.
        unique_vectors = (
            np.unique(to_matrix(sample), axis=0)
            if len(sample)
            else np.ones((1, self._width))
        )
        depth = (
            max(
                min(partitions, len(unique_vectors) // _SAMPLES_PER_PARTITION), 1
            ).bit_length()
            - 1
        )
        index_router, self._router = fit_routers(unique_vectors, depth, seed)
        self.n_partitions = 2**depth
        self.rows = materialize(
            self._padded(rows).withColumn(
                "partition", _route_to_partitions(index_router, 1)[0]
            )
        )

    def _sampled(self, rows: DataFrame, sample_size: int, salt: str) -> DataFrame:
        return sample_by_min_hash(
            rows.withColumn("ticket", seeded_hash(self._seed, F.lit(salt), "vec_id")),
            sample_size,
        )

    def _padded(self, rows: DataFrame) -> DataFrame:
        zeros = F.array_repeat(F.lit(0.0), self._width - F.size("embedding"))
        return rows.select(
            "vec_id",
            F.slice(F.concat("embedding", zeros), 1, self._width).alias("embedding"),
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Return each query's ``k`` nearest neighbours from its ``n_probes`` most probable partitions.

        Query ids must be unique. The output has ``query_id``, a 1-based ``rank``, ``vec_id``, the inner product as
        ``score``, and ``partition``. Ties are broken by the smaller id, and the row with the query's own id is
        excluded. Invalid queries return no rows. Probing all partitions gives an exact search.
        """
        routed = self._padded(filter_valid_vectors(queries)).withColumn(
            "routes", _route_to_partitions(self._router, n_probes)
        )
        probes = materialize(routed).select(
            "vec_id", "embedding", F.explode("routes").alias("partition")
        )

        def count_blocks(
            rows: DataFrame, block_size: int, output_col: str
        ) -> DataFrame:
            return rows.groupBy("partition").agg(
                F.ceil(F.count("*") / block_size).alias(output_col)
            )

        row_blocks = count_blocks(self.rows, _BLOCK_ROWS, "row_block")
        # One row per partition.
        block_counts = materialize(
            count_blocks(probes, _BLOCK_QUERIES, "query_block").join(
                row_blocks, "partition"
            )
        )

        def group_by_block(rows: DataFrame, salt_col: str, replica_col: str):
            return (
                rows.join(F.broadcast(block_counts), "partition")
                .withColumn(salt_col, F.pmod(F.xxhash64("vec_id"), F.col(salt_col)))
                .withColumn(
                    replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
                )
                .groupBy("partition", "query_block", "row_block")
            )

        def rerank(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return _rerank(query_block, row_block, k)

        cogrouped = group_by_block(probes, "query_block", "row_block").cogroup(
            group_by_block(self.rows, "row_block", "query_block")
        )
        candidates = cogrouped.applyInArrow(
            rerank, "query_id long, vec_id long, score double, partition int"
        )
        nearest = top_k_rows(candidates, [F.desc("score"), "vec_id"], k, ["query_id"])
        return nearest.select("query_id", "rank", "vec_id", "score", "partition")

    def recall_by_probes(self, k: int, n_queries: int = 256) -> list[float]:
        """Estimate recall@k for 1, 2, ... probes, using a brute-force search of sampled rows as ground truth."""
        queries = materialize(
            self._sampled(self.rows.drop("partition"), n_queries, "trial")
        )
        routes = queries.select(
            "vec_id", _route_to_partitions(self._router, self.n_partitions)
        ).toDF("query_id", "routes")
        ground_truth = self.search(queries, k, self.n_partitions).join(
            F.broadcast(routes), "query_id"
        )
        hits_by_probe = dict(
            ground_truth.groupBy(F.array_position("routes", F.col("partition")))
            .count()
            .collect()
        )
        cumulative_hits = np.cumsum(
            [hits_by_probe.get(probe, 0) for probe in range(1, self.n_partitions + 1)]
        )
        return (
            (cumulative_hits / cumulative_hits[-1]).tolist()
            if hits_by_probe
            else [1.0] * self.n_partitions
        )

    def probes_for(self, k: int, recall: float = 0.96) -> int:
        """Return the minimum number of probes that reaches ``recall`` and is guaranteed to cover ``k`` other rows."""
        sizes = dict(self.rows.groupBy("partition").count().collect())
        min_rows_covered = np.cumsum(
            sorted(sizes.get(partition, 0) for partition in range(self.n_partitions))
        )
        last_probe_idx = max(
            np.searchsorted(self.recall_by_probes(k), recall),
            np.searchsorted(min_rows_covered, k + 1),
        )
        return min(int(last_probe_idx) + 1, self.n_partitions)
