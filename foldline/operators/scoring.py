"""Batch inference with a user-supplied model. Errors are recorded per row instead of failing the job."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ScoreBatch = Callable[[list[Any]], Sequence[Sequence[Any]]]


class ScoringError(ValueError):
    """Raised by a scorer for a value that it cannot score. The message becomes the row's ``error``."""


@dataclass(frozen=True)
class RowScorer:
    """A Python model for batch inference.

    ``load`` runs once per task and returns a function that maps values to rows with the DDL schema ``columns``.
    """

    load: Callable[[], ScoreBatch]
    columns: str
    batch_size: int = 32


def _score_with_bisection(
    score_fn: ScoreBatch, values: list[Any], output_columns: Sequence[str]
) -> list[dict[str, Any]]:
    """Score a batch, recursively bisecting it on failure to isolate the failing values."""
    try:
        rows = score_fn(values)
    except (ImportError, MemoryError):
        raise
    except Exception as exc:
        if len(values) == 1:
            return [{"error": str(exc) if isinstance(exc, ScoringError) else repr(exc)}]
        mid = len(values) // 2
        return _score_with_bisection(
            score_fn, values[:mid], output_columns
        ) + _score_with_bisection(score_fn, values[mid:], output_columns)
    return [
        dict(zip(output_columns, row, strict=True))
        for row, _ in zip(rows, values, strict=True)
    ]


def apply_row_scorer(df: DataFrame, column: str, scorer: RowScorer) -> DataFrame:
    """Score ``column`` and append the scorer's output columns, plus ``error`` for failed rows. Does not shuffle."""
    score_schema = StructType.fromDDL(scorer.columns)
    result_schema = StructType([*score_schema, *StructType.fromDDL("error string")])
    output_schema = StructType([*df.schema, *result_schema])
    arrow_schema = to_arrow_schema(result_schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score_fn = None
        for batch in batches:
            score_fn = score_fn or scorer.load()
            values, results = batch[column].to_pylist(), [None] * batch.num_rows
            # Batch texts of similar length together to minimize padding in sequence models.
            sorted_indices = sorted(
                range(len(values)),
                key=lambda i: len(values[i]) if isinstance(values[i], str) else 0,
            )
            for start in range(0, len(sorted_indices), scorer.batch_size):
                indices = sorted_indices[start : start + scorer.batch_size]
                for i, result in zip(
                    indices,
                    _score_with_bisection(
                        score_fn, [values[i] for i in indices], score_schema.names
                    ),
                ):
                    results[i] = result
            scores = pa.RecordBatch.from_pylist(results, arrow_schema)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *scores.columns], output_schema.names
            )

    return df.mapInArrow(score_partition, output_schema)


def nullify_failed_scores(
    scored_df: DataFrame, score_columns: Sequence[str]
) -> DataFrame:
    """Set all scores to null on rows with an ``error``, so that scorers are always compared on the same rows."""
    return scored_df.withColumns(
        {name: F.when(F.col("error").isNull(), F.col(name)) for name in score_columns}
    )
