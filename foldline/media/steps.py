"""Run a pipeline of transform steps over every file in a DataFrame.

Spark generates each step's random values as ordinary columns, and a single Arrow pass then runs the whole
pipeline on each file. Tasks return only the requested outputs: reported metrics and, optionally, the final tensor.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from foldline.functions.randomness import DEFAULT_SEED, seeded_uniform

# Schema of a tensor column. Values are stored in row-major order.
TENSOR_SCHEMA = "struct<shape: array<int>, values: array<double>>"
# Buffered results are flushed to Spark once they reach this size.
_BATCH_BYTES = 16 * 1024 * 1024

Row = dict[str, Any]
TransformFn = Callable[[Any, Row], Any]


class UnreadableFileError(ValueError):
    """Raised when a file cannot be decoded. The message is written to the row's ``error`` column."""


class LazyData(ABC):
    """Data with pending transforms, evaluated lazily because a later step may need only an aggregate."""

    @abstractmethod
    def settle(self) -> np.ndarray:
        """Apply all pending transforms and return the result."""


def materialize_data(data: Any) -> Any:
    """Evaluate ``LazyData``; return any other data unchanged."""
    return data.settle() if isinstance(data, LazyData) else data


@dataclass(frozen=True)
class Step:
    """A single transform in a pipeline.

    ``apply(data, row)`` returns the transformed data and may mutate it in place. It can read the row's columns,
    including the random columns in ``draws``, and sets the output columns declared in ``reports`` (name to SQL type).
    A step with ``in_place=False`` may receive a read-only view, such as a greyscale image's broadcast channels.
    Within a pipeline, ``deferring`` replaces ``apply`` if set; it may accept and return ``LazyData``.
    """

    apply: TransformFn
    reports: Mapping[str, str] = field(default_factory=dict)
    draws: Mapping[str, Column] = field(default_factory=dict)
    in_place: bool = True
    deferring: TransformFn | None = None


@dataclass(frozen=True)
class SeededRandom:
    """Builds random columns that depend only on the seed, the epoch (a number or a column name) and the row key."""

    seed: int = DEFAULT_SEED
    epoch: int | str = 1
    key: str = "file_path"

    def between(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniform random double column. Draws with different names are independent."""
        epoch = F.col(self.epoch) if isinstance(self.epoch, str) else F.lit(self.epoch)
        return low + (high - low) * seeded_uniform(
            self.seed, epoch, self.key, F.lit(name)
        )

    def below(self, name: str, bound: Column | int) -> Column:
        """Return a uniform random integer column with values from 0 to ``bound - 1``."""
        return F.floor(self.between(name) * bound).cast("int")

    def chance(self, name: str, probability: float) -> Column:
        """Return a boolean column that is true with the given probability."""
        return self.between(name) < probability


def decode_file(content: bytes | None, decoder: Callable[[bytes], Any]) -> Any:
    """Decode a file, wrapping decoder errors in ``UnreadableFileError`` so that one bad file does not fail the job."""
    if not content:
        raise UnreadableFileError("no_content")
    try:
        return decoder(content)
    except (UnreadableFileError, ImportError, MemoryError):
        raise
    except Exception as exc:
        raise UnreadableFileError(f"{type(exc).__name__}: {exc}") from exc


def report_metrics(
    metrics_fn: Callable[[np.ndarray], Row], **column_types: str
) -> Step:
    """Return a pass-through step that reports ``metrics_fn(data)`` as columns of the given types."""

    def apply(data: np.ndarray, row: Row) -> np.ndarray:
        row.update(metrics_fn(data))
        return data

    return Step(apply, column_types)


def root_mean_square(values: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute the root mean square along one axis."""
    return np.sqrt(np.linalg.vecdot(values, values, axis=axis) / values.shape[axis])


def _merge_steps(apply: TransformFn, steps: Sequence[Step]) -> Step:
    report_types = {
        name: sql_type for step in steps for name, sql_type in step.reports.items()
    }
    return Step(
        apply,
        report_types,
        {name: draw for step in steps for name, draw in step.draws.items()},
        in_place=False,
    )


def chain(steps: Sequence[Step]) -> Step:
    """Compose the steps, in order, into a single step."""
    transforms = [
        (step.deferring or step.apply, step.in_place, bool(step.deferring))
        for step in steps
    ]

    def apply(data: Any, row: Row) -> Any:
        for transform, in_place, accepts_lazy in transforms:
            data = data if accepts_lazy else materialize_data(data)
            if in_place and isinstance(data, np.ndarray) and not data.flags.writeable:
                data = data.copy()
            data = transform(data, row)
        return materialize_data(data)

    return _merge_steps(apply, steps)


def memoize_steps(steps: Sequence[Step], key: str = "file_path") -> Step:
    """Compose the steps and cache the result across consecutive rows with the same key and random draws."""
    pipeline = chain(steps)
    transform = pipeline.apply
    report_columns = list(pipeline.reports)
    draw_columns = list(pipeline.draws)
    cache: dict[tuple, tuple[np.ndarray, Row]] = {}

    def apply(data: Any, row: Row) -> np.ndarray:
        cache_key = (row[key], *(repr(row[name]) for name in draw_columns))
        if cache_key not in cache:
            if cache and next(iter(cache))[0] != row[key]:
                cache.clear()
            cache[cache_key] = transform(data, row), {
                name: row.get(name) for name in report_columns
            }
        result, report_values = cache[cache_key]
        row.update(report_values)
        return (
            result
            if isinstance(result, np.ndarray) and not result.flags.writeable
            else deepcopy(result)
        )

    return Step(apply, pipeline.reports, pipeline.draws)


def branch_by_column(
    branches: Mapping[Any, Sequence[Step]],
    otherwise: Sequence[Step] = (),
    column: str = "subset",
) -> Step:
    """Route each row to a pipeline by the value of ``column``, for example to augment only the training subset."""
    pipelines = {value: chain(steps) for value, steps in branches.items()}
    default = chain(otherwise)
    transforms = {value: step.apply for value, step in pipelines.items()}
    fallback = default.apply
    return _merge_steps(
        lambda data, row: transforms.get(row[column], fallback)(data, row),
        [*pipelines.values(), default],
    )


def _read_cell(cell: pa.Scalar) -> Any:
    if not isinstance(cell, pa.StructScalar):
        return cell.as_py()
    if not cell.is_valid:
        raise UnreadableFileError("no_content")
    return np.array(cell["values"].values).reshape(cell["shape"].as_py())


def _payload_bytes(value: Any) -> int:
    """Return the total size of the arrays and byte strings in a value, recursing into lists and tuples."""
    if isinstance(value, list | tuple):
        return sum(map(_payload_bytes, value))
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 0)


def _build_tensor_column(tensors: Sequence[np.ndarray | None]) -> pa.Array:
    null_mask = pa.array([tensor is None for tensor in tensors])
    filled = [np.empty(0) if tensor is None else tensor for tensor in tensors]
    offsets = np.cumsum([0, *(tensor.size for tensor in filled)], dtype=np.int32)
    values = pa.ListArray.from_arrays(
        offsets, np.concatenate([t.ravel() for t in filled], dtype=np.float64)
    )
    shapes = pa.array([tensor.shape for tensor in filled], pa.list_(pa.int32()))
    return pa.StructArray.from_arrays(
        [shapes, values], ["shape", "values"], mask=null_mask
    )


def with_random_draws(files_df: DataFrame, step: Step) -> DataFrame:
    """Add the step's random columns in order, so that each can reference earlier ones."""
    for name, draw in step.draws.items():
        files_df = files_df.withColumn(name, draw)
    return files_df


def run_steps(
    files_df: DataFrame,
    steps: Sequence[Step],
    *,
    source: str = "content",
    output: str | None = None,
) -> DataFrame:
    """Apply the steps to the ``source`` column, which holds file bytes or a tensor.

    The result contains the other input columns, the random draws, the reported columns and ``error``, which is null
    for readable files. If ``output`` is set, that column holds the final tensor and can be a later call's ``source``.
    """
    pipeline = chain(steps)
    files_df = with_random_draws(files_df, pipeline)
    report_types = {**pipeline.reports, "error": "string"}
    passthrough_fields = [
        column
        for column in files_df.schema
        if column.name != source and column.name not in report_types
    ]
    report_schema = StructType.fromDDL(
        ", ".join(f"{name} {sql_type}" for name, sql_type in report_types.items())
    )
    schema = StructType(
        [
            *passthrough_fields,
            *report_schema,
            *(StructType.fromDDL(f"{output} {TENSOR_SCHEMA}") if output else []),
        ]
    )
    arrow_types = {
        column.name: to_arrow_type(column.dataType) for column in report_schema
    }
    apply = pipeline.apply

    def process_row(cell: pa.Scalar, row: Row) -> tuple[Row, np.ndarray | None]:
        try:
            data = apply(_read_cell(cell), row)
        except UnreadableFileError as exc:
            return {"error": row.get("error") or str(exc)}, None
        return row, data if output else None

    def build_output_batch(
        input_batch: pa.RecordBatch, results: Sequence[tuple[Row, np.ndarray | None]]
    ) -> pa.RecordBatch:
        rows, tensors = zip(*results)
        columns = [input_batch.column(column.name) for column in passthrough_fields]
        columns += [
            pa.array([row.get(name) for row in rows], arrow_type)
            for name, arrow_type in arrow_types.items()
        ]
        return pa.RecordBatch.from_arrays(
            columns + ([_build_tensor_column(tensors)] if output else []), schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Allocate and free one large block so that the C allocator reuses memory instead of calling mmap per tensor.
        np.empty(_BATCH_BYTES, np.uint8)
        for batch in batches:
            results, buffered_bytes = [], 0
            # Steps write to copies of the rows, so results can be freed as soon as they are flushed.
            rows = map(dict, batch.drop_columns(source).to_pylist())
            for n_processed, (cell, row) in enumerate(
                zip(batch.column(source), rows), start=1
            ):
                row, tensor = process_row(cell, row)
                results.append((row, tensor))
                buffered_bytes += _payload_bytes([tensor, *row.values()])
                if buffered_bytes >= _BATCH_BYTES or n_processed == batch.num_rows:
                    yield build_output_batch(
                        batch.slice(n_processed - len(results), len(results)), results
                    )
                    results, buffered_bytes = [], 0

    return files_df.mapInArrow(process_partition, schema)


def filter_readable(results_df: DataFrame) -> DataFrame:
    """Keep the rows of readable files and drop the ``error`` column."""
    return results_df.where(F.col("error").isNull()).drop("error")


def select_read_errors(results_df: DataFrame, key: str = "file_path") -> DataFrame:
    """Return the key and ``error`` of each unreadable file."""
    return results_df.where(F.col("error").isNotNull()).select(key, "error")
