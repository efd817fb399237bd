"""Read and write file datasets labelled by folder name.

A file dataset is a DataFrame of ``file_path`` and ``content``; ``scan_files`` builds one from a directory tree.
Spark's built-in file sources skip empty files and names that start with a dot or an underscore, such as a camera's
``_DSC1.jpg``, so executors list and read files through PyArrow, which supports local, HDFS, S3 and GCS paths.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.paths import matches_glob, parent_folder
from foldline.operators.shaping import union_tables
from foldline.runtime import materialize, create_small_df
from foldline.sources import storage

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "is_folder": pa.bool_()}
)
_FOLDERS_PER_TASK = 64
_BYTES_PER_TASK = 64 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 64 * 1024


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark path to a PyArrow file system and a path within it."""
    scheme, host, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", qualified_path
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}{quote(path)}"
    )
    return filesystem, root.rstrip("/") + "/"


def relative_path(spark: SparkSession, root: str, path: Column) -> Column:
    """Return ``path`` relative to ``root`` as ``file_path``, or its base name if it is the root itself."""
    relative = F.substr(
        path, F.lit(len(storage.qualify_path(spark, root).rstrip("/")) + 2)
    )
    return (
        F.when(relative == "", F.substring_index(path, "/", -1))
        .otherwise(relative)
        .alias("file_path")
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the relative ``file_path`` and ``size_bytes`` of all files under ``root``, with one Spark job per level."""
    qualified_root = storage.qualify_path(spark, root)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(qualified_root)
        for batch in batches:
            for folder in batch["file_path"].to_pylist():
                entries = filesystem.get_file_info(fs.FileSelector(base_path + folder))
                rows = [
                    (
                        entry.path[len(base_path) :],
                        entry.size,
                        entry.type == fs.FileType.Directory,
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(_LISTING_SCHEMA.names, row)) for row in rows],
                    _LISTING_SCHEMA,
                )

    listings = []
    folders = create_small_df(spark, [("",)], "file_path string")
    n_folders = 1
    while n_folders:
        repartitioned = folders.repartition(
            math.ceil(n_folders / _FOLDERS_PER_TASK), "file_path"
        )
        listings.append(
            materialize(
                repartitioned.mapInArrow(
                    list_entries, "file_path string, size_bytes long, is_folder boolean"
                )
            )
        )
        folders = listings[-1].filter("is_folder")
        n_folders = folders.count()
    return union_tables(*listings).filter(~F.col("is_folder")).drop("is_folder")


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Add ``content`` to the output of ``list_files``. Files are read only if the column is used downstream."""
    qualified_root = storage.qualify_path(listing.sparkSession, root)

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        filesystem, base_path = _resolve_filesystem(qualified_root)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_stream(
                base_path + path, compression=None
            ) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    total_cost_bytes = (
        listing.agg(F.sum(F.col("size_bytes") + _FILE_OPEN_COST_BYTES)).first()[0] or 1
    )
    repartitioned = listing.repartition(
        math.ceil(total_cost_bytes / _BYTES_PER_TASK), "file_path"
    )
    return repartitioned.withColumn("content", read_contents("file_path"))


def scan_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, even hidden or empty ones, as ``file_path``, ``size_bytes`` and ``content``."""
    return read_files(list_files(spark, root), root)


def write_files(files: DataFrame, root: str, path_col: str = "file_path") -> DataFrame:
    """Return the rows unchanged, writing each ``content`` under ``root`` as a side effect of evaluation.

    Rows with a null ``path_col`` are skipped. Consecutive rows with the same path in a task are concatenated
    into one file. Null content is written as empty bytes.
    """
    qualified_root = storage.qualify_path(files.sparkSession, root)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(qualified_root)
        stream, open_path = pa.BufferOutputStream(), None
        for batch in batches:
            for target, content in zip(batch[path_col].to_pylist(), batch["content"]):
                if target is None:
                    continue
                if ".." in target.split("/"):
                    raise ValueError(f"{target} leads out of {qualified_root}.")
                if target != open_path:
                    stream.close()
                    filesystem.create_dir((base_path + target).rpartition("/")[0])
                    stream = filesystem.open_output_stream(
                        base_path + target, compression=None
                    )
                    open_path = target
                stream.write(content.as_py() or b"")
            yield batch
        stream.close()

    return files.mapInArrow(write_partition, files.schema)


def label_by_parent_folder(files: DataFrame) -> DataFrame:
    """Add the parent folder name as ``label``, dropping top-level files."""
    return files.withColumn("label", parent_folder("file_path")).filter(
        F.col("file_path").contains("/")
    )


def match_patterns(files: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per file and matching glob pattern, with a 1-based ``pattern_no``."""
    pattern_numbers = [
        F.when(matches_glob("file_path", glob), i)
        for i, glob in enumerate(patterns, start=1)
    ]
    return files.withColumn("pattern_no", F.explode(F.array(*pattern_numbers))).filter(
        F.col("pattern_no").isNotNull()
    )


def parse_class_folders(files: DataFrame) -> DataFrame:
    """Keep files laid out as ``SUBSET/CLASS/NAME`` and extract ``subset`` and ``label`` from their paths."""
    segments = F.split("file_path", "/")
    return files.filter(F.size(segments) == 3).withColumns(
        {"subset": F.get(segments, 0), "label": F.get(segments, 1)}
    )


def scan_labeled_files(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> DataFrame:
    """Read the files under ``root`` that match the glob patterns, labelled by parent folder."""
    return match_patterns(label_by_parent_folder(scan_files(spark, root)), patterns)


def scan_class_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the files laid out as ``SUBSET/CLASS/NAME`` under ``root``."""
    return parse_class_folders(scan_files(spark, root))
