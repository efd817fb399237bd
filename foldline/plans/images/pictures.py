"""Indexing, decoding, preprocessing and augmentation of the ``xray_files`` and ``card_files`` datasets.

To get the full tensors, pass the result of ``build_preprocessing_steps``, or any single step, to ``run_steps``
with an ``output``. The queries here report the sampled augmentation parameters and summary metrics per stage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldline.functions.paths import has_extension
from foldline.functions.randomness import DEFAULT_SEED
from foldline.media.augment import (
    COLOR_CHANGES,
    random_blur,
    random_color,
    random_flip,
    random_grey,
    random_rotation,
)
from foldline.media.images import (
    IMAGENET_MEAN,
    IMAGENET_STD,
    center_crop,
    decode_bmp,
    load_image,
    normalize_image,
    resize,
    to_rgb_bytes,
)
from foldline.media.steps import (
    SeededRandom,
    Step,
    chain,
    branch_by_column,
    report_metrics,
    filter_readable,
    root_mean_square,
    run_steps,
)
from foldline.operators.encoders import UNKNOWN_CODE, index_labels
from foldline.operators.joins import lookup_join
from foldline.operators.shaping import union_tagged
from foldline.operators.splits import sample_class_uniform
from foldline.runtime import materialize, repartition_small_scan
from foldline.sources.files import parse_class_folders
from foldline.sources.tables import read_table

Decoder = Callable[[bytes], np.ndarray]


@dataclass(frozen=True)
class TensorFormat:
    """The square input size and per-channel normalisation statistics that a model expects."""

    size: int
    mean: Sequence[float] | float
    std: Sequence[float] | float

    def steps(
        self, extra_steps: Sequence[Step] = (), decoder: Decoder = decode_bmp
    ) -> list[Step]:
        """Return the load, resize, crop and normalise steps; ``extra_steps`` run just before normalisation."""
        resize_steps = [load_image(decoder), resize(self.size), center_crop(self.size)]
        return [*resize_steps, *extra_steps, normalize_image(self.mean, self.std)]


TENSOR_FORMATS = {
    "xray": TensorFormat(224, IMAGENET_MEAN, IMAGENET_STD),
    "card": TensorFormat(128, 0.5, 0.5),
}


def build_preprocessing_steps(
    dataset: str, extra_steps: Sequence[Step] = (), decoder: Decoder = decode_bmp
) -> list[Step]:
    """Build the dataset's file-to-tensor steps; ``extra_steps`` run on the resized image, before normalisation."""
    return TENSOR_FORMATS[dataset].steps(extra_steps, decoder)


def _read_image_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_tagged(
        {name: read_table(spark, data_dir, f"{name}_files") for name in TENSOR_FORMATS},
        "dataset",
    )


def _filter_training_files(files: DataFrame) -> DataFrame:
    return repartition_small_scan(files.filter(F.col("file_path").startswith("train/")))


def _channel_means_step(name: str, scale: float = 1.0) -> Step:
    return report_metrics(
        lambda image: {name: image.mean(axis=(1, 2)) / scale}, **{name: "array<double>"}
    )


def _augment_xrays(
    spark: SparkSession, data_dir: str, steps: Sequence[Step]
) -> DataFrame:
    """Return the size, sampled parameters and augmented ``pixels`` of each readable training X-ray."""
    pixels_step = report_metrics(
        lambda image: {"pixels": to_rgb_bytes(image)}, pixels="binary"
    )
    results = run_steps(
        _filter_training_files(read_table(spark, data_dir, "xray_files")),
        [load_image(), *steps, pixels_step],
    )
    return filter_readable(results).select(
        "file_path", "width", "height", *chain(steps).draws, "pixels"
    )


def folder_index(
    spark: SparkSession, data_dir: str, extensions: Sequence[str] = ("bmp",)
) -> DataFrame:
    """Index images by subset and class, with their file counts and the class id (-1 if not in the training set).

    File contents are not read. Counts and ids are computed per folder and joined to the files once.
    """
    paths = (
        _read_image_datasets(spark, data_dir)
        .select("dataset", "file_path")
        .filter(has_extension("file_path", *extensions))
    )
    files = parse_class_folders(paths).withColumnRenamed("label", "class_name")
    folder_keys = ["dataset", "subset", "class_name"]
    class_sizes = materialize(
        files.groupBy(*folder_keys).agg(F.count("*").alias("class_size"))
    )
    class_ids = index_labels(
        class_sizes.filter(F.col("subset") == "train"),
        "class_name",
        ["dataset"],
        "class_id",
    )
    subset_sizes = class_sizes.groupBy("dataset", "subset").agg(
        F.sum("class_size").alias("subset_size")
    )
    folder_stats = class_sizes.join(class_ids, ["dataset", "class_name"], "left").join(
        subset_sizes, ["dataset", "subset"]
    )
    indexed = lookup_join(
        files,
        folder_stats,
        folder_keys,
        defaults={"class_id": UNKNOWN_CODE},
        frequency="class_size",
    )
    return indexed.select(*files.columns, "class_id", "subset_size", "class_size")


def sample_test_cards(
    spark: SparkSession, data_dir: str, n_samples: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample test cards for inspection, giving every class the same probability regardless of its size."""
    paths = (
        read_table(spark, data_dir, "card_files")
        .select("file_path")
        .filter(F.col("file_path").startswith("test/"))
    )
    sampled = sample_class_uniform(
        parse_class_folders(paths), "label", "file_path", n_samples, seed
    )
    return sampled.select(
        "draw_no", F.col("label").alias("class_name"), "file_path", "class_size"
    )


def decode_images(
    spark: SparkSession, data_dir: str, decoder: Decoder = decode_bmp
) -> DataFrame:
    """Decode each file and report whether it is readable and, if so, its size, mean colour and pixel MD5 hash."""
    checksum_step = report_metrics(
        lambda image: {
            "rgb_md5": hashlib.md5(
                to_rgb_bytes(image), usedforsecurity=False
            ).hexdigest()
        },
        rgb_md5="string",
    )
    steps = [load_image(decoder), _channel_means_step("means"), checksum_step]
    results = run_steps(
        repartition_small_scan(_read_image_datasets(spark, data_dir)), steps
    )
    mean_cols = [
        F.get("means", i).alias(f"mean_{colour}")
        for i, colour in enumerate(("red", "green", "blue"))
    ]
    is_readable = F.col("error").isNull().alias("readable")
    return results.select(
        "dataset", "file_path", is_readable, "width", "height", *mean_cols, "rgb_md5"
    )


def preprocess_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean pixel value after resizing and the tensor's row and column RMS per readable image and channel."""
    preprocess_step = branch_by_column(
        {
            name: build_preprocessing_steps(name, [_channel_means_step("means")])
            for name in TENSOR_FORMATS
        },
        column="dataset",
    )
    rms_step = report_metrics(
        lambda tensor: {
            "rows": list(root_mean_square(tensor)),
            "columns": list(root_mean_square(tensor, axis=1)),
        },
        rows="array<array<double>>",
        columns="array<array<double>>",
    )
    results = filter_readable(
        run_steps(
            repartition_small_scan(_read_image_datasets(spark, data_dir)),
            [preprocess_step, rms_step],
        )
    )
    return results.select(
        "*", F.posexplode("means").alias("channel", "mean_pixel")
    ).select(
        "dataset",
        "file_path",
        "channel",
        "mean_pixel",
        F.get("rows", "channel").alias("row_rms"),
        F.get("columns", "channel").alias("column_rms"),
    )


def flip_and_rotate_xrays(
    spark: SparkSession, data_dir: str, rng: SeededRandom = SeededRandom()
) -> DataFrame:
    """Apply a random flip and rotation to the training chest X-rays."""
    return _augment_xrays(spark, data_dir, [random_flip(rng), random_rotation(rng)])


def blur_xrays(
    spark: SparkSession, data_dir: str, rng: SeededRandom = SeededRandom()
) -> DataFrame:
    """Apply a Gaussian blur of random strength to the training chest X-rays."""
    return _augment_xrays(spark, data_dir, [random_blur(rng)])


def color_jitter_xrays(
    spark: SparkSession, data_dir: str, rng: SeededRandom = SeededRandom()
) -> DataFrame:
    """Return each training image's colour jitter parameters and its channel means (0 to 1) before and after."""
    means_before_step = _channel_means_step("means_before", 255)
    means_after_step = _channel_means_step("means_after", 255)
    steps = [
        load_image(),
        means_before_step,
        random_color(rng),
        random_grey(rng),
        means_after_step,
    ]
    results = filter_readable(
        run_steps(_filter_training_files(_read_image_datasets(spark, data_dir)), steps)
    )
    return results.select(
        "dataset",
        "file_path",
        *COLOR_CHANGES,
        "step_order",
        "greyed",
        "means_before",
        "means_after",
    )
