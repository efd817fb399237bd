"""Tests for the image queries against per-pixel reference implementations."""

import colorsys
import hashlib
import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from foldline.media.images import center_crop
from foldline.media.steps import SeededRandom, filter_readable, run_steps
from foldline.plans.images import pictures
from foldline.sources.tables import read_table
from tests.comparing import collect_sorted_rows
from tests.media_files import encode_bmp, make_noise_image
from tests.odd_tables import build_edge_case_tables, write_tables

_PALETTE = make_noise_image(0, 1, 9)[0]
_POSITIONS = make_noise_image(1, 11, 6)[..., 0] % 9
IMAGES = {
    "train/a/plain.bmp": make_noise_image(2, 12, 9),
    "train/a/top down.txt": make_noise_image(3, 5, 14),
    "train/a/palette.bmp": _PALETTE[_POSITIONS],
    "train/a/one pixel.bmp": make_noise_image(4, 1, 1),
    "train/a/long.bmp": make_noise_image(5, 3, 300),
    "train/a/grey.bmp": np.full((6, 6, 3), 77),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        path: encode_bmp(pixels, top_down="top" in path)
        for path, pixels in IMAGES.items()
    }
    files["train/a/palette.bmp"] = valid_bmp = encode_bmp(_POSITIONS, _PALETTE)
    # Synthetic corrupt files: one truncated by a byte, and one whose header falsely declares compression.
    files |= {
        "train/b/cut.bmp": valid_bmp[:-1],
        "train/b/packed.bmp": valid_bmp[:30] + b"\1" + valid_bmp[31:],
        "train/b/null.bmp": None,
    }
    tables = {
        "xray_files": files.items(),
        "card_files": files.items(),
        "model_weights": build_edge_case_tables()["model_weights"],
    }
    return write_tables(tmp_path_factory.mktemp("images"), **tables)


def reference_resize(pixels, size):
    def compute_weights(n):
        scale = n / size
        weights = np.array(
            [
                [
                    max(0, 1 - abs(i + 0.5 - (j + 0.5) * scale) / max(1, scale))
                    for i in range(n)
                ]
                for j in range(size)
            ]
        )
        return weights / weights.sum(axis=1, keepdims=True)

    return np.einsum(
        "ah,hwc,bw->cab",
        compute_weights(pixels.shape[0]),
        pixels,
        compute_weights(pixels.shape[1]),
        optimize=True,
    )


def collect_with_source_images(df, copies=1):
    rows = df.collect()
    assert sorted(row.file_path for row in rows) == sorted([*IMAGES] * copies)
    return [(row, IMAGES[row.file_path]) for row in rows]


def decode_pixels(row):
    return np.frombuffer(row.pixels, np.uint8).reshape(row.height, row.width, 3)


def test_decoding(spark, folder):
    decoded_df = pictures.decode_images(spark, folder)
    for row, pixels in collect_with_source_images(
        decoded_df.where("readable"), copies=2
    ):
        assert row.rgb_md5 == hashlib.md5(pixels.astype(np.uint8).tobytes()).hexdigest()
        assert_allclose(
            row[3:8], [pixels.shape[1], pixels.shape[0], *pixels.mean(axis=(0, 1))]
        )
    assert [row[3:] for row in decoded_df.where("NOT readable").collect()] == [
        (None,) * 6
    ] * 6


def test_resizing_and_normalising(spark, folder):
    configs = {
        "xray": (224, [0.485, 0.456, 0.406], [0.229, 0.224, 0.225]),
        "card": (128, [0.5] * 3, [0.5] * 3),
    }
    for row, pixels in collect_with_source_images(
        pictures.preprocess_images(spark, folder), copies=6
    ):
        size, means, stds = configs[row.dataset]
        channel = reference_resize(pixels, size)[row.channel]
        squares = ((channel / 255 - means[row.channel]) / stds[row.channel]) ** 2
        expected = [
            channel.mean(),
            *np.sqrt(squares.mean(axis=1)),
            *np.sqrt(squares.mean(axis=0)),
        ]
        assert_allclose([row.mean_pixel, *row.row_rms, *row.column_rms], expected)


def test_full_size_tensors_stay_aligned_with_input_rows(spark, folder):
    files_df = (
        read_table(spark, folder, "xray_files")
        .selectExpr("*", "explode(sequence(1, 5)) AS copy")
        .coalesce(1)
    )
    tensors_df = filter_readable(
        run_steps(files_df, pictures.build_preprocessing_steps("xray"), output="tensor")
    )
    result_df = tensors_df.selectExpr(
        "file_path", "tensor.shape", "tensor.values[1] AS second"
    )
    for row, pixels in collect_with_source_images(result_df, copies=5):
        assert row.shape == [3, 224, 224]
        assert row.second == pytest.approx(
            (reference_resize(pixels, 224)[0, 0, 1] / 255 - 0.485) / 0.229
        )


def test_center_crop_crops_and_pads():
    image = np.arange(1.0, 6.0).reshape(1, 1, 5)
    assert_array_equal(
        center_crop(3).apply(image, {}), [[[0, 0, 0], [2, 3, 4], [0, 0, 0]]]
    )


def test_horizontal_flip_and_rotation(spark, folder):
    for row, pixels in collect_with_source_images(
        pictures.flip_and_rotate_xrays(spark, folder)
    ):
        source = pixels[:, ::-1] if row.flipped else pixels
        expected = np.zeros_like(pixels)
        for y, x in np.ndindex(row.height, row.width):
            # With the imaginary axis pointing up, counter-clockwise rotation is a complex multiplication.
            src_point = complex(
                x + 0.5 - row.width / 2, row.height / 2 - y - 0.5
            ) / np.exp(1j * math.radians(row.angle))
            src_y = math.floor(row.height / 2 - src_point.imag)
            src_x = math.floor(row.width / 2 + src_point.real)
            if 0 <= src_y < row.height and 0 <= src_x < row.width:
                expected[y, x] = source[src_y, src_x]
        assert abs(row.angle) <= 20
        assert_array_equal(decode_pixels(row), expected)


def test_gaussian_blur(spark, folder):
    for row, pixels in collect_with_source_images(pictures.blur_xrays(spark, folder)):
        kernel = np.exp(
            -np.add.outer(np.arange(-4, 5) ** 2, np.arange(-2, 3) ** 2)
            / (2 * row.sigma**2)
        )
        padded = np.pad(pixels, [(4, 4), (2, 2), (0, 0)], mode="reflect")
        weighted_sum = sum(
            kernel[y, x] * padded[y : y + row.height, x : x + row.width]
            for y, x in np.ndindex(9, 5)
        )
        assert 0.1 <= row.sigma <= 5
        assert_allclose(
            decode_pixels(row), weighted_sum / kernel.sum(), atol=0.5 + 1e-9
        )


def test_color_jitter(spark, folder):
    def shift_hue(pixel, offset):
        hue, saturation, value = colorsys.rgb_to_hsv(*pixel)
        return colorsys.hsv_to_rgb((hue + offset) % 1, saturation, value)

    def to_greyscale(values):
        return values @ [[0.299], [0.587], [0.114]]

    results = [
        pair
        for epoch in (1, 2, 3)
        for pair in collect_with_source_images(
            pictures.color_jitter_xrays(spark, folder, SeededRandom(epoch=epoch)), 2
        )
    ]
    assert {row.greyed for row, _ in results} == {True, False} and len(
        {row.step_order[0] for row, _ in results}
    ) == 4
    for row, pixels in results:
        values = pixels.reshape(-1, 3) / 255
        assert_allclose(row.means_before, values.mean(axis=0))
        for step in row.step_order:
            if step == "hue":
                values = np.array([shift_hue(pixel, row.hue) for pixel in values])
            else:
                base = {
                    "brightness": 0,
                    "contrast": to_greyscale(values).mean(),
                    "saturation": to_greyscale(values),
                }[step]
                values = (base + row[step] * (values - base)).clip(0, 1)
        assert_allclose(
            row.means_after,
            (to_greyscale(values).repeat(3, axis=1) if row.greyed else values).mean(
                axis=0
            ),
        )


def test_augmentation_is_deterministic_and_varies_by_epoch(spark, folder):
    first_run, rerun, next_epoch = (
        collect_sorted_rows(
            pictures.blur_xrays(spark, folder, SeededRandom(epoch=epoch))
        )
        for epoch in (1, 1, 2)
    )
    assert first_run == rerun and not {row[3] for row in first_run} & {
        row[3] for row in next_epoch
    }
