"""Image transform steps. Images are RGB arrays of shape (channels, height, width), with values from 0 to 255."""

from __future__ import annotations

import struct
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from foldline.media.steps import (
    TransformFn,
    LazyData,
    Row,
    Step,
    UnreadableFileError,
    decode_file,
    materialize_data,
)

# Per-channel ImageNet mean and standard deviation, used to normalise inputs for pretrained networks.
IMAGENET_MEAN = (0.485, 0.456, 0.406)
IMAGENET_STD = (0.229, 0.224, 0.225)

_FILE_HEADER_BYTES, _INFO_HEADER_BYTES = 14, 40
# Pixel offset, info header size, width, height, bits per pixel, compression and palette size.
_BMP_HEADER_FORMAT = "<10xIIii2xHI12xI"


def decode_bmp(content: bytes) -> np.ndarray:
    """Decode an uncompressed 8- or 24-bit BMP into a (height, width, 3) uint8 RGB array, top row first."""
    if not content.startswith(b"BM"):
        raise UnreadableFileError("unknown_format")
    if len(content) < struct.calcsize(_BMP_HEADER_FORMAT):
        raise UnreadableFileError("cut_off")
    offset, info_bytes, width, height, bit_depth, compression, n_colours = (
        struct.unpack_from(_BMP_HEADER_FORMAT, content)
    )
    if (
        info_bytes < _INFO_HEADER_BYTES
        or bit_depth not in (8, 24)
        or compression
        or width <= 0
        or height == 0
    ):
        raise UnreadableFileError("unsupported_format")
    row_bytes = width * bit_depth // 8
    stride = (row_bytes + 3) // 4 * 4
    if len(content) < offset + stride * abs(height):
        raise UnreadableFileError("cut_off")
    rows = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )[:, :row_bytes]
    if bit_depth == 8:
        palette = content[_FILE_HEADER_BYTES + info_bytes : offset][
            : 4 * (n_colours or 256)
        ]
        pixels = np.frombuffer(palette.ljust(4 * 256, b"\0"), np.uint8).reshape(-1, 4)[
            rows
        ]
    else:
        pixels = rows.reshape(-1, width, 3)
    return pixels[:: -1 if height > 0 else 1, :, 2::-1]


def encode_bmp(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, 3) uint8 RGB array as an uncompressed 24-bit BMP."""
    height, width = pixels.shape[:2]
    pixel_data = np.pad(
        pixels[::-1, :, ::-1].reshape(height, -1), [(0, 0), (0, -3 * width % 4)]
    ).tobytes()
    offset = _FILE_HEADER_BYTES + _INFO_HEADER_BYTES
    header = struct.pack(
        "<2sI4xIIiiHH24x",
        b"BM",
        offset + len(pixel_data),
        offset,
        _INFO_HEADER_BYTES,
        width,
        height,
        1,
        24,
    )
    return header + pixel_data


def to_rgb_bytes(image: np.ndarray) -> bytes:
    """Round and clip the image to uint8 and return interleaved RGB bytes, top row first."""
    return np.rint(image).clip(0, 255).astype(np.uint8).transpose(1, 2, 0).tobytes()


def load_image(decoder: Callable[[bytes], np.ndarray] = decode_bmp) -> Step:
    """Decode a file and report ``width`` and ``height``. The decoder must return a (height, width, 3) RGB array."""

    def apply(content: bytes | None, row: Row) -> np.ndarray:
        pixels = decode_file(content, decoder)
        row["height"], row["width"] = pixels.shape[:2]
        return np.ascontiguousarray(pixels.transpose(2, 0, 1), dtype=np.float64)

    return Step(apply, {"width": "int", "height": "int"})


def broadcast_channels(plane: np.ndarray, channels: int = 3) -> np.ndarray:
    """Broadcast a single plane to a read-only multi-channel image without copying."""
    return np.broadcast_to(plane, (channels, *plane.shape[-2:]))


def with_greyscale_fast_path(transform: TransformFn) -> TransformFn:
    """Wrap a transform so that it computes and stores only one channel for greyscale images.

    The transform must map identical input channels to identical output channels.
    """

    def apply(image: np.ndarray, row: Row) -> np.ndarray:
        if image.strides[0] == 0 or all(
            np.array_equal(image[0], channel) for channel in image[1:]
        ):
            return broadcast_channels(transform(image[:1], row), len(image))
        return transform(image, row)

    return apply


@lru_cache(maxsize=4)
def _bilinear_weights(old: int, new: int) -> np.ndarray:
    """Return the interpolation matrix for one axis. When downsampling, the triangle filter widens to avoid aliasing."""
    scale = old / new
    distance = np.abs(np.arange(old) + 0.5 - (np.arange(new)[:, None] + 0.5) * scale)
    weights = np.maximum(0.0, 1.0 - distance / max(1.0, scale))
    return weights / weights.sum(axis=1, keepdims=True)


def resize(size: int) -> Step:
    """Resize to ``size`` by ``size`` using bilinear interpolation with antialiasing."""

    def apply(image: np.ndarray, _: Row) -> np.ndarray:
        height, width = image.shape[1:]
        return _bilinear_weights(height, size) @ (
            image @ _bilinear_weights(width, size).T
        )

    return Step(with_greyscale_fast_path(apply), in_place=False)


def center_crop(size: int) -> Step:
    """Crop to the central ``size`` by ``size`` pixels, zero-padding smaller images."""

    def apply(image: np.ndarray, _: Row) -> np.ndarray:
        padding = [max(size - extent, 0) for extent in image.shape[1:]]
        if any(padding):
            image = np.pad(
                image, [(0, 0), *((pad // 2, pad - pad // 2) for pad in padding)]
            )
        top, left = (round((extent - size) / 2) for extent in image.shape[1:])
        return image[:, top : top + size, left : left + size]

    return Step(apply, in_place=False)


def _blur_axis(image: np.ndarray, axis: int, kernel: np.ndarray) -> np.ndarray:
    radius = len(kernel) // 2
    pad_width = [
        (radius, radius) if dim == axis else (0, 0) for dim in range(image.ndim)
    ]
    padded = np.pad(image, pad_width, mode="reflect")
    if axis == image.ndim - 1:
        # Padding separates adjacent rows, so a single 1-D correlation can blur the flattened array.
        return np.correlate(padded.ravel(), kernel, "same").reshape(padded.shape)[
            ..., radius : -radius or None
        ]
    return (
        np.lib.stride_tricks.sliding_window_view(padded, len(kernel), axis=axis)
        @ kernel
    )


@lru_cache(maxsize=4)
def _blur_pooling_weights(extent: int, taps: int, stretches: int) -> np.ndarray:
    """Return each pixel's weight per blur kernel tap when average-pooling an axis into ``stretches`` equal bins."""
    source_indices = np.pad(np.arange(extent), taps // 2, mode="reflect")
    bin_size = extent // stretches
    weights = np.zeros((taps, stretches, extent))
    for tap in range(taps):
        np.add.at(
            weights[tap],
            (np.arange(extent) // bin_size, source_indices[tap : tap + extent]),
            1 / bin_size,
        )
    return weights.reshape(taps, -1)


@dataclass(frozen=True, eq=False)
class LazyBlurredImage(LazyData):
    """An image with a lazily evaluated separable blur and optional normalisation.

    ``down`` and ``across`` are the vertical and horizontal kernels. Edges use reflect padding.
    """

    image: np.ndarray
    down: np.ndarray
    across: np.ndarray
    normalize: TransformFn | None = None

    def _finished(self, blur: TransformFn) -> np.ndarray:
        blurred = with_greyscale_fast_path(blur)(self.image, {})
        return self.normalize(blurred, {}) if self.normalize else blurred

    def settle(self) -> np.ndarray:
        """Materialize the full-resolution image."""
        return self._finished(
            lambda image, _: _blur_axis(_blur_axis(image, 2, self.across), 1, self.down)
        )

    def square_means(self, grid_size: int) -> np.ndarray:
        """Average-pool each channel to ``grid_size`` by ``grid_size``.

        Blurring and pooling are both linear, so they are fused into one matrix product.
        """
        row_weights, column_weights = (
            (kernel @ _blur_pooling_weights(extent, len(kernel), grid_size)).reshape(
                grid_size, extent
            )
            for kernel, extent in zip((self.down, self.across), self.image.shape[1:])
        )
        return self._finished(lambda image, _: row_weights @ image @ column_weights.T)


def normalize_image(
    mean: Sequence[float] | float, std: Sequence[float] | float
) -> Step:
    """Scale values to the range 0 to 1, then subtract each channel's ``mean`` and divide by its ``std``."""
    offset, scale = (255 * np.reshape(value, (-1, 1, 1)) for value in (mean, std))

    def apply(image: np.ndarray, _: Row) -> np.ndarray:
        centred = np.subtract(image, offset, order="C")
        return np.divide(centred, scale, out=centred)

    def apply_lazy(image: np.ndarray | LazyData, row: Row) -> np.ndarray | LazyData:
        if isinstance(image, LazyBlurredImage) and not image.normalize:
            return LazyBlurredImage(image.image, image.down, image.across, apply)
        return apply(materialize_data(image), row)

    return Step(apply, in_place=False, deferring=apply_lazy)
