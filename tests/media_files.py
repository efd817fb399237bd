"""Helpers for generating small WAV, BMP and PNG test files."""

from __future__ import annotations

import struct
import zlib

import numpy as np


def _riff_chunk(chunk_id: bytes, payload: bytes) -> bytes:
    return (
        chunk_id
        + struct.pack("<I", len(payload))
        + payload
        + b"\0" * (len(payload) % 2)
    )


def encode_wav(samples: np.ndarray, sample_rate: int, metadata: bytes = b"") -> bytes:
    """Encode a (frames, channels) uint8 or int16 array as WAV. Any ``metadata`` precedes it in a LIST chunk."""
    channels = samples.shape[1]
    sample_width = samples.itemsize
    fmt_payload = struct.pack(
        "<HHIIHH",
        1,
        channels,
        sample_rate,
        sample_rate * channels * sample_width,
        channels * sample_width,
        8 * sample_width,
    )
    list_chunk = _riff_chunk(b"LIST", metadata) if metadata else b""
    return _riff_chunk(
        b"RIFF",
        b"WAVE"
        + _riff_chunk(b"fmt ", fmt_payload)
        + list_chunk
        + _riff_chunk(b"data", samples.tobytes()),
    )


def make_sine_wave(
    frequency_hz: float, sample_rate: int = 8000, seconds: float = 0.5
) -> np.ndarray:
    """Generate a mono sine wave at half of full-scale amplitude."""
    return (
        16384
        * np.sin(
            2
            * np.pi
            * frequency_hz
            * np.arange(int(sample_rate * seconds))
            / sample_rate
        )
    ).astype("<i2")[:, None]


def encode_bmp(
    pixels: np.ndarray, palette: np.ndarray | None = None, top_down: bool = False
) -> bytes:
    """Encode (height, width, 3) RGB bytes, or (height, width) indices into an RGB ``palette``, as BMP."""
    height, width = pixels.shape[:2]
    scanlines = (
        (pixels[..., ::-1] if palette is None else pixels)
        .astype(np.uint8)
        .reshape(height, -1)
    )
    pixel_data = np.pad(
        scanlines if top_down else scanlines[::-1],
        [(0, 0), (0, -scanlines.shape[1] % 4)],
    ).tobytes()
    colour_table = (
        b""
        if palette is None
        else np.pad(palette[:, ::-1], [(0, 0), (0, 1)]).astype(np.uint8).tobytes()
    )
    bit_depth = 24 if palette is None else 8
    offset = 54 + len(colour_table)
    signed_height = -height if top_down else height
    info_header = struct.pack(
        "<IiiHHIIiiII",
        40,
        width,
        signed_height,
        1,
        bit_depth,
        0,
        len(pixel_data),
        0,
        0,
        len(colour_table) // 4,
        0,
    )
    return (
        b"BM"
        + struct.pack("<IHHI", offset + len(pixel_data), 0, 0, offset)
        + info_header
        + colour_table
        + pixel_data
    )


def encode_png(pixels: np.ndarray) -> bytes:
    """Encode a (height, width, channels) array as an 8-bit greyscale (1 channel) or RGB (3 channels) PNG."""
    height, width, channels = pixels.shape
    scanlines = np.pad(
        pixels.astype(np.uint8).reshape(height, -1), [(0, 0), (1, 0)]
    ).tobytes()
    header = struct.pack(">IIBB3x", width, height, 8, 2 if channels == 3 else 0)
    chunks = [b"IHDR" + header, b"IDAT" + zlib.compress(scanlines), b"IEND"]
    framed_chunks = [
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed_chunks)


def make_noise_image(seed: int, height: int = 7, width: int = 5) -> np.ndarray:
    """Generate an image of random RGB pixels."""
    return np.random.default_rng(seed).integers(0, 256, (height, width, 3))
