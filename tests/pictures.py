"""Synthetic image files and slow, per-pixel reference implementations of the resampling code."""

import math
import struct
import zlib
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from furrowcast.learning.model import BACKBONE, Layer, Model
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import create_local_df

CROP_COLOURS = {"alfalfa": (40, 150, 60), "garbanzo": (170, 150, 90)}


def noise(height: int, width: int, channels: int = 3, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def png_chunk(chunk_type: bytes, data: bytes) -> bytes:
    return (
        struct.pack(">I", len(data))
        + chunk_type
        + data
        + struct.pack(">I", zlib.crc32(chunk_type + data))
    )


def exif(orientation: int, byte_order: str = "<") -> bytes:
    """Build an EXIF block with one unrelated tag followed by the orientation tag."""
    entries = struct.pack(
        byte_order + "HHIHH" * 2, 0x0100, 3, 1, 9, 0, 0x0112, 3, 1, orientation, 0
    )
    return (
        {"<": b"II", ">": b"MM"}[byte_order]
        + struct.pack(byte_order + "HIH", 42, 8, 2)
        + entries
    )


def png(
    samples: np.ndarray,
    filters: Sequence[int] = (0,),
    chunks: Mapping[bytes, bytes] | None = None,
) -> bytes:
    """Encode an 8-bit PNG, cycling `filters` per scanline; use indexed colour if PLTE is given."""
    chunks = chunks or {}
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    neighbours = np.stack([padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]])
    left, up, upper_left = neighbours
    paeth = (
        np.abs(neighbours - (left + up - upper_left)).argmin(axis=0).choose(neighbours)
    )
    predictions = [0 * left, left, up, (left + up) // 2, paeth]
    scanlines = b""
    for y in range(height):
        filter_type = filters[y % len(filters)]
        scanlines += (
            bytes([filter_type])
            + (samples[y] - predictions[filter_type][y]).astype(np.uint8).tobytes()
        )
    colour_type = 3 if b"PLTE" in chunks else {1: 0, 2: 4, 3: 2, 4: 6}[channels]
    data = zlib.compress(scanlines)
    all_chunks = [
        (b"IHDR", struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)),
        *chunks.items(),
    ]
    all_chunks += [(b"IDAT", data[:5]), (b"IDAT", data[5:]), (b"IEND", b"")]
    return b"\x89PNG\r\n\x1a\n" + b"".join(png_chunk(*chunk) for chunk in all_chunks)


def bmp(pixels: np.ndarray, top_down: bool = False) -> bytes:
    height, width, _ = pixels.shape
    rows = pixels if top_down else pixels[::-1]
    data = b"".join(row[:, ::-1].tobytes() + bytes(-3 * width % 4) for row in rows)
    info_header = struct.pack(
        "<IiiHHI20x", 40, width, -height if top_down else height, 1, 24, 0
    )
    return b"BM" + struct.pack("<I4xI", 54 + len(data), 54) + info_header + data


def make_crop_photo(class_name: str, seed: int) -> bytes:
    """Generate a small, noisy PNG in the colour of the given crop class."""
    rng = np.random.default_rng(seed)
    colour = CROP_COLOURS[class_name] + rng.normal(0, 12, 3)
    pixels = colour + rng.normal(0, 20, (*rng.integers(6, 20, 2), 3))
    return png(pixels.clip(0, 255).astype(np.uint8))


def make_photo_source(spark: SparkSession, files: Mapping[str, bytes]) -> PhotoSource:
    return PhotoSource.of_table(
        create_local_df(spark, files.items(), "path string, content binary")
    )


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
    return str(folder)


def random_backbone(embedding_dim: int = 12) -> Model:
    rng = np.random.default_rng(1)
    weights = rng.normal(0, 0.15, (embedding_dim, 192))
    bias = rng.normal(0, 0.1, embedding_dim)
    return Model(
        "photo_backbone", BACKBONE, [Layer("relu", weights.tolist(), bias.tolist())]
    )


def reference_lanczos(image: np.ndarray, size: int) -> np.ndarray:
    scale = len(image) / size
    weights = np.zeros((size, len(image)))
    for target, source in np.ndindex(weights.shape):
        x = (source + 0.5 - (target + 0.5) * scale) / max(scale, 1)
        weights[target, source] = np.sinc(x) * np.sinc(x / 3) if abs(x) < 3 else 0
    weights /= weights.sum(axis=1, keepdims=True)
    return np.einsum("ay,yxc,bx->abc", weights, image, weights, optimize=True).clip(
        0, 255
    )


def _sample_bilinear(pixels: np.ndarray, y: float, x: float) -> np.ndarray:
    """Sample the image at (y, x) using bilinear interpolation and symmetric edge padding."""

    def reflect_index(index: int, length: int) -> int:
        return min(index % (2 * length), (-1 - index) % (2 * length))

    value = np.zeros(3)
    for row in (math.floor(y), math.floor(y) + 1):
        for col in (math.floor(x), math.floor(x) + 1):
            pixel = pixels[
                reflect_index(row, pixels.shape[0]), reflect_index(col, pixels.shape[1])
            ]
            value += (1 - abs(y - row)) * (1 - abs(x - col)) * pixel
    return value


def reference_bilinear_resize(pixels: np.ndarray, size: int) -> np.ndarray:
    ys, xs = (
        (np.arange(size) + 0.5) * length / size - 0.5 for length in pixels.shape[:2]
    )
    return np.array([[_sample_bilinear(pixels, y, x) for x in xs] for y in ys])


def reference_warp(
    image: np.ndarray, flipped: bool, angle_deg: float, zoom: float
) -> np.ndarray:
    source = image[:, ::-1] if flipped else image
    centre = (len(image) - 1) / 2
    result = np.zeros(image.shape)
    for y, x in np.ndindex(image.shape[:2]):
        point = (
            complex(x - centre, centre - y)
            * zoom
            * np.exp(-1j * math.radians(angle_deg))
        )
        result[y, x] = _sample_bilinear(
            source, centre - point.imag, centre + point.real
        )
    return result


def reference_embedding(image: np.ndarray, backbone: Model) -> np.ndarray:
    weights = np.array(backbone.layers[0].weights)
    bias = backbone.layers[0].bias
    offsets = range(0, len(image), 8)
    patches = [
        image[y : y + 8, x : x + 8].ravel() / 127.5 - 1
        for y in offsets
        for x in offsets
    ]
    return np.mean([np.maximum(weights @ patch + bias, 0) for patch in patches], axis=0)
