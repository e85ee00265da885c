"""Rotate, crop, resize and warp (height, width, 3) pixel arrays."""

import math

import numpy as np

_LANCZOS_LOBES = 3
_BAND_INPUT_ROWS = 256


def apply_exif_orientation(pixels: np.ndarray, orientation: int) -> np.ndarray:
    """Rotate and flip pixels according to their EXIF orientation."""
    if orientation >= 5:
        pixels = pixels.swapaxes(0, 1)
    if orientation in (2, 3, 6, 7):
        pixels = pixels[:, ::-1]
    return pixels[::-1] if orientation in (3, 4, 7, 8) else pixels


def centre_crop_box(width: int, height: int) -> tuple[int, int, int]:
    """Return (left, top, side) of the largest centred square, with offsets rounded down."""
    side = min(width, height)
    return (width - side) // 2, (height - side) // 2, side


def lanczos_resize(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize a square image to 8-bit pixels with a Lanczos-3 kernel, widened when downsampling."""
    side = len(pixels)
    scale = side / size
    filter_scale = max(scale, 1.0)
    centres = (np.arange(size)[:, None] + 0.5) * scale - 0.5
    radius = math.ceil(_LANCZOS_LOBES * filter_scale)
    taps = np.floor(centres).astype(int) + np.arange(1 - radius, radius + 1)
    distance = (taps - centres) / filter_scale
    valid_mask = (np.abs(distance) < _LANCZOS_LOBES) & (taps >= 0) & (taps < side)
    weights = np.sinc(distance) * np.sinc(distance / _LANCZOS_LOBES) * valid_mask
    matrix = _weight_matrix(taps, weights / weights.sum(axis=1, keepdims=True), side)
    resized = _resample(pixels, matrix, matrix)
    return np.rint(resized, out=resized).clip(0, 255, out=resized).astype(np.uint8)


def bilinear_resize(pixels: np.ndarray, size: int) -> np.ndarray:
    """Resize an image to a square float array, without cropping or antialiasing."""

    def build_axis_weights(length: int) -> np.ndarray:
        centres = (np.arange(size)[:, None] + 0.5) * length / size - 0.5
        taps = np.floor(centres).astype(int) + np.arange(2)
        return _weight_matrix(taps, 1 - np.abs(taps - centres), length)

    return _resample(
        pixels, build_axis_weights(pixels.shape[0]), build_axis_weights(pixels.shape[1])
    )


def _weight_matrix(taps: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Build a dense (outputs, `length`) weight matrix, clamping out-of-range taps to the edge."""
    flat_indices = np.arange(len(taps))[:, None] * length + taps.clip(0, length - 1)
    flat_weights = np.bincount(
        flat_indices.ravel(), weights.ravel(), len(taps) * length
    )
    return flat_weights.astype(np.float32).reshape(len(taps), length)


def _resample(
    pixels: np.ndarray, y_weights: np.ndarray, x_weights: np.ndarray
) -> np.ndarray:
    return _resample_rows(
        y_weights, _resample_rows(x_weights, pixels.swapaxes(0, 1)).swapaxes(0, 1)
    )


def _resample_rows(weights: np.ndarray, pixels: np.ndarray) -> np.ndarray:
    """Multiply `weights` by the image rows, in bands to skip zero weights on large images."""
    size, length = weights.shape
    resampled = np.empty((size, *pixels.shape[1:]), np.float32)
    band_size = max(1, size * _BAND_INPUT_ROWS // length)
    for start in range(0, size, band_size):
        band_weights = weights[start : start + band_size]
        row_indices = np.flatnonzero(band_weights.any(axis=0))
        rows = (
            pixels[row_indices]
            .reshape(len(row_indices), -1)
            .astype(np.float32, copy=False)
        )
        np.matmul(
            band_weights[:, row_indices],
            rows,
            out=resampled[start : start + band_size].reshape(len(band_weights), -1),
        )
    return resampled


def warp(pixels: np.ndarray, flip: bool, angle_deg: float, zoom: float) -> np.ndarray:
    """Flip horizontally if `flip`, then rotate counter-clockwise and scale by 1 / `zoom`.

    The square image is transformed about its centre in one bilinear pass, with symmetric padding.
    """
    size = len(pixels)
    centre = (size - 1) / 2
    coords = np.arange(size, dtype=np.float32) - centre
    cos, sin = (
        zoom * trig_fn(math.radians(angle_deg)) for trig_fn in (math.cos, math.sin)
    )
    margin = max(0, math.ceil(centre * (abs(cos) + abs(sin) - 1))) + 2
    x = cos * coords - sin * coords[:, None] + (centre + margin)
    y = sin * coords + cos * coords[:, None] + (centre + margin)
    left, top = np.floor(x), np.floor(y)
    x_frac = x - left
    y_frac = y - top
    stride = size + 2 * margin
    top_left = top.astype(np.intp) * stride + left.astype(np.intp)

    source = np.moveaxis(pixels[:, ::-1] if flip else pixels, 2, 0)
    planes = np.pad(source, ((0, 0), (margin, margin), (margin, margin)), "symmetric")
    warped = np.empty((size, size, 3), np.float32)
    for channel, plane in enumerate(
        planes.reshape(3, -1).astype(np.float32, copy=False)
    ):
        a, b, c, d = (
            plane[offset:].take(top_left) for offset in (0, 1, stride, stride + 1)
        )
        upper = a + (b - a) * x_frac
        lower = c + (d - c) * x_frac
        warped[:, :, channel] = upper + (lower - upper) * y_frac
    return warped


def normalise_pixels(pixels: np.ndarray) -> np.ndarray:
    """Scale pixel values from [0, 255] to floats in [-1, 1], the range backbones expect."""
    return pixels.astype(np.float32, copy=False) / np.float32(127.5) - np.float32(1)


def block_means(pixels: np.ndarray, grid_size: int) -> np.ndarray:
    """Average-pool a square image to `grid_size` x `grid_size`; flatten by row, column, channel."""
    block_size = len(pixels) // grid_size
    strip_means = pixels.reshape(grid_size, block_size, -1).mean(axis=1, dtype=float)
    return strip_means.reshape(grid_size, grid_size, block_size, 3).mean(axis=2).ravel()
