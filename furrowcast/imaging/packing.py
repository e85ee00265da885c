"""Lossless compression of 8-bit RGB pixels for storage.

Parquet codecs rely on repeated byte sequences, which are rare in photos. Neighbouring pixels have
similar values, so delta encoding produces small numbers that compress well with DEFLATE.
"""

import zlib

import numpy as np


def pack(pixels: np.ndarray) -> bytes:
    """Delta-encode pixels vertically, then horizontally (modulo 256), and compress with zlib."""
    for axis in (0, 1):
        pixels = np.diff(pixels, axis=axis, prepend=np.uint8(0))
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return compressor.compress(pixels.tobytes()) + compressor.flush()


def unpack(packed: bytes, width: int) -> np.ndarray:
    """Restore the (height, width, 3) pixel array from the output of `pack`."""
    deltas = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(-1, width, 3)
    return deltas.cumsum(axis=1, dtype=np.uint8).cumsum(axis=0, dtype=np.uint8)
