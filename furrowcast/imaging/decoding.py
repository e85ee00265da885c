"""Decode image file bytes to 8-bit RGB pixels.

Uses Pillow when it is installed. Otherwise, a fallback decoder handles basic PNG and BMP files,
and any other image type fails the job so that valid photos are never quarantined.
"""

import importlib.util
import io
import re
import struct
import zlib

import numpy as np

# A valid image above this pixel count fails the job before it can exhaust a task's memory.
MAX_PIXELS = 200_000_000

# Magic bytes for JPEG, GIF, WebP and TIFF files.
_OTHER_SIGNATURES = re.compile(
    rb"\xff\xd8\xff|GIF8[79]a|RIFF....WEBP|II\*\0|MM\0\*", re.DOTALL
)
_BMP_HEADER_SIZES = (12, 40, 52, 56, 64, 108, 124)
_MAX_DEFLATE_RATIO = 1032
_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_PNG_CHANNELS = {
    0: 1,
    2: 3,
    3: 1,
    4: 2,
    6: 4,
}  # grey, RGB, palette, grey with alpha, RGBA
_PNG_PALETTE = 3
_ORIENTATION_TAG = 0x0112


class UnreadablePhoto(ValueError):
    """The file is empty, truncated, corrupt or not an image."""


class UndecodablePhoto(RuntimeError):
    """The image may be valid, but this executor cannot decode it."""


def decode(content: bytes) -> tuple[np.ndarray, int]:
    """Return the (height, width, 3) pixels as stored, and the EXIF orientation (1 to 8).

    Palette and greyscale images are expanded to RGB. Alpha is dropped without blending.
    """
    if not content:
        raise UnreadablePhoto("the file is empty")
    if has_pillow():
        return _decode_with_pillow(content)
    try:
        if content.startswith(_PNG_SIGNATURE):
            return _decode_png(content)
        if content.startswith(b"BM"):
            return _decode_bmp(content), 1
    except (struct.error, zlib.error, KeyError, ValueError) as exc:
        raise UnreadablePhoto(f"the image is cut short or damaged: {exc}") from exc
    if _OTHER_SIGNATURES.match(content):
        raise _missing_pillow_error("JPEG, GIF, WebP and TIFF files")
    raise UnreadablePhoto("the file is not an image")


def has_pillow() -> bool:
    """Return whether Pillow is available in this process."""
    return importlib.util.find_spec("PIL") is not None


def _missing_pillow_error(file_types: str) -> UndecodablePhoto:
    return UndecodablePhoto(f"Install Pillow on the executors to read {file_types}")


def _check_size(width: int, height: int, has_enough_data: bool) -> None:
    if width < 1 or height < 1 or not has_enough_data:
        raise ValueError(
            f"its data cannot hold the {width} x {height} pixels that it claims"
        )
    if width * height > MAX_PIXELS:
        raise UndecodablePhoto(
            f"A photo of {width} x {height} pixels is too large to decode"
        )


def _decode_bmp(content: bytes) -> np.ndarray:
    offset, header_size, width, height, _, bit_depth, compression = struct.unpack_from(
        "<IIiiHHI", content, 10
    )
    if header_size not in _BMP_HEADER_SIZES:
        raise ValueError("it has no bitmap header")
    if header_size < 40 or bit_depth != 24 or compression:
        raise _missing_pillow_error("BMP files other than plain 24-bit ones")
    stride = (3 * width + 3) // 4 * 4
    _check_size(width, abs(height), offset + stride * abs(height) <= len(content))
    rows = np.frombuffer(content, np.uint8, stride * abs(height), offset).reshape(
        -1, stride
    )
    pixels = rows[:, : 3 * width].reshape(-1, width, 3)[:, :, ::-1]
    return pixels[::-1] if height > 0 else pixels


def _png_chunks(content: bytes) -> dict[bytes, bytearray]:
    """Read chunks through IEND, verify their CRCs and concatenate their data by chunk type."""
    chunks: dict[bytes, bytearray] = {}
    offset = len(_PNG_SIGNATURE)
    while b"IEND" not in chunks:
        size, chunk_type = struct.unpack_from(">I4s", content, offset)
        data, checksum = struct.unpack_from(f">{size}sI", content, offset + 8)
        if zlib.crc32(data, zlib.crc32(chunk_type)) != checksum:
            raise ValueError("a checksum does not match")
        chunks.setdefault(chunk_type, bytearray()).extend(data)
        offset += size + 12
    return chunks


def _decode_png(content: bytes) -> tuple[np.ndarray, int]:
    chunks = _png_chunks(content)
    width, height, bit_depth, colour_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", chunks[b"IHDR"]
    )
    if bit_depth != 8 or interlaced:
        raise _missing_pillow_error(
            "interlaced PNG files and those of other depths than 8 bits"
        )
    channels = _PNG_CHANNELS[colour_type]
    stride = 1 + width * channels
    _check_size(
        width, height, height * stride <= _MAX_DEFLATE_RATIO * len(chunks[b"IDAT"])
    )
    decompressed = zlib.decompressobj().decompress(chunks[b"IDAT"], height * stride)
    scanlines = np.frombuffer(decompressed, np.uint8).reshape(height, stride)
    samples = _unfilter(
        scanlines[:, 1:].reshape(height, width, channels), scanlines[:, 0]
    )
    if colour_type == _PNG_PALETTE:
        palette = np.frombuffer(
            chunks[b"PLTE"].ljust(3 * 256, b"\0"), np.uint8
        ).reshape(256, 3)
        pixels = palette.take(samples[:, :, 0], axis=0)
    else:
        pixels = (
            samples[:, :, :3] if channels >= 3 else samples[:, :, :1].repeat(3, axis=2)
        )
    return pixels, _exif_orientation(bytes(chunks.get(b"eXIf", b"")))


def _unfilter(residuals: np.ndarray, filter_types: np.ndarray) -> np.ndarray:
    """Reverse PNG scanline filters, which predict from the left, upper and upper-left pixels.

    Pixels on an anti-diagonal are independent, so each diagonal is one vectorised NumPy step.
    """
    if not filter_types.any():
        return residuals
    height, width, channels = residuals.shape
    # After zero-padding the top and left and flattening, a diagonal is a slice with step `width`.
    padded = (
        np.pad(residuals, ((1, 0), (1, 0), (0, 0)))
        .reshape(-1, channels)
        .astype(np.int16)
    )
    for diagonal in range(height + width - 1):
        start, stop = max(0, diagonal - width + 1), min(height, diagonal + 1)
        up_left, up, left, current = (
            padded[diagonal + offset :: width][start:stop]
            for offset in (0, 1, width + 1, width + 2)
        )
        dist_left, dist_up, dist_up_left = np.abs(
            [up - up_left, left - up_left, left + up - 2 * up_left]
        )
        nearest_above = np.where(dist_up <= dist_up_left, up, up_left)
        paeth = np.where(
            dist_left <= np.minimum(dist_up, dist_up_left), left, nearest_above
        )
        current += filter_types[start:stop, None].choose(
            [0, left, up, (left + up) >> 1, paeth]
        )
        current &= 255
    return padded.reshape(height + 1, width + 1, channels)[1:, 1:].astype(np.uint8)


def _exif_orientation(exif: bytes) -> int:
    exif = exif.removeprefix(b"Exif\0\0")
    try:
        byte_order = {b"II": "<", b"MM": ">"}[exif[:2]]
        (ifd_offset,) = struct.unpack_from(byte_order + "I", exif, 4)
        (n_entries,) = struct.unpack_from(byte_order + "H", exif, ifd_offset)
        for offset in range(ifd_offset + 2, ifd_offset + 2 + 12 * n_entries, 12):
            tag, field_type = struct.unpack_from(byte_order + "HH", exif, offset)
            if tag == _ORIENTATION_TAG:
                return _orientation_or_default(
                    struct.unpack_from(
                        byte_order + {3: "H", 4: "I"}[field_type], exif, offset + 8
                    )[0]
                )
    except (KeyError, struct.error):
        pass
    return 1


def _orientation_or_default(orientation: object) -> int:
    return orientation if orientation in range(1, 9) else 1


def _decode_with_pillow(content: bytes) -> tuple[np.ndarray, int]:
    from PIL import Image

    try:
        with Image.open(io.BytesIO(content)) as image:
            image.verify()
        with Image.open(io.BytesIO(content)) as image:
            return np.asarray(image.convert("RGB")), _orientation_or_default(
                image.getexif().get(_ORIENTATION_TAG)
            )
    except Image.DecompressionBombError as exc:
        raise UndecodablePhoto(str(exc)) from exc
    except (OSError, ValueError, SyntaxError) as decode_error:
        raise UnreadablePhoto(str(decode_error)) from decode_error
