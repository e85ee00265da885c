"""Column expressions that inspect photo file bytes without decoding the image."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    conv,
    lit,
    octet_length,
    substr,
    substring,
    when,
    zeroifnull,
)

# Magic-byte patterns per format, in hex. The BMP pattern also checks for a known header size.
SIGNATURES = {
    "jpeg": "FFD8FF",
    "png": "89504E470D0A1A0A",
    "bmp": "424D.{24}(0C|28|34|38|40|6C|7C)000000",
    "gif": "474946383[79]61",
    "webp": "52494646.{8}57454250",
    "tiff": "(49492A00|4D4D002A)",
}
_SIGNATURE_BYTES = 18
_END_MARKERS = {"jpeg": b"\xff\xd9", "png": b"IEND"}


def detect_photo_format(content: Column | str = "content") -> Column:
    """Detect the image format from the file's magic bytes; return null if none match."""
    header_hex = F.hex(substring(content, 1, _SIGNATURE_BYTES))
    return coalesce(
        *[
            when(header_hex.rlike(f"^{pattern}"), fmt)
            for fmt, pattern in SIGNATURES.items()
        ]
    )


def format_from_suffix(suffix: Column | str) -> Column:
    """Map a lower-case file extension, including its leading dot, to a format name."""
    ext = substr(suffix, lit(2))
    return when(ext == "jpg", "jpeg").when(ext == "tif", "tiff").otherwise(ext)


def detect_photo_fault(content: Column | str = "content") -> Column:
    """Return 'empty', 'not_an_image' or 'cut_short' for an invalid photo file, otherwise null.

    A file is truncated ('cut_short') if it has no end marker or is smaller than its header declares.
    Trailing bytes are allowed because cameras append their own data. Detecting internal corruption,
    or truncation of a GIF, a TIFF or a JPEG with an embedded thumbnail, requires decoding.
    """
    photo_format = detect_photo_format(content)
    size_bytes = zeroifnull(octet_length(content))
    truncation_checks = {
        fmt: ~contains(content, lit(marker)) for fmt, marker in _END_MARKERS.items()
    }
    truncation_checks["bmp"] = size_bytes < _read_uint32_le(content, 2)
    truncation_checks["webp"] = size_bytes < 8 + _read_uint32_le(content, 4)
    is_truncated = coalesce(
        *[when(photo_format == fmt, check) for fmt, check in truncation_checks.items()]
    )
    fault = when(size_bytes == 0, "empty").when(photo_format.isNull(), "not_an_image")
    return fault.when(is_truncated, "cut_short")


def _read_uint32_le(content: Column | str, offset: int) -> Column:
    """Read a little-endian unsigned 32-bit integer at the zero-based `offset`."""
    big_endian_bytes = [
        substring(content, offset + position, 1) for position in (4, 3, 2, 1)
    ]
    return conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("long")
