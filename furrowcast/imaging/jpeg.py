"""Encode JPEG files with Pillow, falling back to a built-in baseline encoder (ITU-T T.81)."""

import io
import struct

import numpy as np

from furrowcast.imaging.decoding import has_pillow

# Example luminance and chrominance quantisation tables from T.81 Annex K, in row-major order.
_LUMINANCE_QUANT_TABLE = [
    [16, 11, 10, 16, 24, 40, 51, 61],
    [12, 12, 14, 19, 26, 58, 60, 55],
    [14, 13, 16, 24, 40, 57, 69, 56],
    [14, 17, 22, 29, 51, 87, 80, 62],
    [18, 22, 37, 56, 68, 109, 103, 77],
    [24, 35, 55, 64, 81, 104, 113, 92],
    [49, 64, 78, 87, 103, 121, 120, 101],
    [72, 92, 95, 98, 112, 100, 103, 99],
]
_CHROMINANCE_QUANT_TABLE = [
    [17, 18, 24, 47, 99, 99, 99, 99],
    [18, 21, 26, 66, 99, 99, 99, 99],
    [24, 26, 56, 99, 99, 99, 99, 99],
    [47, 66, 99, 99, 99, 99, 99, 99],
    *[[99] * 8] * 4,
]

_TO_YCBCR = np.float32(
    [[0.299, 0.587, 0.114], [-0.168736, -0.331264, 0.5], [0.5, -0.418688, -0.081312]]
)
_ROW, _COLUMN = np.divmod(np.arange(64), 8)
_ZIGZAG = np.lexsort([np.where((_ROW + _COLUMN) % 2, _ROW, _COLUMN), _ROW + _COLUMN])
_DCT_BASIS = np.cos(np.outer(np.arange(8), np.arange(8) + 0.5) * np.pi / 8) / 2
_DCT_BASIS[0] /= np.sqrt(2)
_BLOCK_TO_ZIGZAG_DCT = np.kron(_DCT_BASIS, _DCT_BASIS)[_ZIGZAG].T.astype(np.float32)

# Symbols below 256 index the AC coefficient table; the rest index the DC difference table.
_DC = 256
_END_OF_BLOCK = 0x00
_SIXTEEN_ZEROS = 0xF0


def encode_jpeg(pixels: np.ndarray, quality: int = 95) -> bytes:
    """Encode 8-bit RGB pixels as JPEG without chroma subsampling. `quality` is 1 to 100."""
    if not has_pillow():
        return _encode_baseline_jpeg(pixels, quality)
    from PIL import Image

    buffer = io.BytesIO()
    Image.fromarray(pixels).save(buffer, "JPEG", quality=quality, subsampling=0)
    return buffer.getvalue()


def _encode_baseline_jpeg(pixels: np.ndarray, quality: int) -> bytes:
    height, width, _ = pixels.shape
    scale_percent = 5000 // quality if quality < 50 else 200 - 2 * quality
    base_tables = np.reshape(
        [_LUMINANCE_QUANT_TABLE, _CHROMINANCE_QUANT_TABLE], (2, 64)
    )[:, _ZIGZAG]
    quant_tables = (
        ((base_tables * scale_percent + 50) // 100).clip(1, 255).astype(np.uint8)
    )

    padded = np.pad(pixels, ((0, -height % 8), (0, -width % 8), (0, 0)), "edge")
    ycbcr = np.rint(np.float32(padded).reshape(-1, 3) @ _TO_YCBCR.T) - np.float32(
        [128, 0, 0]
    )
    blocks = (
        ycbcr.reshape(len(padded) // 8, 8, -1, 8, 3)
        .transpose(0, 2, 4, 1, 3)
        .reshape(-1, 64)
    )
    coeffs = np.rint(
        (blocks @ _BLOCK_TO_ZIGZAG_DCT).reshape(-1, 3, 64) / quant_tables[[0, 1, 1]]
    )
    coeffs[:, :, 0] = np.diff(coeffs[:, :, 0], axis=0, prepend=0)

    symbols, values = _run_length_symbols(coeffs.reshape(-1, 64).astype(np.int32))
    codes, lengths = np.zeros((2, 2, 256), np.int64)
    counts = np.bincount(symbols, minlength=512).reshape(2, 256)
    ac_table, dc_table = map(_fill_prefix_code, counts, codes, lengths)
    n_bits = symbols & 15
    codewords = codes.ravel()[symbols] << n_bits | (values - (values < 0)) & (
        (1 << n_bits) - 1
    )
    return b"".join(
        [
            b"\xff\xd8",
            _segment(0xE0, b"JFIF\0" + struct.pack(">BBBHHBB", 1, 1, 0, 1, 1, 0, 0)),
            _segment(
                0xDB,
                b"\0" + quant_tables[0].tobytes() + b"\1" + quant_tables[1].tobytes(),
            ),
            _segment(
                0xC0,
                struct.pack(">BHHB", 8, height, width, 3) + b"\1\x11\0\2\x11\1\3\x11\1",
            ),
            _segment(0xC4, b"\0" + dc_table + b"\x10" + ac_table),
            _segment(0xDA, b"\3\1\0\2\0\3\0\0\x3f\0"),
            _packed(codewords, lengths.ravel()[symbols] + n_bits).replace(
                b"\xff", b"\xff\0"
            ),
            b"\xff\xd9",
        ]
    )


def _segment(marker: int, data: bytes) -> bytes:
    return struct.pack(">BBH", 0xFF, marker, len(data) + 2) + data


def _run_length_symbols(blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the blocks in order, returning the symbols and their coefficient values."""
    emit_mask = np.column_stack(
        [np.ones(len(blocks), bool), blocks[:, 1:] != 0, blocks[:, 63] == 0]
    )
    positions = np.nonzero(emit_mask)[1]
    values = np.pad(blocks, ((0, 0), (0, 1)))[emit_mask]
    zero_runs = np.where(positions % 64 == 0, 0, np.diff(positions, prepend=0) - 1)
    symbols = (
        np.where(positions == 0, _DC, _END_OF_BLOCK)
        | (zero_runs & 15) << 4
        | np.frexp(values)[1]
    )
    indices = np.cumsum(1 + zero_runs // 16) - 1
    all_symbols = np.full(indices[-1] + 1, _SIXTEEN_ZEROS)
    all_values = np.zeros(indices[-1] + 1, int)
    all_symbols[indices], all_values[indices] = symbols, values
    return all_symbols, all_values


def _fill_prefix_code(
    counts: np.ndarray, codes: np.ndarray, lengths: np.ndarray
) -> bytes:
    """Fill `codes` and `lengths` with Shannon codes of up to 16 bits; return the DHT table data."""
    used_symbols = np.flatnonzero(counts)
    weights = np.maximum(counts[used_symbols], counts.sum() / 2**15)
    lengths[used_symbols] = np.ceil(np.log2((weights.sum() + 1) / weights))
    sorted_symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
    spans = 1 << (16 - lengths[sorted_symbols])
    codes[sorted_symbols] = (np.cumsum(spans) - spans) // spans
    return bytes(
        [*np.bincount(lengths[used_symbols], minlength=17)[1:], *sorted_symbols]
    )


def _packed(codewords: np.ndarray, lengths: np.ndarray) -> bytes:
    """Pack codewords of up to 32 bits into a bitstream, padding the last byte with 1 bits."""
    pad_bits = -lengths.sum() % 8
    codewords = np.append(codewords, (1 << pad_bits) - 1)
    lengths = np.append(lengths, pad_bits)
    bit_offsets = np.cumsum(lengths) - lengths
    word_indices = bit_offsets // 32
    shifted = codewords.astype(np.uint64) << (64 - bit_offsets % 32 - lengths).astype(
        np.uint64
    )
    packed_words = np.bincount(
        np.append(word_indices, word_indices + 1),
        np.append(shifted >> 32, shifted & 0xFFFFFFFF),
    )
    return packed_words.astype(">u4").tobytes()[: lengths.sum() // 8]
