"""Tests for decoding and resampling individual images."""

import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furrowcast.imaging import decoding, geometry
from furrowcast.imaging.decoding import UndecodablePhoto, UnreadablePhoto, decode
from furrowcast.imaging.jpeg import encode_jpeg
from tests.pictures import (
    bmp,
    exif,
    noise,
    png,
    png_chunk,
    reference_lanczos,
    reference_bilinear_resize,
    reference_warp,
)

sides = st.integers(1, 9)


@settings(deadline=None, database=None)
@given(
    sides,
    sides,
    st.integers(1, 4),
    st.lists(st.integers(0, 4), min_size=1),
    st.sampled_from([1, 64]),
)
def test_decodes_png_for_every_colour_type_and_filter(
    height, width, channels, filters, quantization_step
):
    samples = noise(height, width, channels) // quantization_step
    expected = samples[:, :, :3] if channels >= 3 else np.dstack([samples[:, :, 0]] * 3)
    assert np.array_equal(decode(png(samples, filters))[0], expected)


def test_decodes_indexed_png_and_ignores_transparency():
    palette = noise(1, 4)[0]
    indices = noise(3, 5, 1) % 4
    content = png(indices, [4], {b"PLTE": palette.tobytes(), b"tRNS": b"\0"})
    assert np.array_equal(decode(content)[0], palette[indices[:, :, 0]])


@settings(deadline=None, database=None)
@given(sides, sides, st.booleans())
def test_decodes_bmp_in_both_row_orders(height, width, top_down):
    assert np.array_equal(
        decode(bmp(noise(height, width), top_down))[0], noise(height, width)
    )


@pytest.mark.parametrize("encode", [png, bmp])
def test_file_truncated_at_any_offset_is_unreadable(encode):
    content = encode(noise(3, 4))
    for length in range(len(content)):
        with pytest.raises(UnreadablePhoto):
            decode(content[:length])


def test_corrupt_and_oversized_files_are_unreadable():
    # Synthetic inputs: plain text, a flipped bit, and a header declaring oversized dimensions.
    valid_png = png(noise(3, 4))
    oversized_header = png_chunk(
        b"IHDR", struct.pack(">IIBBBBB", 10**5, 10**5, 8, 2, 0, 0, 0)
    )
    corrupt_png = valid_png[:70] + bytes([valid_png[70] ^ 1]) + valid_png[71:]
    for content in (
        b"BMI of the farm cat: 31, rising steadily",
        corrupt_png,
        valid_png[:8] + oversized_header + valid_png[33:],
    ):
        with pytest.raises(UnreadablePhoto):
            decode(content)


@pytest.mark.parametrize(
    ("block", "orientation"),
    [
        (exif(6), 6),
        (exif(3, ">"), 3),
        (exif(0), 1),
        (exif(9), 1),
        (exif(6)[:15], 1),
        (b"junk", 1),
    ],
)
def test_reads_exif_orientation_only_when_valid(block, orientation):
    assert decode(png(noise(2, 2), chunks={b"eXIf": block}))[1] == orientation


def test_other_formats_are_decoded_by_pillow():
    pytest.importorskip("PIL")
    solid_image = np.full((9, 12, 3), (200, 100, 50), np.uint8)
    np.testing.assert_allclose(decode(encode_jpeg(solid_image))[0], solid_image, atol=2)


def test_valid_image_without_decoder_raises_undecodable(monkeypatch):
    monkeypatch.setattr(decoding, "has_pillow", lambda: False)
    for content in (encode_jpeg(noise(8, 8)), b"GIF89a", b"RIFF\n\0\0\0WEBP"):
        with pytest.raises(UndecodablePhoto, match="Install Pillow"):
            decode(content)
    with pytest.raises(UnreadablePhoto):
        decode(b"<html>Not found</html>")


@pytest.mark.parametrize("encode", [png, bmp])
def test_valid_oversized_image_raises_undecodable_instead_of_unreadable(
    monkeypatch, encode
):
    monkeypatch.setattr(decoding, "has_pillow", lambda: False)
    monkeypatch.setattr(decoding, "MAX_PIXELS", 11)
    with pytest.raises(UndecodablePhoto, match="too large"):
        decode(encode(noise(3, 4)))


def test_applies_all_eight_exif_orientations():
    pixels = noise(2, 3)
    rotations = {1: 0, 3: 2, 6: -1, 8: 1}
    mirrored_rotations = {2: 0, 4: 2, 5: 1, 7: -1}
    for orientation, quarter_turns in (rotations | mirrored_rotations).items():
        unrotated = pixels if orientation in rotations else np.fliplr(pixels)
        assert np.array_equal(
            geometry.apply_exif_orientation(pixels, orientation),
            np.rot90(unrotated, quarter_turns),
        )


def test_crop_offsets_are_rounded_down():
    boxes = {(640, 480): (80, 0, 480), (5, 2): (1, 0, 2), (3, 6): (0, 1, 3)}
    assert {size: geometry.centre_crop_box(*size) for size in boxes} == boxes


@pytest.mark.parametrize("side", [1, 5, 16, 37, 700])
def test_lanczos_resize_matches_reference(side):
    pixels = noise(side, side)
    np.testing.assert_allclose(
        geometry.lanczos_resize(pixels, 16), reference_lanczos(pixels, 16), atol=0.501
    )


@pytest.mark.parametrize("shape", [(1, 1), (5, 40), (16, 16), (900, 3)])
def test_bilinear_resize_matches_reference(shape):
    pixels = noise(*shape)
    np.testing.assert_allclose(
        geometry.bilinear_resize(pixels, 16),
        reference_bilinear_resize(pixels, 16),
        atol=1e-3,
    )


@pytest.mark.parametrize(
    "alteration", [(False, 0, 1), (True, 28.8, 1.1), (False, -13, 0.9)]
)
def test_warp_matches_reference(alteration):
    pixels = noise(12, 12)
    np.testing.assert_allclose(
        geometry.warp(pixels, *alteration),
        reference_warp(pixels, *alteration),
        atol=1e-2,
    )


def test_positive_angles_rotate_counter_clockwise():
    pixels = noise(6, 6)
    np.testing.assert_allclose(
        geometry.warp(pixels, False, 90, 1), np.rot90(pixels), atol=1e-2
    )
