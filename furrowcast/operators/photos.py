"""Image preprocessing and augmentation for DataFrames of photos.

Each operator is a single map over Arrow batches that decodes a photo and computes all of its
outputs, so full-size pixels never reach the JVM or a shuffle. Every operator preserves the
input's other columns and adds `readable` and, for an unreadable file, the reason as `error`.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, struct, udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from furrowcast.columns import DEFAULT_SEED
from furrowcast.functions.draws import uniform
from furrowcast.imaging.decoding import UnreadablePhoto, decode
from furrowcast.imaging.geometry import (
    bilinear_resize,
    block_means,
    centre_crop_box,
    lanczos_resize,
    normalise_pixels,
    apply_exif_orientation,
    warp,
)
from furrowcast.imaging.jpeg import encode_jpeg
from furrowcast.imaging.packing import pack, unpack

IMAGE_SIZE = 160
JPEG_QUALITY = 95
CHANNEL_MEANS = ["mean_red", "mean_green", "mean_blue"]

AUGMENTED_COPIES = 2
MAX_ROTATION_DEG = 0.08 * 360
MAX_ZOOM = 0.1

_ROWS_PER_OUTPUT_BATCH = 32

Photo = Mapping[str, Any]
# Loads a row as a square model input image, with pixel values in [0, 255].
Loader = Callable[[Photo, int], np.ndarray]


def map_photos(
    photos: DataFrame,
    process: Callable[[Photo], Iterable[Mapping[str, Any]]],
    fields_ddl: str,
    drop_cols: Sequence[str] = ("content",),
    postprocess_batch: Callable[[list[dict[str, Any]]], None] | None = None,
) -> DataFrame:
    """Emit one row per result of `process`, replacing `drop_cols` with the `fields_ddl` columns.

    `postprocess_batch` may add fields in place to the results of each small batch of readable
    photos.
    """
    passthrough_cols = [name for name in photos.columns if name not in drop_cols]
    result_schema = StructType.fromDDL(f"readable boolean, error string, {fields_ddl}")
    result_arrow_schema = to_arrow_schema(result_schema)

    def try_process(photo: Photo) -> list[dict[str, Any]]:
        try:
            return [{"readable": True, **result} for result in process(photo)]
        except UnreadablePhoto as exc:
            return [{"readable": False, "error": str(exc)}]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_OUTPUT_BATCH):
                chunk = batch.slice(start, _ROWS_PER_OUTPUT_BATCH)
                outputs = [try_process(photo) for photo in chunk.to_pylist()]
                source_indices = np.repeat(
                    np.arange(len(outputs)), [len(out) for out in outputs]
                )
                passthrough = chunk.select(passthrough_cols).take(source_indices)
                rows = sum(outputs, [])
                if postprocess_batch and (
                    readable := [row for row in rows if row["readable"]]
                ):
                    postprocess_batch(readable)
                results = pa.RecordBatch.from_pylist(rows, result_arrow_schema)
                yield pa.record_batch(
                    [*passthrough.columns, *results.columns],
                    [*passthrough_cols, *results.schema.names],
                )

    return photos.mapInArrow(
        process_batches,
        StructType([*photos.select(*passthrough_cols).schema, *result_schema]),
    )


def _upright_pixels(photo: Photo) -> np.ndarray:
    return apply_exif_orientation(*decode(photo["content"]))


def _centre_crop_resize(pixels: np.ndarray, size: int) -> np.ndarray:
    left, top, side = centre_crop_box(pixels.shape[1], pixels.shape[0])
    return lanczos_resize(pixels[top : top + side, left : left + side], size)


def load_cropped(photo: Photo, size: int) -> np.ndarray:
    """Decode `content`, apply its EXIF orientation, then centre-crop and resize to a square."""
    return _centre_crop_resize(_upright_pixels(photo), size)


def load_stretched(photo: Photo, size: int) -> np.ndarray:
    """Decode `content` and resize to a square, ignoring aspect ratio and EXIF orientation."""
    return bilinear_resize(decode(photo["content"])[0], size)


def load_prepared(photo: Photo, size: int) -> np.ndarray:
    """Load a prepared image from packed or raw pixels, resizing it if its size differs."""
    if packed := photo.get("packed_pixels"):
        pixels = unpack(packed, photo["width"])
    else:
        pixels = np.frombuffer(photo["pixels"], np.uint8).reshape(-1, photo["width"], 3)
    return pixels if pixels.shape[:2] == (size, size) else bilinear_resize(pixels, size)


def decode_photos(photos: DataFrame) -> DataFrame:
    """Decode each photo to EXIF-oriented RGB `pixels` in HWC layout, with its dimensions."""

    def process(photo: Photo) -> Iterator[dict[str, Any]]:
        decoded, orientation = decode(photo["content"])
        pixels = apply_exif_orientation(decoded, orientation)
        height, width, _ = pixels.shape
        yield dict(
            orientation=orientation, width=width, height=height, pixels=pixels.tobytes()
        )

    return map_photos(
        photos, process, "orientation int, width int, height int, pixels binary"
    )


def crop_resize(
    photos: DataFrame, size: int = IMAGE_SIZE, blocks: int = 1, packed: bool = False
) -> DataFrame:
    """Centre-crop and resize each EXIF-oriented photo to `size` x `size` 8-bit RGB `pixels`.

    `block_means` summarises the result on a grid of `blocks` x `blocks`, which must divide `size`.
    With `packed`, the same pixels are returned as the smaller `packed_pixels`; see `unpack_pixels`.
    """
    pixels_col, to_bytes = (
        ("packed_pixels", pack) if packed else ("pixels", np.ndarray.tobytes)
    )

    def process(photo: Photo) -> Iterator[dict[str, Any]]:
        original = _upright_pixels(photo)
        height, width, _ = original.shape
        pixels = _centre_crop_resize(original, size)
        yield dict(
            zip(("crop_left", "crop_top", "crop_side"), centre_crop_box(width, height)),
            original_width=width,
            original_height=height,
            width=size,
            height=size,
            block_means=block_means(pixels, blocks),
            **{pixels_col: to_bytes(pixels)},
        )

    fields_ddl = f"""
        original_width int, original_height int, crop_left int, crop_top int, crop_side int,
        width int, height int, {pixels_col} binary, block_means array<double>
    """
    return map_photos(photos, process, fields_ddl)


def unpack_pixels(images: DataFrame) -> DataFrame:
    """Fill null `pixels` from `packed_pixels`. Spark prunes the UDF if `pixels` is unused."""

    @udf("binary", useArrow=False)
    def unpack_udf(packed: bytes | None, width: int) -> bytes | None:
        return None if packed is None else unpack(packed, width).tobytes()

    pixels = coalesce("pixels", unpack_udf("packed_pixels", "width"))
    return images.withColumn("pixels", pixels).drop("packed_pixels")


def model_inputs(photos: DataFrame, size: int = IMAGE_SIZE) -> DataFrame:
    """Resize each photo to `size` x `size` float32 `pixels`, normalised to [-1, 1].

    EXIF orientation is ignored. `width` and `height` are the original dimensions, and the channel
    means are computed on the output.
    """

    def process(photo: Photo) -> Iterator[dict[str, Any]]:
        decoded, _ = decode(photo["content"])
        height, width, _ = decoded.shape
        pixels = normalise_pixels(bilinear_resize(decoded, size))
        means = zip(CHANNEL_MEANS, block_means(pixels, 1))
        yield dict(means, width=width, height=height, pixels=pixels.tobytes())

    means_ddl = ", ".join(f"{name} double" for name in CHANNEL_MEANS)
    return map_photos(
        photos, process, f"width int, height int, {means_ddl}, pixels binary"
    )


def alterations(n_copies: int = AUGMENTED_COPIES, seed: int = DEFAULT_SEED) -> Column:
    """Build an array of random flip, rotation and zoom parameters per copy, keyed on `path`."""

    def sample_params(copy_no: int) -> Column:
        def sample_uniform(name: str, low: float, high: float) -> Column:
            return uniform(seed, f"{name}:{copy_no}", ["path"], low, high)

        return struct(
            lit(copy_no).alias("copy_no"),
            (sample_uniform("flip", 0, 1) < 0.5).alias("flipped"),
            sample_uniform("turn", -MAX_ROTATION_DEG, MAX_ROTATION_DEG).alias(
                "angle_deg"
            ),
            sample_uniform("zoom", 1 - MAX_ZOOM, 1 + MAX_ZOOM).alias("zoom"),
        )

    return array(*[sample_params(copy_no) for copy_no in range(1, n_copies + 1)])


def apply_augmentation(image: np.ndarray, params: Mapping[str, Any]) -> np.ndarray:
    """Flip, rotate and zoom a square image using one entry of `alterations`."""
    return warp(image, params["flipped"], params["angle_deg"], params["zoom"])


def augment_photos(
    photos: DataFrame,
    n_copies: int = AUGMENTED_COPIES,
    size: int = IMAGE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return augmented copies of each resized photo, with their augmentation parameters.

    `pixels` holds float32 values in [0, 255].
    """

    def process(photo: Photo) -> Iterator[dict[str, Any]]:
        image = load_stretched(photo, size)
        for params in photo["alterations"]:
            pixels = apply_augmentation(image, params)
            yield dict(
                params, quadrant_means=block_means(pixels, 2), pixels=pixels.tobytes()
            )

    fields_ddl = """
        copy_no int, flipped boolean, angle_deg double, zoom double,
        quadrant_means array<double>, pixels binary
    """
    with_params = photos.withColumn("alterations", alterations(n_copies, seed))
    return map_photos(with_params, process, fields_ddl, ["content", "alterations"])


def encode_prepared(images: DataFrame, quality: int = JPEG_QUALITY) -> DataFrame:
    """Encode prepared images, packed or raw, as JPEG bytes in `content`."""
    if not 1 <= quality <= 100:
        raise ValueError(f"The JPEG quality must lie between 1 and 100, got {quality}")

    def process(photo: Photo) -> Iterator[dict[str, Any]]:
        yield dict(content=encode_jpeg(load_prepared(photo, photo["width"]), quality))

    return map_photos(images, process, "content binary", ["pixels", "packed_pixels"])
