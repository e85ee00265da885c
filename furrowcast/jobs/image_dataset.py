"""Build a split, cropped and resized photo dataset from raw class folders."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_replace,
    substring_index,
    url_decode,
)

from furrowcast.columns import DEFAULT_SEED, SPLITS
from furrowcast.functions.photo_files import (
    format_from_suffix,
    detect_photo_fault,
    detect_photo_format,
)
from furrowcast.imaging.decoding import UnreadablePhoto
from furrowcast.imaging.geometry import block_means
from furrowcast.jobs.reporting import quarantine_rows
from furrowcast.operators.photo_classes import (
    CLASS_ALIASES,
    Aliases,
    SplitFractions,
    StratifiedSplit,
    class_images,
    sorted_images,
)
from furrowcast.operators.photos import (
    CHANNEL_MEANS,
    IMAGE_SIZE,
    JPEG_QUALITY,
    Photo,
    crop_resize,
    encode_prepared,
    map_photos,
    unpack_pixels,
)
from furrowcast.session import session_setting
from furrowcast.sources.file_tree import list_tree, diff_listings, write_tree
from furrowcast.sources.files import exists, hadoop_path, join_path
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import (
    MAX_BROADCAST_BYTES,
    to_struct_type,
    lookup_join_hint,
    publish,
    read_input,
    repartition_small_scan,
    table_path,
    get_shuffle_task_count,
    write_csv,
    write_parquet,
)
from furrowcast.sources.versions import BASE, VersionedFolder

log = logging.getLogger(__name__)

IMAGES, MANIFEST = "images", "dataset_manifest"
# Keep row groups small, because a task buffers a full row group of pixels for each open file.
_PIXEL_WRITE_OPTIONS = {"parquet.block.size": 8 << 20}
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 25
# Images are written as `packed_pixels`. Datasets with unpacked `pixels` can also be read.
_IMAGES_SCHEMA = """
    path string, readable boolean, error string, original_width int, original_height int,
    width int, height int, pixels binary, packed_pixels binary, stamp string,
    split string, class_name string
"""
_ASSIGNMENT_COLUMNS = ["path", "stamp", "split", "class_name"]
_MAX_BROADCAST_BYTES = MAX_BROADCAST_BYTES


@dataclass(frozen=True)
class DatasetSettings:
    """Settings for selecting, splitting and resizing photos, validated on construction."""

    image_size: int = IMAGE_SIZE
    fractions: SplitFractions = SplitFractions()
    seed: int = DEFAULT_SEED
    max_per_class: int | None = None
    aliases: Aliases = field(default_factory=CLASS_ALIASES.copy)

    def __post_init__(self) -> None:
        if self.image_size < 1 or (
            self.max_per_class is not None and self.max_per_class < 1
        ):
            raise ValueError("The image size and the cap per class must be at least 1")


@dataclass(frozen=True)
class PreparedDataset:
    """A stored dataset: the result for each selected file and a manifest of the readable ones."""

    files: DataFrame
    manifest: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, output: str, version: str = ""
    ) -> "PreparedDataset":
        """Read the current or a retained version that `build_image_dataset` wrote to `output`."""
        versions = VersionedFolder(spark, output)
        if version and version not in versions.kept():
            raise ValueError(f"The dataset in {output} keeps no version {version}")
        folder = versions.path(version or versions.current())
        manifest = read_input(spark, table_path(folder, MANIFEST), "dataset manifest")
        return cls(
            spark.read.schema(_IMAGES_SCHEMA).parquet(table_path(folder, IMAGES)),
            manifest,
        )

    @property
    def images(self) -> DataFrame:
        """The `pixels` of the readable files, with their source `path`, split, class and size."""
        return unpack_pixels(self.stored_images)

    @property
    def stored_images(self) -> DataFrame:
        """The readable images in packed form, for tasks that load them with `load_prepared`."""
        return self.files.filter("readable").drop("readable", "error", "stamp")

    def counts(self) -> DataFrame:
        """Count each class's selected files, unreadable files and readable files per split."""
        split_counts = [
            expr(f"count_if(readable AND split = '{split}') AS n_{split}")
            for split in SPLITS
        ]
        return self.files.groupBy("class_name").agg(
            count("*").alias("n_listed"),
            expr("count_if(NOT readable) AS n_unreadable"),
            *split_counts,
        )


def build_image_dataset(
    source: PhotoSource,
    output: str,
    settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False,
    keep_old: bool = False,
) -> PreparedDataset:
    """Write the class folders' prepared photos, partitioned by split and class, with a manifest.

    Splits and sequence numbers are assigned before any photo is decoded, so an unreadable file
    still counts towards its split and leaves a gap in the numbering.

    With `overwrite`, the dataset is written as a new version before the version pointer is updated,
    so `PreparedDataset.read` sees a complete version even if the job is interrupted. With
    `keep_old` the job ends there: pixels are written once, active readers are unaffected, and
    `restore_version` can roll back. Otherwise the new version is copied over the base in `output`.
    """
    versions = VersionedFolder(source.listing.sparkSession, output)
    dataset_exists = exists(
        versions.spark, table_path(versions.path(versions.current()), MANIFEST)
    )
    if dataset_exists and not overwrite:
        raise FileExistsError(
            f"There already is a dataset in {output}; ask to overwrite it"
        )
    version = versions.new_version() if dataset_exists else BASE
    dataset = _prepare_dataset(source, versions.path(version), settings)
    if dataset_exists and keep_old:
        versions.point_to(version)
    elif dataset_exists:
        dataset = _move_version_to_base(dataset, versions, version)
    for counts in sorted(dataset.counts().collect()):
        log.info("Prepared photos: %s", counts.asDict())
    return dataset


def audit_image_files(
    source: PhotoSource, aliases: Aliases = CLASS_ALIASES
) -> DataFrame:
    """Return a build's candidate files with their `format`, `fault` and `is_misnamed`.

    No file is decoded and no content is shuffled, so a scan is enough to show which decoders the
    executors need and which files would leave gaps in the splits. `is_misnamed` flags a suffix
    that does not match the detected format; it is null if no format is detected.
    """
    files = class_images(source.listing, aliases)
    if source.folder is not None:
        files = source.read(files)
    audited = files.withColumns(
        {"format": detect_photo_format(), "fault": detect_photo_fault()}
    )
    is_misnamed = (format_from_suffix("suffix") != col("format")).alias("is_misnamed")
    report_columns = ["path", "class_name", "suffix", "size_bytes", "format", "fault"]
    return audited.select(*report_columns, is_misnamed)


def update_image_dataset(
    source: PhotoSource, output: str, settings: DatasetSettings = DatasetSettings()
) -> DataFrame:
    """Incrementally build a new dataset version in `output`, decoding only new and changed files.

    The result equals a full build of `source`, but reuses the pixels of unchanged files from the
    current version unless its image size differs. Split sizes stay exact, so a few photos may be
    reassigned. Returns every `path` in either version with its `change`, `class_name`,
    `earlier_split` and `split`.
    """
    versions = VersionedFolder(source.listing.sparkSession, output)
    previous_files = PreparedDataset.read(versions.spark, output).files
    version = versions.new_version()
    updated_files = _prepare_dataset(
        source, versions.path(version), settings, previous_files
    ).files
    changes = diff_listings(
        previous_files.select(_ASSIGNMENT_COLUMNS),
        updated_files.select(_ASSIGNMENT_COLUMNS),
    ).selectExpr(
        "path",
        "change",
        "coalesce(later.class_name, earlier.class_name) AS class_name",
        "earlier.split AS earlier_split",
        "later.split AS split",
    )
    stored_changes = write_parquet(
        changes, table_path(versions.path(version), "changes")
    )
    versions.point_to(version)
    return stored_changes


def restore_version(spark: SparkSession, output: str, version: str) -> PreparedDataset:
    """Make a retained version current without reading or writing any photos."""
    dataset = PreparedDataset.read(spark, output, version)
    VersionedFolder(spark, output).point_to(version)
    return dataset


def count_files_by_version(spark: SparkSession, output: str) -> DataFrame:
    """Count files by class and split for each retained version, numbering versions from 1."""
    versions = VersionedFolder(spark, output)
    version_counts = []
    for number, name in enumerate(versions.kept(), 1):
        labels = {
            "number": number,
            "version": name,
            "is_current": name == versions.current(),
        }
        files = PreparedDataset.read(spark, output, name).files
        version_columns = [lit(value).alias(label) for label, value in labels.items()]
        version_counts.append(
            files.groupBy(*version_columns, "class_name", "split").count()
        )
    return reduce(DataFrame.union, version_counts).withColumnRenamed("count", "n_files")


def _move_version_to_base(
    dataset: PreparedDataset, versions: VersionedFolder, version: str
) -> PreparedDataset:
    """Copy the newly written version to the dataset root, then delete its version folder."""
    versions.point_to(version, giving_up=BASE)
    files = _write_files(dataset.files, versions.root)
    base_dataset = _publish_manifest(files, dataset.manifest, versions.root)
    versions.point_to(BASE, giving_up=version)
    file_system, version_path = hadoop_path(versions.spark, versions.path(version))
    file_system.delete(version_path, True)
    return base_dataset


def _write_files(prepared: DataFrame, folder: str) -> DataFrame:
    """Write images partitioned by split and class, with concurrent writers to avoid a sort."""
    files = prepared.select(to_struct_type(_IMAGES_SCHEMA).names)
    path = table_path(folder, IMAGES)
    with session_setting(files.sparkSession, _OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)):
        return write_parquet(
            files, path, ["split", "class_name"], **_PIXEL_WRITE_OPTIONS
        )


def _publish_manifest(
    files: DataFrame, manifest: DataFrame, folder: str
) -> PreparedDataset:
    quarantine_unreadable(files, folder)
    return PreparedDataset(files, publish(manifest, folder, MANIFEST))


def _with_join_hint(listing: DataFrame) -> DataFrame:
    """Add a join hint to a materialized file listing so that images joined to it are never sorted.

    The images are not shuffled either, unless the listing is too large to broadcast.
    """
    return listing.hint(lookup_join_hint(listing, _MAX_BROADCAST_BYTES))


def _decode_files(source: PhotoSource, files: DataFrame, size: int) -> DataFrame:
    resized = crop_resize(source.read(files), size, packed=True)
    return resized.withColumn("pixels", lit(None).cast("binary"))


def _resize_incrementally(
    source: PhotoSource,
    selected_files: DataFrame,
    size: int,
    previous_files: DataFrame | None,
) -> DataFrame:
    """Resize the selected files, reusing results from `previous_files` where possible.

    File content and pixels are joined only to a materialized diff, hinted by `_with_join_hint`.
    Reused pixels are copied as stored, without being unpacked.
    """
    if previous_files is None:
        return _decode_files(source, selected_files, size)
    reusable = previous_files.filter(~col("readable") | (col("width") == size))
    listing_diff = diff_listings(
        reusable.select(_ASSIGNMENT_COLUMNS), selected_files.select(_ASSIGNMENT_COLUMNS)
    )
    changes = listing_diff.filter(
        "NOT earlier <=> later OR change = 'changed'"
    ).selectExpr(
        "path",
        "change",
        "later.split AS new_split",
        "later.class_name AS new_class_name",
    )
    change_lookup = _with_join_hint(materialize(changes, "photo-differences"))
    to_decode = selected_files.join(
        change_lookup.filter("change IN ('added', 'changed')"), "path", "left_semi"
    )
    assignments = {
        name: coalesce(f"new_{name}", name) for name in ("split", "class_name")
    }
    reused = reusable.join(change_lookup, "path", "left").filter(
        "change IS NULL OR change = 'unchanged'"
    )
    decoded = _decode_files(source, materialize(to_decode, "unseen-photos"), size)
    return reused.withColumns(assignments).unionByName(
        decoded, allowMissingColumns=True
    )


def _prepare_dataset(
    source: PhotoSource,
    folder: str,
    settings: DatasetSettings,
    previous_files: DataFrame | None = None,
) -> PreparedDataset:
    candidates = class_images(source.stamped, settings.aliases)
    split = StratifiedSplit(
        candidates, settings.fractions, settings.seed, settings.max_per_class
    )
    files = _write_files(
        _resize_incrementally(
            source, split.images(), settings.image_size, previous_files
        ),
        folder,
    )
    with_output_paths = files.filter("readable").join(
        split.places().select("path", "output_path"), "path"
    )
    manifest = with_output_paths.selectExpr(
        "split",
        "class_name",
        "path AS source_path",
        "output_path",
        "original_width",
        "original_height",
        "width AS processed_width",
        "height AS processed_height",
    )
    return _publish_manifest(files, manifest, folder)


def quarantine_unreadable(photos: DataFrame, output: str) -> None:
    """Write the path and error of each unreadable photo to `output`/unreadable_files."""
    files = photos.filter("NOT readable").select("path", "error")
    quarantine_rows(
        files,
        join_path(output, "unreadable_files"),
        "Unreadable files",
        "path",
        "error",
    )


def export_jpeg_folders(
    dataset: PreparedDataset, folder: str, quality: int = JPEG_QUALITY
) -> None:
    """Export each prepared photo as a JPEG file at its `output_path`, along with the manifest.

    Nothing is ever deleted, so a folder containing another dataset's images is rejected.
    """
    spark = dataset.manifest.sparkSession
    targets = dataset.manifest.selectExpr("source_path", "output_path AS path")
    images = repartition_small_scan(dataset.stored_images).withColumnRenamed(
        "path", "source_path"
    )
    encoded = encode_prepared(images, quality)
    if any(exists(spark, join_path(folder, split)) for split in SPLITS):
        unexpected_images = sorted_images(list_tree(spark, folder)).join(
            targets, "path", "left_anti"
        )
        if not unexpected_images.isEmpty():
            raise FileExistsError(
                f"{folder} holds other images; export into a new folder"
            )
    write_tree(encoded.join(_with_join_hint(targets), "source_path"), folder)
    write_csv(dataset.manifest, join_path(folder, f"{MANIFEST}.csv"))


def verify_export(dataset: PreparedDataset, folder: str) -> DataFrame:
    """Return each exported file's size and channel means, as decoded by Spark's image source."""

    def compute_channel_means(image: Photo) -> Iterator[dict[str, Any]]:
        if not image["data"]:
            raise UnreadablePhoto("it does not decode")
        bgr_pixels = np.frombuffer(image["data"], np.uint8).reshape(
            image["height"], -1, 3
        )
        yield dict(zip(CHANNEL_MEANS, block_means(bgr_pixels, 1)[::-1]))

    spark = dataset.manifest.sparkSession
    files = spark.read.load(
        folder, "image", recursiveFileLookup=True, pathGlobFilter="*.jpg"
    )
    escaped_path = regexp_replace(
        substring_index("image.origin", "/", -3), r"\+", "%2B"
    )
    # Coalesce to reduce start-up overhead: Spark plans a task for every few dozen small files.
    decoded = files.select(
        url_decode(escaped_path).alias("output_path"),
        col("_metadata.file_size").alias("size_bytes"),
        "image.width",
        "image.height",
        "image.data",
    ).coalesce(get_shuffle_task_count(spark))
    means_schema = ", ".join(f"{name} double" for name in CHANNEL_MEANS)
    image_stats = map_photos(decoded, compute_channel_means, means_schema, ["data"])
    return image_stats.join(dataset.manifest, "output_path", "left").select(
        "source_path",
        "class_name",
        "output_path",
        "size_bytes",
        "width",
        "height",
        *CHANNEL_MEANS,
    )
