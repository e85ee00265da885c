"""Queries that list, split and preprocess images."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from furrowcast.jobs import image_dataset as jobs
from furrowcast.jobs.crop_classifier import CLASS_NAMES_FILE, LabelledPhotos
from furrowcast.operators import photo_classes, photos
from furrowcast.operators.photo_classes import SplitFractions
from furrowcast.sources.files import join_path, read_json, write_json
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.scratch import materialize, scratch_path
from furrowcast.sources.tables import create_local_df, table_path

log = logging.getLogger(__name__)

TRIAL_PHOTOS_PER_CLASS = 50
THUMBNAIL_SIZE = 96


def raw_photos(spark: SparkSession, data_dir: str) -> PhotoSource:
    """Open the raw class folders under `data_dir` as a photo source."""
    return PhotoSource.open(spark, table_path(data_dir, "raw_photos"))


def _open_labelled_photo_source(spark: SparkSession, data_dir: str) -> PhotoSource:
    return PhotoSource.open(spark, table_path(data_dir, "sorted_photos"))


def load_labelled_photos(spark: SparkSession, data_dir: str) -> LabelledPhotos:
    """Load the labelled photos from the split and class folders under `data_dir`."""
    return LabelledPhotos.of_folders(_open_labelled_photo_source(spark, data_dir))


def _quarantine_unreadable(processed_df: DataFrame) -> DataFrame:
    materialized_df = materialize(processed_df, "photo-summaries")
    jobs.quarantine_unreadable(
        materialized_df, scratch_path(processed_df.sparkSession, "photo-report")
    )
    return materialized_df


def resolve_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each crop class to a top-level raw folder."""
    return photo_classes.resolve_classes(raw_photos(spark, data_dir).listing)


def scan_image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively list the image files in each crop class folder."""
    images_df = photo_classes.class_images(raw_photos(spark, data_dir).listing)
    return images_df.select("path", "class_name", "suffix", "size_bytes")


def image_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the actual format of each class image and flag corrupt files, without decoding."""
    return jobs.audit_image_files(raw_photos(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each image a split, an index within its class and split, and an output path."""
    return photo_classes.StratifiedSplit(scan_image_files(spark, data_dir)).places()


def cap_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the images sampled for a trial run with a per-class limit."""
    return photo_classes.cap_per_class(
        scan_image_files(spark, data_dir), TRIAL_PHOTOS_PER_CLASS
    )


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's readability and its orientation-corrected size and pixel checksum."""
    source = raw_photos(spark, data_dir)
    decoded_df = photos.decode_photos(
        source.read(source.listing).select("path", "content")
    )
    summaries_df = decoded_df.withColumn("pixels_sha256", sha2("pixels", 256)).drop(
        "pixels"
    )
    return _quarantine_unreadable(summaries_df).drop("error")


def crop_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop and resize each readable raw image and return its crop box and 4 x 4 block means."""
    source = raw_photos(spark, data_dir)
    resized_df = photos.crop_resize(source.read(source.listing), blocks=4).filter(
        "readable"
    )
    return resized_df.selectExpr(
        "path",
        "crop_left",
        "crop_top",
        "crop_side",
        "length(pixels) AS n_bytes",
        "block_means",
    )


def _build_dataset(spark: SparkSession, data_dir: str) -> jobs.PreparedDataset:
    return jobs.build_image_dataset(
        raw_photos(spark, data_dir), scratch_path(spark, "photos")
    )


def image_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the image dataset from the raw class folders and return its manifest."""
    return _build_dataset(spark, data_dir).manifest


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the image dataset's readable images and dropped files per class and split."""
    return _build_dataset(spark, data_dir).counts()


def image_dataset_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored dataset after an overwrite with new settings and a rejected overwrite."""
    source = raw_photos(spark, data_dir)
    output_path = scratch_path(spark, "photos")

    def rebuild(*fractions: float) -> None:
        settings = jobs.DatasetSettings(THUMBNAIL_SIZE, SplitFractions(*fractions))
        jobs.build_image_dataset(source, output_path, settings, overwrite=True)

    jobs.build_image_dataset(source, output_path)
    rebuild(0.8, 0.1, 0.1)
    try:
        rebuild(0.7, 0.2, 0.2)
    except ValueError as error:
        log.warning("The dataset stays as it is: %s", error)
    dataset = jobs.PreparedDataset.read(spark, output_path)
    return (
        dataset.images.withColumnRenamed("path", "source_path")
        .join(
            dataset.manifest.select("source_path", "output_path"), "source_path", "left"
        )
        .select("source_path", "class_name", "split", "output_path", "width", "height")
    )


def image_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and retain two versions of the dataset and return the split counts of each."""
    source = raw_photos(spark, data_dir)
    output_path = scratch_path(spark, "photos")
    jobs.build_image_dataset(source, output_path)
    settings = jobs.DatasetSettings(THUMBNAIL_SIZE, SplitFractions(0.8, 0.1, 0.1))
    jobs.build_image_dataset(
        source, output_path, settings, overwrite=True, keep_old=True
    )
    return jobs.count_files_by_version(spark, output_path).drop("version")


def export_jpeg_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dataset as JPEGs in split and class folders, then read them back to verify."""
    dataset = _build_dataset(spark, data_dir)
    export_dir = scratch_path(spark, "jpeg-folders")
    jobs.export_jpeg_folders(dataset, export_dir)
    return jobs.verify_export(dataset, export_dir)


def class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training classes, labelled by their index in the saved list of class names."""
    file_counts = photo_classes.train_classes(
        _open_labelled_photo_source(spark, data_dir).listing
    )
    path = join_path(scratch_path(spark, "classes"), CLASS_NAMES_FILE)
    write_json(spark, list(file_counts), path)
    rows = [
        (name, label, file_counts[name])
        for label, name in enumerate(read_json(spark, path))
    ]
    return create_local_df(spark, rows, "class_name string, label int, n_files long")


def scan_labeled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each readable labelled photo's label, stored size and model input channel means."""
    labelled_photos = load_labelled_photos(spark, data_dir)
    inputs_df = _quarantine_unreadable(
        photos.model_inputs(labelled_photos.photos).drop("pixels")
    )
    label_col = photo_classes.class_label(labelled_photos.class_names).alias("label")
    return inputs_df.filter("readable").select(
        "path",
        "split",
        "class_name",
        label_col,
        "width",
        "height",
        *photos.CHANNEL_MEANS
    )


def augment_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augment each training photo twice and return the sampled parameters and quadrant means."""
    train_df = load_labelled_photos(spark, data_dir).photos.filter("split = 'train'")
    augmented_df = photos.augment_photos(train_df).filter("readable")
    return augmented_df.select(
        "path",
        "copy_no",
        "class_name",
        "flipped",
        "angle_deg",
        "zoom",
        "quadrant_means",
    )
