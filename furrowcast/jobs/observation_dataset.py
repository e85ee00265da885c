"""Download photos from one observation list per crop and prepare an image dataset."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from furrowcast.jobs.downloads import (
    download_images,
    read_store,
    enable_photo_validation,
)
from furrowcast.jobs.image_dataset import DatasetSettings, build_image_dataset
from furrowcast.sources.files import join_path
from furrowcast.sources.inputs import read_observations
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.transport import HttpTransport, Transport


def build_from_observations(
    spark: SparkSession,
    observation_paths: Mapping[str, str],
    output: str,
    transport: Transport = HttpTransport(),
    settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Download and prepare the photos for each class, given the path to its observation list.

    To review the downloads first, call `download_classes` and `prepare_downloads` separately.
    """
    download_classes(spark, observation_paths, output, transport)
    return prepare_downloads(spark, [*observation_paths], output, settings, overwrite)


def download_classes(
    spark: SparkSession,
    observation_paths: Mapping[str, str],
    output: str,
    transport: Transport = HttpTransport(),
    validate_photos: bool = False,
) -> None:
    """Download each class's photos to `output`/downloads/CLASS, skipping file names already stored.

    `validate_photos` calls `enable_photo_validation` on each store, affecting this and later runs.
    """
    for class_name, path in observation_paths.items():
        store_path = _class_store_path(output, class_name)
        if validate_photos:
            enable_photo_validation(spark, store_path)
        download_images(read_observations(spark, path), store_path, transport=transport)


def prepare_downloads(
    spark: SparkSession,
    class_names: Sequence[str],
    output: str,
    settings: DatasetSettings = DatasetSettings(),
    overwrite: bool = False,
) -> DataFrame:
    """Build the dataset in `output` from the stored downloads, failing if a class has no images.

    Returns the manifest with each file's source `observation_id` and `image_url`.
    """
    class_dfs = [
        read_store(spark, _class_store_path(output, name)).withColumn(
            "path", concat(lit(f"{name}/"), "file_name")
        )
        for name in class_names
    ]
    files = reduce(DataFrame.unionByName, class_dfs)
    dataset_settings = replace(
        settings, aliases={name: (name,) for name in class_names}
    )
    dataset = build_image_dataset(
        PhotoSource.of_table(files), output, dataset_settings, overwrite
    )
    lineage = files.selectExpr(
        "path AS source_path", "id AS observation_id", "image_url"
    )
    with_lineage = dataset.manifest.join(lineage, "source_path")
    return with_lineage.select(*dataset.manifest.columns, "observation_id", "image_url")


def _class_store_path(output: str, class_name: str) -> str:
    if "/" in class_name or not class_name.strip("."):
        raise ValueError(f"{class_name!r} cannot name a class folder")
    return join_path(output, "downloads", class_name)
