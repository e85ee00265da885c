"""Commands for photo download, preprocessing, classifier training and inference."""

import argparse

from pyspark.sql import SparkSession

from furrowcast.cli.command import (
    Arguments,
    Commands,
    add_command,
    add_download_arguments,
    transport,
)
from furrowcast.columns import DEFAULT_SEED, SPLITS
from furrowcast.jobs import crop_classifier, downloads, observation_dataset
from furrowcast.jobs.crop_classifier import LabelledPhotos, TrainingSettings
from furrowcast.jobs.download_folders import download_into_folder
from furrowcast.jobs.image_dataset import (
    DatasetSettings,
    PreparedDataset,
    audit_image_files,
    build_image_dataset,
    export_jpeg_folders,
    restore_version,
    update_image_dataset,
    count_files_by_version,
)
from furrowcast.learning.backbones import Backbone, OnnxBackbone, PatchBackbone
from furrowcast.learning.classifier import BACKBONE_MODEL, CropClassifier
from furrowcast.learning.learners import SigmoidUnit
from furrowcast.learning.model import load_model, read_catalogue
from furrowcast.operators.photo_classes import SplitFractions
from furrowcast.operators.photos import IMAGE_SIZE, JPEG_QUALITY
from furrowcast.sources.files import qualify_path, require_path
from furrowcast.sources.inputs import read_observations
from furrowcast.sources.photos import PhotoSource
from furrowcast.sources.tables import publish


def _backbone(spark: SparkSession, args: Arguments) -> Backbone:
    if args.onnx:
        require_path(spark, args.onnx, "ONNX network")
        return OnnxBackbone.from_file(qualify_path(spark, args.onnx), args.image_size)
    model = load_model(read_catalogue(spark, args.models), BACKBONE_MODEL)
    return PatchBackbone(model, args.image_size)


def download_images(spark: SparkSession, args: Arguments) -> None:
    """Download the photos in an observation list, skipping those already stored."""
    observations_df = read_observations(spark, args.observations)
    if args.whole_photos and not args.dry_run:
        downloads.enable_photo_validation(spark, args.output)
    if args.dry_run:
        loads_df = downloads.estimate_host_loads(
            observations_df, args.output, args.limit, transport(args)
        )
        publish(loads_df, args.output, "host_loads").orderBy(
            "n_requests", ascending=False
        ).show()
    elif args.files:
        download_into_folder(
            observations_df,
            args.output,
            args.files,
            args.limit,
            transport(args),
            args.max_refusals,
        )
    else:
        downloads.download_images(
            observations_df,
            args.output,
            args.limit,
            transport(args),
            max_refusals=args.max_refusals,
        )


def image_dataset(spark: SparkSession, args: Arguments) -> None:
    """Split, crop and resize the photos in raw class folders."""
    fractions = SplitFractions(args.train_frac, args.val_frac, args.test_frac)
    settings = DatasetSettings(
        args.image_size, fractions, args.seed, args.max_per_class
    )
    source = PhotoSource.open(spark, args.photos)
    overwrite = args.overwrite or args.new_version
    if args.dry_run:
        audit_df = publish(audit_image_files(source), args.output, "file_audit")
        audit_df.groupBy("class_name", "format", "fault").count().orderBy(
            "class_name"
        ).show(50)
    elif args.update:
        update_image_dataset(source, args.output, settings).groupBy(
            "change"
        ).count().show()
    else:
        build_image_dataset(
            source, args.output, settings, overwrite, keep_old=args.new_version
        )


def dataset_versions(spark: SparkSession, args: Arguments) -> None:
    """List the retained photo dataset versions in the output folder, optionally restoring one."""
    if args.restore:
        restore_version(spark, args.output, args.restore)
    counts_df = count_files_by_version(spark, args.output)
    totals_df = (
        counts_df.groupBy("number", "version", "is_current")
        .pivot("split", SPLITS)
        .sum("n_files")
    )
    totals_df.orderBy("number", ascending=False).show(truncate=False)


def dataset_from_observations(spark: SparkSession, args: Arguments) -> None:
    """Download the photos in each class's observation list, then split, crop and resize them."""
    paths_by_class = dict(args.list)
    if args.only != "prepare":
        observation_dataset.download_classes(
            spark, paths_by_class, args.output, transport(args), args.whole_photos
        )
    if args.only != "download":
        observation_dataset.prepare_downloads(
            spark, [*paths_by_class], args.output, overwrite=args.overwrite
        )


def export_jpeg(spark: SparkSession, args: Arguments) -> None:
    """Write a prepared dataset as JPEG files in split and class folders."""
    export_jpeg_folders(
        PreparedDataset.read(spark, args.dataset), args.output, args.quality
    )


def train_classifier(spark: SparkSession, args: Arguments) -> None:
    """Train, evaluate and save the crop classifier on a frozen backbone."""
    backbone = _backbone(spark, args)
    learner = SigmoidUnit(args.learning_rate, args.dropout, args.batch_size, args.seed)
    settings = TrainingSettings(
        learner,
        args.epochs,
        args.altered_copies,
        standardise=not args.raw_vectors,
        shard_rows=args.shard_rows,
        fresh_alterations=args.fresh_alterations,
    )
    if args.raw:
        source = PhotoSource.open(spark, args.raw)
        crop_classifier.train_from_raw_photos(source, backbone, args.output, settings)
        return
    if args.dataset:
        labelled_photos = LabelledPhotos.of_dataset(
            PreparedDataset.read(spark, args.dataset)
        )
    else:
        labelled_photos = LabelledPhotos.of_folders(
            PhotoSource.open(spark, args.sorted)
        )
    crop_classifier.train_crop_classifier(
        labelled_photos, backbone, args.output, settings
    )


def classify_photos(spark: SparkSession, args: Arguments) -> None:
    """Classify every file in a folder tree or photo table with a saved classifier."""
    classifier = CropClassifier.load(read_catalogue(spark, args.models))
    source = PhotoSource.open(spark, args.photos)
    predictions_df = classifier.classify(
        source.read(source.listing).select("path", "content")
    )
    publish(predictions_df, args.output, "verdicts").show(truncate=False)


def register(subparsers: Commands) -> None:
    """Register the photo subcommands."""
    parser = add_command(subparsers, download_images)
    parser.add_argument(
        "--observations", required=True, help="ids and links, as CSV or Parquet"
    )
    parser.add_argument(
        "--limit", type=int, help="handle only the first lines that have a link"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="only report each host's load"
    )
    parser.add_argument(
        "--max-refusals", type=int, help="give up on links refused this often"
    )
    add_download_arguments(parser)
    parser.add_argument(
        "--files", help="a folder to fill too; photos in it are not requested"
    )

    parser = add_command(subparsers, image_dataset)
    parser.add_argument(
        "--photos", required=True, help="folder tree, or .parquet table of files"
    )
    parser.add_argument("--image-size", type=int, default=IMAGE_SIZE)
    for split in SPLITS:
        parser.add_argument(
            f"--{split}-frac", type=float, default=getattr(SplitFractions, split)
        )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument(
        "--max-per-class", type=int, help="draw at most this many photos per class"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace an earlier dataset"
    )
    parser.add_argument(
        "--new-version", action="store_true", help="supersede it, but keep it"
    )
    parser.add_argument(
        "--update", action="store_true", help="likewise, opening only what changed"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="only report formats and faults"
    )

    parser = add_command(subparsers, dataset_versions)
    parser.add_argument(
        "--restore", metavar="VERSION", help="make this version the current one"
    )

    parser = add_command(subparsers, dataset_from_observations)
    parser.add_argument(
        "--list", required=True, nargs=2, action="append", metavar=("CLASS", "CSV")
    )
    parser.add_argument(
        "--only", choices=["download", "prepare"], help="to review in between"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace an earlier dataset"
    )
    add_download_arguments(parser)

    parser = add_command(subparsers, export_jpeg)
    parser.add_argument(
        "--dataset", required=True, help="output folder of image-dataset"
    )
    parser.add_argument("--quality", type=int, default=JPEG_QUALITY)

    _add_training_arguments(add_command(subparsers, train_classifier))

    parser = add_command(subparsers, classify_photos)
    parser.add_argument(
        "--photos", required=True, help="folder tree, or .parquet table of files"
    )
    parser.add_argument(
        "--models", required=True, help="catalogue with the saved classifier"
    )


def _add_training_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--sorted", help="photos in split and class folders")
    source_group.add_argument("--dataset", help="output folder of image-dataset")
    source_group.add_argument(
        "--raw", help="raw class folders, which are prepared first"
    )
    backbone_group = parser.add_mutually_exclusive_group(required=True)
    backbone_group.add_argument(
        "--onnx", help="pretrained network without its top layer"
    )
    backbone_group.add_argument(
        "--models", help=f"catalogue with the model {BACKBONE_MODEL}"
    )
    parser.add_argument(
        "--image-size", type=int, default=IMAGE_SIZE, help="the backbone's input"
    )
    parser.add_argument(
        "--raw-vectors", action="store_true", help="do not standardise them"
    )
    parser.add_argument("--shard-rows", type=int, default=TrainingSettings.shard_rows)
    parser.add_argument("--epochs", type=int, default=TrainingSettings.epochs)
    aug_group = parser.add_mutually_exclusive_group()
    aug_group.add_argument(
        "--altered-copies", type=int, default=TrainingSettings.altered_copies
    )
    aug_group.add_argument(
        "--fresh-alterations", action="store_true", help="a new copy per epoch"
    )
    parser.add_argument("--batch-size", type=int, default=SigmoidUnit.batch_size)
    parser.add_argument(
        "--learning-rate", type=float, default=SigmoidUnit.learning_rate
    )
    parser.add_argument("--dropout", type=float, default=SigmoidUnit.dropout)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
