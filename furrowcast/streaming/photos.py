"""Streaming jobs that download observation photos and classify uploaded photos."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from furrowcast.jobs.downloads import download_images
from furrowcast.learning.classifier import PROBABILITY, CropClassifier
from furrowcast.sources.keyed_table import VersionedTable
from furrowcast.sources.tables import to_struct_type, repartition_small_scan
from furrowcast.sources.transport import HttpTransport, Transport
from furrowcast.streaming.feeds import batch_writer

_UPLOAD_KEY_COLUMNS = ["site_id", "file_name"]
_UPLOAD_ORDER_COLUMNS = ["uploaded_at", "upload_id"]


def download_writer(
    observations: DataFrame, output: str, transport: Transport = HttpTransport()
) -> DataStreamWriter:
    """Download photos for new observations to the store at `output` using `download_images`.

    File names that are already stored are skipped. A failed download does not reserve its name.
    """

    def download_batch(batch: DataFrame, batch_id: int) -> None:
        download_images(
            batch, output, transport=transport, run_name=f"batch-{batch_id}"
        )

    return batch_writer(observations, output, download_batch)


def upload_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the output table of `photo_upload_writer`."""
    schema = f"""
        site_id long, file_name string, upload_id long, uploaded_at timestamp_ntz,
        readable boolean, predicted_label string, confidence double, {PROBABILITY} double
    """
    return VersionedTable(
        spark,
        output,
        to_struct_type(schema),
        _UPLOAD_KEY_COLUMNS,
        _UPLOAD_ORDER_COLUMNS,
    )


def photo_upload_writer(
    uploads: DataFrame, output: str, classifier: CropClassifier
) -> DataStreamWriter:
    """Maintain the classification of the latest upload per site and file name, even if unreadable.

    Each micro-batch only appends its results; the latest row per key is selected at read time.
    """

    def classify_batch(batch: DataFrame, _: int) -> None:
        upload_table(batch.sparkSession, output).append(
            classifier.classify(repartition_small_scan(batch))
        )

    return batch_writer(uploads, output, classify_batch)
