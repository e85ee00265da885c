"""A stored model table partitioned for merges, with its inputs, CSV copy and metadata."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from furrowcast.columns import SITE_DAY
from furrowcast.jobs.model_dataset import LOGS_INPUT, WEATHER_INPUT
from furrowcast.jobs.weather import weather_store
from furrowcast.operators.cleaning import ensure_measures
from furrowcast.operators.weather import deduplicate_days
from furrowcast.sources.files import join_path, read_json_or_none, write_json
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.sources.model_tables import (
    CSV_NAME,
    METADATA_FILE,
    TABLE_NAME,
    read_metadata,
    summarise,
    write_metadata,
)
from furrowcast.sources.tables import read_table, write_csv

_PROGRESS_FILE = "progress.json"


@dataclass
class RefreshProgress:
    """Checkpoint state persisted between refreshes.

    `last_log_id` is the highest ID across completed deliveries, and `unfinished` is the digest of a
    delivery that has started writing. `stale` lists the partitions whose CSV files and summaries
    are out of date. Until `partitioned` is set, the CSV is still the one from the full build.
    """

    last_log_id: int = 0
    unfinished: str | None = None
    stale: list[str] = field(default_factory=list)
    partitioned: bool = False


@dataclass(frozen=True)
class MergedTables:
    """The merge target tables in the subfolder `name` of a model table's `folder`."""

    folder: str
    name: str
    table: KeyedTable
    weather: KeyedTable
    logs: KeyedTable | None
    progress: RefreshProgress

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "MergedTables":
        """Open the tables named in the metadata, or initialize them from a new full build."""
        metadata = read_metadata(spark, folder)
        if not (inputs := metadata.get("inputs")):
            raise ValueError(
                f"The table in {folder} was stored without its inputs; rebuild it"
            )
        name = metadata["merged_in"] or f"merged-{uuid.uuid4().hex}"
        path = join_path(folder, name)
        base_table = read_table(spark, folder, TABLE_NAME)
        entries = (
            read_table(spark, folder, LOGS_INPUT) if LOGS_INPUT in inputs else None
        )
        checkpoint = read_json_or_none(spark, join_path(path, _PROGRESS_FILE))
        logs_path = join_path(path, "logs")
        merged = cls(
            folder,
            name,
            KeyedTable.by_date(
                spark, path, base_table.schema, ["log_id"] if entries else SITE_DAY
            ),
            weather_store(spark, join_path(path, "weather")),
            entries
            and KeyedTable.by_date(spark, logs_path, entries.schema, ["log_id"]),
            RefreshProgress(**checkpoint or {}),
        )
        if not metadata["merged_in"]:
            merged.table.insert_missing(base_table)
            weather = ensure_measures(read_table(spark, folder, WEATHER_INPUT))
            merged.weather.insert_missing(deduplicate_days(weather))
            if merged.logs:
                merged.logs.insert_missing(entries.filter("date IS NOT NULL"))
        if not checkpoint:
            merged._start_progress(all_stale=bool(metadata["merged_in"]))
        if not metadata["merged_in"]:
            write_json(
                spark, {**metadata, "merged_in": name}, join_path(folder, METADATA_FILE)
            )
        return merged

    def begin(self, digest: str, partitions: Sequence[str] = ()) -> None:
        """Checkpoint the delivery's digest and affected partitions before any data is written."""
        self.progress.unfinished = digest
        self.progress.stale = sorted({*self.progress.stale, *partitions})
        self._save_progress()

    def finish(self, last_log_id: int | None = None) -> None:
        """Update the CSV and the metadata, reading only the stale partitions."""
        progress = self.progress
        partition_cols = self.table.partition_columns
        if progress.stale:
            df = self.table.read_partitions(
                progress.stale if progress.partitioned else None
            )
            write_csv(
                df,
                join_path(self.folder, CSV_NAME),
                partition_cols,
                progress.partitioned,
            )
            renames = {"period": "date", "bucket": "site_bucket"}
            new_summaries = summarise(df, partition_cols).withColumnsRenamed(renames)
            summaries = KeyedTable.by_date(
                df.sparkSession,
                self._path("summaries"),
                new_summaries.schema,
                renames.values(),
                "year",
            )
            summaries.upsert(new_summaries)
            inputs = [WEATHER_INPUT, LOGS_INPUT] if self.logs else [WEATHER_INPUT]
            write_metadata(
                self.table.read(), self.folder, inputs, self.name, summaries.read()
            )
            progress.stale, progress.partitioned = [], True
        progress.unfinished = None
        progress.last_log_id = max(progress.last_log_id, last_log_id or 0)
        self._save_progress()

    def _start_progress(self, all_stale: bool) -> None:
        """Write the initial checkpoint. If an earlier one was lost, mark all partitions stale."""
        if self.logs:
            max_log_id = self.logs.read().agg(F.max("log_id")).first()[0]
            self.progress.last_log_id = max(0, max_log_id or 0)
        if all_stale:
            self.progress.stale = self.table.partitions_of(self.table.read())
        self._save_progress()

    def _save_progress(self) -> None:
        write_json(self.table.spark, asdict(self.progress), self._path(_PROGRESS_FILE))

    def _path(self, name: str) -> str:
        return join_path(self.folder, self.name, name)
