"""Parquet tables with one row per key, updated incrementally as new rows arrive."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    make_date,
    max_by,
    pmod,
    struct,
    to_date,
    trunc,
    unix_date,
)
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from furrowcast.functions.expressions import array_constant
from furrowcast.functions.numbers import is_complete
from furrowcast.sources.files import (
    exists,
    hadoop_path,
    join_path,
    read_json_or_none,
    write_json,
)
from furrowcast.sources.tables import (
    append_parquet,
    to_struct_type,
    read_if_present,
    get_shuffle_task_count,
)

PERIOD_SETTING = "spark.furrowcast.partitionPeriod"
BUCKETS_SETTING = "spark.furrowcast.siteBuckets"
PERIODS = ("day", "week", "month", "quarter", "year")
ROWS_FOLDER = "rows"

_LAYOUT_FILE = "layout.json"
_PENDING_MERGE_FILE = "unfinished_merge.json"
_TASKS_PER_BUCKET = 8
_PARTITION_TYPES = {"period": DateType(), "bucket": IntegerType()}


@dataclass(frozen=True)
class KeyedTable:
    """A keyed table of plain Parquet files under `path`/rows. Not safe for concurrent jobs.

    Rows are partitioned by date `period`, if there is one, and by site hash bucket. A key always
    maps to the same partition, so a merge reads and rewrites only the affected partitions. Writes
    are idempotent: retrying after an interruption neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    period: str | None
    n_buckets: int

    @classmethod
    def by_date(
        cls,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        period: str | None = None,
    ) -> "KeyedTable":
        """Open or create a table partitioned by date period and site bucket.

        New dates affect only the latest periods, and a late-arriving row only its own bucket.
        The layout is fixed at creation from PERIOD_SETTING (default: month) and BUCKETS_SETTING
        (default: proportional to the session's shuffle task count).
        """
        period = period or spark.conf.get(PERIOD_SETTING, "month")
        if period not in PERIODS:
            raise ValueError(
                f"{PERIOD_SETTING} must be one of {PERIODS}, got {period!r}"
            )
        default_buckets = math.ceil(get_shuffle_task_count(spark) / _TASKS_PER_BUCKET)
        layout = [period, int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))]
        return cls(
            spark,
            path,
            to_struct_type(schema),
            [*keys],
            *_get_or_create_layout(spark, path, layout),
        )

    @classmethod
    def by_site(
        cls,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
    ) -> "KeyedTable":
        """Open or create a table partitioned by site bucket only.

        Defaults to one bucket per shuffle task of the session that creates the table.
        """
        layout = [
            None,
            int(spark.conf.get(BUCKETS_SETTING, str(get_shuffle_task_count(spark)))),
        ]
        return cls(
            spark,
            path,
            to_struct_type(schema),
            [*keys],
            *_get_or_create_layout(spark, path, layout),
        )

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self._scan().select(self.schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of `df` map to."""
        if not exists(self.spark, self._rows):
            return self.read()
        return self.read_partitions(self.partitions_of(df)).select(self.schema.names)

    @property
    def partition_columns(self) -> list[str]:
        """The names of the partition columns that `read_partitions` adds."""
        return [*self._partitions()]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the names of the partitions that the rows of `df` map to."""
        names_df = df.select(concat_ws("/", *self._partitions().values())).distinct()
        return [row[0] for row in names_df.collect()]

    def read_partitions(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the named partitions (all by default), including their `partition_columns`."""
        if names is None:
            return self._scan()
        return self._scan().filter(concat_ws("/", *self._partitions()).isin([*names]))

    def read_since(self, sites_df: DataFrame) -> DataFrame:
        """Read each given site's rows on or after its `since` date, or all if `since` is null.

        `sites_df` must have one row per site. Its columns are joined onto that site's rows.
        """
        partition_exprs = self._partitions(
            coalesce("since", make_date(*map(lit, (1, 1, 1))))
        )
        by_bucket = sites_df.groupBy(partition_exprs["bucket"].alias("bucket"))
        min_periods = dict(
            by_bucket.agg(F.min(unix_date(partition_exprs["period"]))).collect()
        )
        lower_bounds = array_constant(
            [*map(min_periods.get, range(self.n_buckets))], "array<int>"
        )
        pruned_df = self._scan().filter(
            unix_date("period") >= lower_bounds[col("bucket")]
        )
        joined_df = pruned_df.select(self.schema.names).join(sites_df, "site_id")
        return joined_df.filter("since IS NULL OR date >= since")

    def insert_missing(self, df: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. Keys in `df` must be unique."""
        new_df = self._laid_out(df.join(self.read_near(df), self.keys, "left_anti"))
        append_parquet(new_df, self._rows, [*self._partitions()])

    def upsert(self, updates_df: DataFrame, newest: Sequence[str] = ()) -> None:
        """Insert or replace rows. `updates_df` must have unique keys and is read multiple times.

        If `newest` lists version columns, an update replaces an existing row only if its version
        is greater.
        """
        if not exists(self.spark, self._rows):
            self.insert_missing(updates_df)
            return
        existing_df = self.read_near(updates_df)
        if newest:
            versions_df = existing_df.select(
                *self.keys, struct(*newest).alias("_stored")
            )
            is_newer = col("_stored").isNull() | (struct(*newest) > col("_stored"))
            updates_df = updates_df.join(versions_df, self.keys, "left").filter(
                is_newer
            )
        self._replace(self._merged(existing_df, updates_df.select(self.schema.names)))

    def remove(self, df: DataFrame) -> None:
        """Delete the rows whose key appears in `df`, which is read multiple times."""
        if df.isEmpty():
            return
        remaining_df = self._laid_out(
            self.read_near(df).join(df, self.keys, "left_anti")
        )
        # Dynamic overwrite replaces only partitions that receive a row, so add a null placeholder
        # row to each affected partition. Reads filter these out.
        placeholders_df = self._laid_out(df).select(*self._partitions()).distinct()
        self._replace(
            remaining_df.unionByName(placeholders_df, allowMissingColumns=True)
        )

    @property
    def _rows(self) -> str:
        return join_path(self.path, ROWS_FOLDER)

    @property
    def _stored_schema(self) -> StructType:
        extra_fields = [
            StructField(name, _PARTITION_TYPES[name]) for name in self._partitions()
        ]
        return StructType([*self.schema, *extra_fields])

    def _partitions(self, date_col: Column | str = "date") -> dict[str, Column]:
        partition_exprs = {}
        if self.period == "day":
            partition_exprs["period"] = to_date(date_col)
        elif self.period:
            partition_exprs["period"] = trunc(date_col, self.period)
        if "site_id" in self.schema.names:
            partition_exprs["bucket"] = pmod(F.hash("site_id"), lit(self.n_buckets))
        return partition_exprs

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and rebalance by them to avoid small files.

        Spark splits large partitions across multiple tasks.
        """
        exprs = self._partitions()
        return df.select(self.schema.names).withColumns(exprs).hint("rebalance", *exprs)

    def _merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates into the existing rows by key, clustering the result by partition.

        A single range shuffle on the partition and key columns co-locates the rows of each key,
        keeps the file count per partition low and produces evenly sized tasks.
        """
        partition_exprs = self._partitions()
        is_update = col("_is_change")
        shuffle_keys = [*partition_exprs, *self.keys]
        combined_df = existing_df.withColumn("_is_change", lit(False)).unionByName(
            updates_df.withColumn("_is_change", lit(True))
        )
        has_update = F.max(is_update).over(
            Window.partitionBy(*shuffle_keys)
        ) & is_complete(self.keys)
        return (
            combined_df.withColumns(partition_exprs)
            .repartitionByRange(*shuffle_keys)
            .withColumn("_stays", is_update | ~has_update)
            .filter("_stays")
            .drop("_is_change", "_stays")
        )

    def _scan(self) -> DataFrame:
        self._finish_merge()
        stored_df = read_if_present(self.spark, self._rows, self._stored_schema)
        return stored_df.filter(isnotnull(self.keys[0]))

    def _replace(self, partitioned_df: DataFrame) -> None:
        """Overwrite the partitions present in `partitioned_df`.

        The overwrite is not atomic, so all rows are first written to a staging directory. If the
        job is interrupted while copying them into the table, the next job completes the merge.
        """
        staging_dir = f"merge-{uuid.uuid4().hex}"
        partitioned_df.write.parquet(join_path(self.path, staging_dir))
        write_json(self.spark, staging_dir, join_path(self.path, _PENDING_MERGE_FILE))
        self._finish_merge()
        file_system, staging_path = hadoop_path(
            self.spark, join_path(self.path, staging_dir)
        )
        file_system.delete(staging_path, True)

    def _finish_merge(self) -> None:
        marker_path = join_path(self.path, _PENDING_MERGE_FILE)
        if staging_dir := read_json_or_none(self.spark, marker_path):
            df = self.spark.read.schema(self._stored_schema).parquet(
                join_path(self.path, staging_dir)
            )
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(*self._partitions()).parquet(self._rows, "overwrite")
            write_json(self.spark, None, marker_path)


@dataclass(frozen=True)
class VersionedTable:
    """An append-only table for rarely updated keys, deduplicated on read by the `newest` columns.

    Write cost depends only on the rows written, regardless of key distribution. Repeating a write
    does not change what reads return.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: list[str]
    newest: list[str]

    def read(self) -> DataFrame:
        """Return the latest version of each key, as determined by the `newest` columns."""
        versions_df = read_if_present(
            self.spark, join_path(self.path, "versions"), self.schema
        )
        latest_row = max_by(struct(*self.schema.names), struct(*self.newest))
        return (
            versions_df.groupBy(*self.keys)
            .agg(latest_row.alias("_row"))
            .select("_row.*")
        )

    def append(self, versions_df: DataFrame) -> None:
        """Append row versions to the table."""
        rebalanced_df = versions_df.select(self.schema.names).hint("rebalance")
        append_parquet(rebalanced_df, join_path(self.path, "versions"))


def _get_or_create_layout(
    spark: SparkSession, table_path: str, default_layout: Any
) -> Any:
    """Return the table's saved partition layout, saving `default_layout` if the table is new."""
    path = join_path(table_path, _LAYOUT_FILE)
    if (existing_layout := read_json_or_none(spark, path)) is not None:
        return existing_layout
    write_json(spark, default_layout, path)
    return default_layout
