"""Photo collections stored either as a directory tree or as a table of paths and binary content."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5, octet_length

from furrowcast.sources.file_tree import list_tree, with_content
from furrowcast.sources.tables import read_input, repartition_small_scan


@dataclass(frozen=True)
class PhotoSource:
    """A file `listing` (relative `path` and `size_bytes`) whose content is loaded on demand.

    Jobs filter the listing first, so only the files they need are read. A table-backed listing
    includes `content`, which Spark prunes when unused. The `stamped` listing adds `stamp`, a
    version tag that changes whenever the file does.
    """

    stamped: DataFrame
    folder: str | None = None

    @property
    def listing(self) -> DataFrame:
        """The file listing without `stamp`, for jobs that do not need change detection."""
        return self.stamped.drop("stamp")

    @classmethod
    def of_table(cls, df: DataFrame) -> "PhotoSource":
        """Create a source from a DataFrame with `path` and `content` columns."""
        size_bytes = octet_length("content").cast("long").alias("size_bytes")
        return cls(
            df.select("path", size_bytes, md5("content").alias("stamp"), "content")
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhotoSource":
        """Open `path` as a Parquet table if it ends in .parquet, otherwise as a directory tree."""
        if str(path).rstrip("/").endswith(".parquet"):
            return cls.of_table(
                read_input(spark, path, "photo table", ["path", "content"])
            )
        return cls(list_tree(spark, path), path)

    def read(self, df: DataFrame) -> DataFrame:
        """Load `content` for the listing rows in `df`, spread across all cores for decoding."""
        return (
            repartition_small_scan(df)
            if self.folder is None
            else with_content(df, self.folder)
        )
