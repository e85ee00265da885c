"""Selection of a model's training rows and columns from a model table."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from furrowcast.columns import SITE_DAY, TARGET
from furrowcast.operators.cleaning import numeric_columns, select_present
from furrowcast.sources.model_tables import read_model_table
from furrowcast.sources.scratch import materialize
from furrowcast.sources.tables import require_columns

# Row ID columns by table type: logs, site files, tables numbered on read, and proxy tables.
_ROW_ID_CANDIDATES = (["log_id"], ["site_id", "position"], ["row_id"], SITE_DAY)


def get_row_id_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a row of a model table."""
    available_cols = set(df.columns)
    for id_cols in _ROW_ID_CANDIDATES:
        if available_cols.issuperset(id_cols):
            return list(id_cols)
    raise ValueError(
        "The model table has no log_id, or site_id and date, to identify its rows"
    )


@dataclass(frozen=True)
class ModelDataset:
    """Rows with no missing target or feature values, and the columns that identify them."""

    rows: DataFrame
    ids: list[str]
    features: list[str]
    target: str = TARGET

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        target: str = TARGET,
        keep: Sequence[str] = (),
    ) -> "ModelDataset":
        """Select the ID, `keep`, target and feature columns of a model table.

        Rows with a missing target or feature value are dropped.
        """
        if not features:
            raise ValueError("A model needs at least one feature")
        id_cols = get_row_id_columns(df)
        model_cols = [target, *features]
        require_columns(df, model_cols, "model table")
        complete_df = select_present(df, [*id_cols, *keep, *model_cols]).dropna(
            subset=model_cols
        )
        return cls(complete_df, id_cols, list(features), target)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "ModelDataset":
        """Read a model table, using the features in its metadata that exist and are numeric."""
        df, metadata = read_model_table(spark, path)
        features = numeric_columns(df, metadata["feature_cols"])
        return cls.of(df, features, metadata["target_col"])

    def with_rows(self, df: DataFrame) -> "ModelDataset":
        """Return a copy with `rows` replaced by `df`, e.g. after adding a split column."""
        return replace(self, rows=df)

    def stored(self) -> "ModelDataset":
        """Return a materialized copy, to avoid recomputation in multi-pass steps."""
        return self.with_rows(materialize(self.rows, "complete-rows"))
