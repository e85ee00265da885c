"""Shared helpers for building small test inputs and comparing results."""

import datetime
import io
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from furrowcast.columns import MEASURES
from furrowcast.sources.schemas import DAILY_WEATHER_SCHEMA, RESPONSE_SCHEMA
from furrowcast.sources.tables import create_local_df
from furrowcast.sources.weather_service import DAILY_VARIABLES, HOURLY_VARIABLES

NAN = float("nan")


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def nth_day(offset: int) -> datetime.date:
    return day("2024-01-01") + datetime.timedelta(int(offset))


def make_records_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, [[record.get(name) for name in names] for record in records], schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted in ascending order, nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, inputs: Sequence, data_type: str, expression: Column
) -> list:
    """Evaluate an expression on column `x` for each input value."""
    df = create_local_df(spark, [[value] for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_cols)).reset_index(drop=True)


def assert_same_table(
    actual: DataFrame, expected: pa.Table | DataFrame, key_cols: Sequence[str]
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance because summation order can vary.
    """
    sort_keys = [(name, "ascending") for name in key_cols]
    left = actual.toArrow().sort_by(sort_keys)
    right = (
        expected.toArrow() if isinstance(expected, DataFrame) else expected
    ).sort_by(sort_keys)
    assert left.column_names == right.column_names
    assert left.num_rows == right.num_rows > 0
    for name in left.column_names:
        assert left[name].type.id == right[name].type.id, name
        if pa.types.is_floating(left[name].type):
            assert left[name].null_count == right[name].null_count, name
            np.testing.assert_allclose(
                left[name], right[name], 1e-9, 1e-12, err_msg=name
            )
        else:
            assert left[name].to_pylist() == right[name].to_pylist(), name


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def random_weather(n_sites: int, n_days: int, seed: int = 0) -> list[dict]:
    """Generate shuffled, realistic daily weather with date gaps, nulls, NaNs and duplicates."""
    rng = np.random.default_rng(seed)
    records = []
    for site_id in range(1, n_sites + 1):
        for day_offset in np.flatnonzero(rng.random(n_days) > 0.1):
            max_temp, humidity, wind = rng.uniform([50, 20, 2], [100, 90, 15])
            rain = rng.exponential(0.2) * (rng.random() < 0.3)
            evapotranspiration = (
                0.004 * (max_temp - 35) - 0.0005 * humidity + 0.003 * wind
            )
            values = [
                max_temp,
                max_temp - 20,
                max_temp - rng.uniform(8, 12),
                humidity,
                rain,
                wind,
                2 * wind,
                evapotranspiration,
            ]
            measures = dict(zip(MEASURES, np.round(values, 3).tolist()))
            if rng.random() < 0.1:
                measures[rng.choice(MEASURES)] = rng.choice([None, NAN])
            records.append(
                {"site_id": site_id, "date": nth_day(day_offset), **measures}
            )
    records += records[::17]
    return [records[i] for i in rng.permutation(len(records))]


def make_weather_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return make_records_df(spark, records, DAILY_WEATHER_SCHEMA)


def make_weather_body(
    days: Sequence, hours: Sequence = (), value: float = 1.0, **overrides: object
) -> str:
    """Build a fake weather API response body; variables not in `overrides` default to `value`."""

    def build_section(times: Sequence, variables: Iterable[str]) -> dict:
        series = {name: overrides.get(name, [value] * len(times)) for name in variables}
        return {"time": list(times), **series}

    daily = build_section(days, DAILY_VARIABLES)
    hourly = build_section(hours, HOURLY_VARIABLES)
    return json.dumps({"daily": daily, "hourly": hourly})


def make_responses_df(spark: SparkSession, responses: Iterable[Mapping]) -> DataFrame:
    defaults = {
        "site_id": 1,
        "fetched_at": parse_timestamp("2024-09-01"),
        "http_status": 200,
    }
    records = [
        {"response_id": n, **defaults, **response}
        for n, response in enumerate(responses)
    ]
    return make_records_df(spark, records, RESPONSE_SCHEMA)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of each DataFrame written in the context."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_write(df: DataFrame) -> DataFrameWriter:
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        plans.append(plan.getvalue())
        return original_write(df)

    with patch.object(df_class, "write", property(capture_write)):
        yield plans


def find_operators_on_column(plans: Iterable[str], column: str) -> list[str]:
    """Return the names of operators in `written_plans` output with a matching input column."""
    pattern = rf"(?m)^\(\d+\) (\w+).*\nInput \[\d+\]: .*{column}#"
    return [operator for plan in plans for operator in re.findall(pattern, plan)]
