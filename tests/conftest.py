"""Shared fixtures for the Spark session and sample tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from furrowcast.operators.skew import BLOCK_ROWS_SETTING
from furrowcast.plans.model_tables import proxy_table
from furrowcast.session import build_session
from furrowcast.sources.keyed_table import BUCKETS_SETTING
from tests.support import random_weather, to_pandas, make_weather_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        # The tests run many tiny jobs, so compilation dominates the run time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # A time zone with DST and a large UTC offset exposes any session time zone dependence.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with a view for each sample table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        yield connection


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Lower the per-task row limit so that small inputs trigger skew handling."""
    spark.conf.set(BLOCK_ROWS_SETTING, "7")
    yield
    spark.conf.unset(BLOCK_ROWS_SETTING)


@pytest.fixture
def site_buckets(spark: SparkSession) -> Iterator[None]:
    """Configure new tables with multiple site buckets, as on a cluster."""
    spark.conf.set(BUCKETS_SETTING, "3")
    yield
    spark.conf.unset(BUCKETS_SETTING)


@pytest.fixture(scope="session")
def farm_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a small data folder. Site 2 has no rain, and site 9 has too few days for a model."""
    folder = tmp_path_factory.mktemp("farms")
    rows = [
        {**d, "precip_in": 0.0} if d["site_id"] == 2 else d
        for d in random_weather(3, 250)
    ]
    rows += [{**d, "site_id": 9} for d in random_weather(1, 12)]
    weather = make_weather_df(spark, rows)
    weather.write.parquet(str(folder / "daily_weather.parquet"))
    logs = weather.distinct().selectExpr(
        "site_id * 1000 + dayofyear(date) AS log_id",
        "site_id",
        "date",
        "2 * et0_in + sin(max_temp_f * 1000) / 10 AS irrigation_amount",
    )
    logs.write.parquet(str(folder / "irrigation_logs.parquet"))
    return str(folder)


@pytest.fixture(scope="session")
def farm_table(spark: SparkSession, farm_dir: str) -> pd.DataFrame:
    """Return the proxy model table built from `farm_dir`."""
    return to_pandas(proxy_table(spark, farm_dir), "site_id", "date")
