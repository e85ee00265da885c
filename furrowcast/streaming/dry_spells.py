"""Track each site's current dry spell and recent rainfall in a few hundred bytes of state."""

import datetime
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from furrowcast.operators.weather import RAIN_THRESHOLD_IN
from furrowcast.sources.keyed_table import KeyedTable
from furrowcast.streaming.feeds import deduplicate_within_batches, upsert_writer

RECENT_DAYS = 5

_EPOCH = datetime.date(1970, 1, 1)
_STATE_SCHEMA = (
    "first_day int, seen binary, last_rain int, days array<int>, rain array<double>"
)
_SPELL_SCHEMA = """
    site_id long, n_days long, last_date date, last_rain_date date,
    days_since_rain long, precip_5day_sum_in double
"""


@dataclass
class RainRecord:
    """Per-site dry spell state. Dates are days since the Unix epoch; missing rainfall is NaN.

    `seen` is a bitmap where bit i is set once day `first_day` + i has been received, which keeps
    counts exact with duplicate and late-arriving data.
    """

    first_day: int | None = None
    seen: int = 0
    last_rain: int | None = None
    recent: dict[int, float] = field(default_factory=dict)

    def add(self, days: Iterable[int], rainfall: Iterable[float]) -> None:
        """Update the state with daily rainfall, which may be out of order."""
        rain_by_day = dict(zip(days, rainfall))
        min_day = min(rain_by_day)
        if self.first_day is None or min_day < self.first_day:
            self.seen <<= 0 if self.first_day is None else self.first_day - min_day
            self.first_day = min_day
        self.seen |= sum(1 << (day - self.first_day) for day in rain_by_day)
        rainy_days = [
            day for day, inches in rain_by_day.items() if inches >= RAIN_THRESHOLD_IN
        ]
        if rainy_days and (self.last_rain is None or max(rainy_days) > self.last_rain):
            self.last_rain = max(rainy_days)
        self.recent = dict(sorted((self.recent | rain_by_day).items())[-RECENT_DAYS:])

    def summary(self) -> dict[str, object]:
        """Return the output values keyed by column name."""
        has_rained = self.last_rain is not None
        valid_rainfall = [
            inches for inches in self.recent.values() if not math.isnan(inches)
        ]
        seen_since_rain = (
            self.seen >> (self.last_rain + 1 - self.first_day) if has_rained else None
        )
        return {
            "n_days": self.seen.bit_count(),
            "last_date": _EPOCH + datetime.timedelta(max(self.recent)),
            "last_rain_date": (
                _EPOCH + datetime.timedelta(self.last_rain) if has_rained else None
            ),
            "days_since_rain": seen_since_rain.bit_count() if has_rained else None,
            "precip_5day_sum_in": sum(valid_rainfall) if valid_rainfall else None,
        }

    def to_state(self) -> tuple:
        """Serialize the record to a state store row."""
        bitmap = self.seen.to_bytes(self.seen.bit_length() // 8 + 1)
        return (
            self.first_day,
            bitmap,
            self.last_rain,
            [*self.recent],
            [*self.recent.values()],
        )

    @classmethod
    def from_state(cls, state: tuple) -> "RainRecord":
        """Deserialize a state store row produced by `to_state`."""
        first_day, bitmap, last_rain, days, rainfall = state
        return cls(
            first_day, int.from_bytes(bitmap), last_rain, dict(zip(days, rainfall))
        )


def _update_site_state(
    key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    record = RainRecord.from_state(state.get) if state.exists else RainRecord()
    for chunk in chunks:
        record.add(chunk["day"].tolist(), chunk["precip_in"].tolist())
    state.update(record.to_state())
    yield pd.DataFrame([{"site_id": key[0], **record.summary()}], dtype=object)


def dry_spell_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the output table of `dry_spell_writer`."""
    return KeyedTable.by_site(spark, output, _SPELL_SCHEMA, ["site_id"])


def dry_spell_writer(weather: DataFrame, output: str) -> DataStreamWriter:
    """Upsert one row per site with days since rain and total rainfall over its latest five days."""
    daily_rainfall = weather.select(
        "site_id", unix_date("date").alias("day"), "precip_in"
    )
    dry_spells = (
        deduplicate_within_batches(daily_rainfall)
        .groupBy("site_id")
        .applyInPandasWithState(
            _update_site_state,
            _SPELL_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return upsert_writer(dry_spells, dry_spell_table(weather.sparkSession, output))
