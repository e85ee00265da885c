"""Building blocks of generated expressions."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, from_json, lit
from pyspark.sql.types import ArrayType


def quoted(name: str) -> str:
    """A column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """A finite number as an SQL literal that reads back as exactly the same double."""
    return f"({float(value)!r}D)"


def array_constant(values: list[Any], array_type: str | ArrayType) -> Column:
    """A nested array as one constant, where `lit` would add a plan node for every element."""
    return from_json(
        lit(json.dumps(values, default=lambda day: day.isoformat())), array_type
    )


def evaluate_once(value: Column) -> Column:
    """A costly value behind a generator, so that later filters do not inline and repeat it."""
    return explode(array(value))
