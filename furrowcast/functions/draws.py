"""Deterministic pseudo-random values derived from a seed and a row's id columns.

Unlike `rand`, `sample` and `randomSplit`, these do not depend on partitioning or row order, so a
task retried after executor loss produces the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)


def shuffle_key(seed: int | str, id_cols: Sequence[str]) -> Column:
    """Return the MD5 hex digest of 'seed:id:id...', a random sort key for any SQL engine."""
    parts = [col(name).cast("string") for name in id_cols]
    return md5(concat_ws(":", lit(str(seed)), *parts))


def key_to_fraction(key: Column) -> Column:
    """Map a shuffle key to a fraction in [0, 1), preserving key order."""
    return conv(substring(key, 1, 12), 16, 10).cast("double") / float(16**12)


def random_bits(seed: int, salt: str, id_cols: Sequence[str]) -> Column:
    """Return a pseudo-random BIGINT. Different salts produce independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *id_cols)


def uniform(
    seed: int, salt: str, id_cols: Sequence[str], low: float, high: float
) -> Column:
    """Return a uniformly distributed double in [low, high)."""
    fraction = shiftrightunsigned(random_bits(seed, salt, id_cols), 11) / float(2**53)
    return low + (high - low) * fraction


def uniform_int(
    seed: int, salt: str, id_cols: Sequence[str], low: int, high: int
) -> Column:
    """Return a uniformly distributed integer from `low` to `high`, inclusive."""
    return (pmod(random_bits(seed, salt, id_cols), lit(high - low + 1)) + low).cast(
        "int"
    )
