"""Keyed permutation of an integer range of any size, computed independently for each index."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    lit,
    pmod,
    when,
    xxhash64,
)

from furrowcast.llm.frames import let

_ROUNDS = 8


def permute_index(index: Column, size: int, key: str | int) -> Column:
    """Permute an index in [0, `size`) using a Feistel network with cycle-walking.

    The network's domain size is the smallest perfect square of at least `size`. Out-of-range
    results are re-encrypted until they are in range (Black and Rogaway, 2002). A walk visits each
    out-of-range value at most once, which gives an exact bound on the number of steps.
    """
    radix = math.isqrt(max(size, 1) - 1) + 1

    def apply_round(value: Column, round_idx: Column) -> Column:
        left = call_function("div", value, lit(radix))
        right = value % radix
        round_hash = pmod(xxhash64(lit(str(key)), round_idx, right), lit(radix))
        return right * radix + (left + round_hash) % radix

    def encrypt(value: Column) -> Column:
        return aggregate(lit([*range(_ROUNDS)]), value, apply_round)

    def cycle_walk(initial: Column) -> Column:
        steps = array_repeat(initial, radix * radix - size)
        result = aggregate(
            steps, initial, lambda acc, _: when(acc < size, acc).otherwise(encrypt(acc))
        )
        return when(initial < size, initial).otherwise(result)

    return let(encrypt(index.cast("long")), cycle_walk)
