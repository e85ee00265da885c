"""Waiting for several requests or files at once within a task, in bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import partial
from itertools import islice
from typing import TypeVar

import pyarrow as pa

BATCH_BYTES = 8 << 20

Result = TypeVar("Result")


def run_concurrently(
    calls: Iterable[Callable[[], Result]], threads: int
) -> Iterator[Result]:
    """The results of the calls, in the order in which they end.

    Each result makes room for the next call, so a slow one holds up only its own thread, and no
    more than `threads` results ever wait for their reader. After an error no call is begun.
    """
    waiting = iter(calls)
    with ThreadPoolExecutor(threads) as pool:
        running = {*map(pool.submit, islice(waiting, threads))}
        while running:
            ended, running = wait(running, return_when=FIRST_COMPLETED)
            for result in [future.result() for future in ended]:
                running.update(map(pool.submit, islice(waiting, 1)))
                yield result


def load_columns_concurrently(
    batch: pa.RecordBatch,
    load: Callable[..., Sequence],
    inputs: Sequence[str],
    added: pa.Schema,
    threads: int,
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The rows in any order, with the `added` values that `load` gives for their `inputs`.

    A batch is handed on once its loaded bytes reach `batch_bytes`, however many rows that takes.
    """

    def numbered(number: int, arguments: tuple) -> tuple:
        return number, *load(*arguments)

    def extended(results: list[tuple]) -> pa.RecordBatch:
        numbers, *columns = zip(*results)
        rows = batch.take(pa.array(numbers))
        for field, values in zip(added, columns, strict=True):
            rows = rows.append_column(field, pa.array(values, field.type))
        return rows

    arguments = enumerate(zip(*[batch[name].to_pylist() for name in inputs]))
    held, n_bytes = [], 0
    for result in run_concurrently(
        (partial(numbered, *row) for row in arguments), threads
    ):
        held.append(result)
        n_bytes += sum(len(value) for value in result if isinstance(value, bytes))
        if n_bytes >= batch_bytes:
            yield extended(held)
            held, n_bytes = [], 0
    if held:
        yield extended(held)
