"""Python worker setup for jobs that run many short tasks."""

import gc

# The interpreter may freeze a few hundred objects by itself; imported libraries hold far more.
_FREEZE_COUNT_THRESHOLD = 10_000


def freeze_imports() -> None:
    """Exclude the objects this worker has already loaded from future garbage collections.

    Spark runs a full GC after every task. Traversing NumPy, pandas and Arrow objects takes about
    100 ms, longer than a short task itself. Only the first call in each worker freezes objects, so
    garbage does not accumulate.
    """
    if gc.get_freeze_count() < _FREEZE_COUNT_THRESHOLD:
        gc.collect()
        gc.freeze()
