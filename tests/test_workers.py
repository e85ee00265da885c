"""Tests that objects created after freezing a worker's imports can still be garbage collected."""

import gc
import weakref

from furrowcast.workers import freeze_imports


class ReferenceCycle:
    def __init__(self):
        self.itself = self


def test_only_first_call_freezes_objects():
    try:
        freeze_imports()
        assert gc.get_freeze_count() > len(gc.get_objects())
        cycle = ReferenceCycle()
        freeze_imports()
        cycle_ref = weakref.ref(cycle)
        del cycle
        gc.collect()
        assert cycle_ref() is None
    finally:
        gc.unfreeze()
