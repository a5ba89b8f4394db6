"""Fault injection: crash a job after its files are written but before the table version is published."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from chatlake.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


@contextmanager
def stopping_at(table: Table) -> Iterator[None]:
    """Inject a crash on the first call to ``table.publish`` and assert that the block fails with it."""

    def raise_crash(*args, **kwargs):
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(table, "publish", raise_crash)
        yield
