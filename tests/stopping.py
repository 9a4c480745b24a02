"""Fault injection that interrupts a job at a chosen point to simulate a node failure."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopped(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before (or just ``after``) the given call to a method, and expect the block to raise it."""
    original, calls = getattr(owner, method), []

    def inject_failure(*args: object, **kwargs: object) -> object:
        calls.append(method)
        if len(calls) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
