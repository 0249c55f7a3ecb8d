"""Large lookup tables in Python workers, which live on from task to task."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_held: dict[str, Any] = {"key": None, "table": None}


def worker_table(build: Callable, *args) -> Any:
    """``build(*args)``, kept for the worker's next tasks until another large table is asked for.

    So a worker that took part in several steps of a job holds the table of the latest one only.
    """
    key = (build, *args)
    if _held["key"] != key:
        _held.update(key=None, table=None)
        _held.update(key=key, table=build(*args))
    return _held["table"]
