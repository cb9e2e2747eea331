"""Test helper for measuring peak memory usage."""

from __future__ import annotations

import tracemalloc
from collections.abc import Callable
from typing import Any


def measure_peak_memory(func: Callable, *args: object) -> tuple[Any, int]:
    """Call ``func`` and return its result and its peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
