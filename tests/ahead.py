"""Running the selected tests' queries side by side, since each mostly waits for small jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame


def selected_parameters(request: pytest.FixtureRequest) -> list[dict]:
    """The parameters of this module's tests that are going to run."""
    items = [item for item in request.session.items if item.module is request.module]
    return [item.callspec.params for item in items if hasattr(item, "callspec")]


def run_cases(
    run: Callable[..., DataFrame], cases: Iterable[Hashable]
) -> dict[Hashable, Future]:
    """Each case's finished result or its error, which is raised in the test that asks for it."""

    def compute(case: Hashable) -> DataFrame:
        result = run(case)
        return result.sparkSession.createDataFrame(result.toArrow(), result.schema)

    with ThreadPoolExecutor(8) as pool:
        return {case: pool.submit(compute, case) for case in dict.fromkeys(cases)}
