"""Run independent tests concurrently, since on small inputs an operator mostly waits on many short Spark jobs."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from duecast.session import set_defaults

_SHARED_FIXTURES = ("spark", "small_dir", "medium_dir", "large_dir")
_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.fixture(scope="package", autouse=True)
def run_ahead(request) -> None:
    """Pre-run the selected tests that need only Spark and data directories in a thread pool, each in its own session."""
    with ThreadPoolExecutor(6) as pool:
        for item in (
            item
            for item in request.session.items
            if item.path.parent == Path(__file__).parent
        ):
            params = item.callspec.params if hasattr(item, "callspec") else {}
            fixture_names = [
                name
                for name in inspect.signature(item.function).parameters
                if name not in params
            ]
            if "spark" in fixture_names and set(fixture_names) <= set(_SHARED_FIXTURES):
                fixtures = {
                    name: request.getfixturevalue(name) for name in fixture_names
                }
                fixtures["spark"] = fixtures["spark"].newSession()
                set_defaults(fixtures["spark"])
                item.stash[_OUTCOME_KEY] = pool.submit(
                    item.function, **fixtures, **params
                )


def pytest_pyfunc_call(pyfuncitem) -> bool | None:
    """Report the stored outcome of a test already run by ``run_ahead`` instead of running it again."""
    if _OUTCOME_KEY not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True
