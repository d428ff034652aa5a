"""Helpers to run slow test cases concurrently, since queries on small tables mostly wait on tiny Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_all(func: Callable, names: Iterable[str]) -> dict[str, Future]:
    """Run each ``func(name)`` concurrently and return the completed futures by name. ``result()`` re-raises any error."""
    with ThreadPoolExecutor(8) as pool:
        return {name: pool.submit(func, name) for name in names}


def get_selected_names(
    request: pytest.FixtureRequest, test_func: Callable
) -> list[str]:
    """Return the ``name`` parameter values selected for ``test_func`` in this pytest session."""
    return [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
