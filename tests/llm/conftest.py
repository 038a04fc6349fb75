"""Fixture that runs a test on both the small-table and large-table code paths."""

import pytest


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
