from __future__ import annotations

import pytest

from fraylake.session import Intermediates


@pytest.fixture
def tmp(spark):
    """Intermediate tables of one test."""
    with Intermediates(spark) as t:
        yield t
