"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from patronkit.session import session_settings


@pytest.fixture
def without_coalescing(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield
