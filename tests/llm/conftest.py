from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    from corpus import documents

    return documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    from corpus import frame

    return frame(spark, rows).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    from corpus import frame

    return frame(spark, [], 1)
