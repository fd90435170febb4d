"""Fixtures for the training-data operators."""

import pytest
from pyspark.sql import SparkSession

from moorline.llm.hot_keys import HOT_ROWS_SETTING


@pytest.fixture(scope="session")
def strained(strained: SparkSession) -> SparkSession:
    """The low-threshold session, configured so that a key with two rows can be a hot key."""
    strained.conf.set(HOT_ROWS_SETTING, 1)
    return strained
