"""Spark configuration for tests whose jobs have many small stages."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "3")
