"""Fixtures for the text operators."""

import pytest


@pytest.fixture(scope="session")
def scattered(spark):
    """A session that splits even small inputs into many Arrow batches and shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session
