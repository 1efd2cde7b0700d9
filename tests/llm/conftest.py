"""Session settings that expose batch boundary bugs on small test data."""

import pytest

from tests.support import session_setting


@pytest.fixture
def small_batches(spark):
    """Limit Arrow batches to a few rows each."""
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"):
        yield
