import pytest


@pytest.fixture
def as_if_large(settings):
    """Simulate large inputs by disabling automatic broadcast joins and using tiny Arrow batches."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
