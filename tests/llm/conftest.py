import pytest


@pytest.fixture
def no_broadcasts(setting):
    """Disable automatic broadcast joins to force large-table plans, and shrink Arrow batches so groups span several."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
