import pytest

from seriesflow.llm.joins import BROADCAST_THRESHOLD_KEY

AUTOMATIC_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every join shuffles, as it does when both sides are large."""
    for conf_key in (BROADCAST_THRESHOLD_KEY, AUTOMATIC_BROADCAST_SETTING):
        spark.conf.set(conf_key, "-1")
    yield
    for conf_key in (BROADCAST_THRESHOLD_KEY, AUTOMATIC_BROADCAST_SETTING):
        spark.conf.unset(conf_key)
