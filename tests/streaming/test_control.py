"""Tests for the Spark configuration applied when starting stateful streaming queries."""

from tests.support import create_session_with_conf
from tillhouse.streaming.control import state_on_disk

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_defaults_apply_only_during_stream_startup(spark):
    session = create_session_with_conf(spark, {})
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    original_conf = session.conf.getAll
    with state_on_disk(session):
        assert "RocksDB" in session.conf.get(STATE_STORE_PROVIDER_KEY)
        assert (
            int(session.conf.get(SHUFFLE_PARTITIONS_KEY))
            == spark.sparkContext.defaultParallelism
        )
    assert session.conf.getAll == original_conf


def test_explicit_session_conf_is_not_overridden(spark):
    session = create_session_with_conf(spark, {SHUFFLE_PARTITIONS_KEY: "37"})
    with state_on_disk(session):
        assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "37"
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "37"
