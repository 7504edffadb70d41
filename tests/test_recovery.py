"""Test that results are unchanged when Spark recomputes lost shuffle output."""

import threading

import pytest

from creditloom.cli import QUERIES
from creditloom.operators import lookup
from creditloom.queries.statements import load_statements
from tests.comparison import assert_same_table, run_duckdb_query

# Spark aborts a stage on its fourth failed attempt.
LOSSES = 3


@pytest.fixture
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_output():
        for _ in range(LOSSES):
            if not stop_event.wait(0.5):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.mark.parametrize("name", ["score_deciles_tiebreak", "target_encode_cross_fit"])
def test_query_recovers_from_lost_shuffle_output(
    spark, odd_delivery, monkeypatch, losing_shuffle_output, name
):
    monkeypatch.setattr(lookup, "MAX_INLINE_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    assert_same_table(
        QUERIES[name](spark, odd_delivery).toArrow(),
        run_duckdb_query(load_statements()[name], odd_delivery),
    )
