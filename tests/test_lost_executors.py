"""Tests that job results are unchanged when simulated executor loss drops shuffle output and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from langcensus.plans import catalogue, geography, history, speakers
from tests.support import assert_rows_equal, rows


@contextmanager
def losing_executors(spark, times, every_seconds):
    """Simulate executor loss by periodically dropping all completed shuffle output and cached blocks."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    spark_env = java_context.sc().env()

    def simulate_executor_loss():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    fault_injector = threading.Thread(target=simulate_executor_loss)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "job",
    [
        catalogue.build_catalogue,
        speakers.build_speakers,
        history.status_history,
        geography.nearest_safe_language,
    ],
)
def test_result_is_unchanged_by_executor_loss(spark, awkward_dir, as_if_huge, job):
    expected = rows(job(spark, awkward_dir))
    with losing_executors(spark, times=20, every_seconds=0.3):
        assert_rows_equal(job(spark, awkward_dir), expected)
