"""Tests that results are unchanged when Spark recomputes lost shuffle output."""

import threading
from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, signum

from rootzone.operators.joins import attach_all
from rootzone.operators.ordering import number_rows
from tests.compare import collect_sorted_rows


@pytest.fixture
def losses(spark):
    """Simulate executor loss during the test by unregistering one map output per new shuffle.

    Yields the IDs of the affected shuffles.
    """
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return {
            int(key) for key in tracker.shuffleStatuses().keys().mkString(" ").split()
        }

    def drop_map_outputs():
        while not stop_event.wait(0.002):
            for shuffle_id in get_shuffle_ids() - existing_ids - affected_ids:
                with suppress(Py4JJavaError):
                    if not tracker.findMissingPartitions(shuffle_id).get().contains(0):
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        affected_ids.add(shuffle_id)

    existing_ids = get_shuffle_ids()
    affected_ids = set()
    stop_event = threading.Event()
    fault_injector = threading.Thread(target=drop_map_outputs)
    fault_injector.start()
    yield affected_ids
    stop_event.set()
    fault_injector.join()


def test_salted_duplicates_are_joined_and_numbered_exactly_once(strained, losses):
    def make_duplicates(count):
        return strained.range(count, numPartitions=3).select(
            signum(col("id") + 1).alias("k")
        )

    joined_df = attach_all(
        make_duplicates(7), make_duplicates(60).withColumn("x", col("k")), ["k"]
    )
    assert collect_sorted_rows(number_rows(joined_df, ["k"], ["x"], "n"), "n") == [
        (n,) for n in range(7 * 60)
    ]
    assert losses
