"""Test that operators return the same rows after losing shuffle outputs, as happens on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tests.support import assert_same_table, data_folder

SHUFFLE_QUERIES = [
    queries.document_shards,
    queries.document_quality,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.document_languages,
    queries.near_duplicates,
    queries.packed_batches,
]


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister each new shuffle's map outputs once, soon after they appear. Yield the affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    statuses = tracker.shuffleStatuses()
    stop_event = threading.Event()
    lost_ids = set()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                status = statuses.get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor("driver")
                    tracker.incrementEpoch()
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


def run_all(spark: SparkSession) -> dict[object, pa.Table]:
    """Run the queries concurrently and return results by query. Each uses its own session to isolate its config."""

    def run_query(query) -> pa.Table:
        return query(spark.newSession(), data_folder("sf0.001")).toArrow()

    with ThreadPoolExecutor(len(SHUFFLE_QUERIES)) as pool:
        return dict(zip(SHUFFLE_QUERIES, pool.map(run_query, SHUFFLE_QUERIES)))


@pytest.fixture(scope="module")
def undisturbed(spark):
    return run_all(spark)


@pytest.fixture(scope="module")
def disturbed(spark, undisturbed):
    with losing_shuffle_outputs(spark) as lost_ids:
        results = run_all(spark)
    assert len(lost_ids) > 5 * len(SHUFFLE_QUERIES)
    return results


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(undisturbed, disturbed, query):
    assert len(undisturbed[query]) > 0
    assert_same_table(disturbed[query], undisturbed[query])
