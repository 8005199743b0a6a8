"""Smaller input splits for jobs whose tasks sort their entire input."""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

# Sorting lines takes about 20x their on-disk size in memory, so Spark's default 128 MB split would spill.
SORTED_SPLIT_BYTES = 16 * 2**20

_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at `SORTED_SPLIT_BYTES`.

    The setting is session-wide and contexts may overlap across threads, so they are reference
    counted: the last one to exit restores the original value.
    """
    with _lock:
        if not _active_contexts[spark]:
            _original_settings[spark] = spark.conf.get(MAX_PARTITION_BYTES_CONF)
            original_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            spark.conf.set(
                MAX_PARTITION_BYTES_CONF, min(original_bytes, SORTED_SPLIT_BYTES)
            )
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                spark.conf.set(MAX_PARTITION_BYTES_CONF, _original_settings.pop(spark))
