"""SparkSession setup tuned for these jobs. The library also works with any caller-provided session."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # JVM case mapping handles accented letters and avoids loading ICU tables on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording a Python call site per column expression costs more than planning a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cache the generated classes for a full warehouse run, since its steps share most expressions.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    cores: int | None = None, conf_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster the job was submitted to, or in local mode if `cores` is set."""
    local_conf = {}
    if cores:
        local_conf = {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            # Listing partition directories on local disk is faster than launching a Spark job to do it.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        }
    builder = SparkSession.builder.appName("tallyhouse")
    return builder.config(
        map={**SPARK_CONF, **local_conf, **(conf_overrides or {})}
    ).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle.

    All steps run to completion before the first failure, in submission order, is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
