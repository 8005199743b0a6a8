"""Scratch storage for intermediate results that must survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import PurePosixPath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.storage.files import HadoopFileSystem

logger = logging.getLogger(__name__)

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MATERIALIZED_PREFIX = "rows"


@cache
def _create_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Create a local temporary directory that is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`, with Spark's checkpoints pointed into it.

    A session on a single machine that names none gets a temporary folder. On a cluster that
    would leave every executor with a folder of its own, so there it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or checkpoint_dir
    if not scratch_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        scratch_dir = _create_local_temp_dir().name
    if not checkpoint_dir or not PurePosixPath(
        urlparse(checkpoint_dir).path
    ).is_relative_to(urlparse(scratch_dir).path):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    path = f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"
    logger.info("Writing to %s", path)
    return path


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that downstream consumers do not each rescan the lines."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize line-level rows as Parquet.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has accurate size
    statistics, which Spark uses to decide whether to broadcast it.
    """
    return _parquet_round_trip(
        rows, new_scratch_path(rows.sparkSession, MATERIALIZED_PREFIX)
    )


@contextmanager
def temporary_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy materialized in a temporary directory, which is deleted when the context exits."""
    spark = rows.sparkSession
    with HadoopFileSystem(spark, get_scratch_dir(spark)).temporary_folder() as temp_dir:
        yield _parquet_round_trip(rows, f"{temp_dir}/rows")


def _parquet_round_trip(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
