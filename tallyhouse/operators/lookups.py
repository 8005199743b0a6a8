"""Size-based broadcast hints for lookup tables that are usually, but not always, small."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.storage.files import HadoopFileSystem

# Broadcast threshold: the maximum total size of a lookup's input files.
SMALL_FILE_BYTES = 4 * 2**20


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to the lookup if its input files are small.

    Invoice lines are heavily skewed by name and location, so the hint is worthwhile even when
    automatic broadcast joins are disabled. Other lookups are left to Spark, which shuffles both
    sides if necessary and then splits skewed partitions.
    """
    return broadcast(lookup_df) if is_small(lookup_df) else lookup_df


def is_small(lookup_df: DataFrame) -> bool:
    """Return whether the lookup is file-backed and its input files total at most `SMALL_FILE_BYTES`."""
    paths = lookup_df.inputFiles()
    if not paths:
        return False
    fs = HadoopFileSystem(lookup_df.sparkSession, paths[0])
    total_bytes = 0
    for path in paths:
        total_bytes += fs.size_of(path)
        if total_bytes > SMALL_FILE_BYTES:
            return False
    return True
