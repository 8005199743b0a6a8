"""Fuzzy string matching by edit distance, using an equi-join with no false negatives.

If a reference string is split into d + 1 segments, d edits leave at least one segment intact and
shift it by a bounded offset (Li et al., "Pass-Join", 2011). Each input is therefore joined on a
fixed number of substrings, and edit distance is computed only for pairs that share a segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    inline,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)


def find_fuzzy_matches(
    input_df: DataFrame, reference_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return `text`, `nearest` and `distance` for each input within `max_distance` edits of a reference string.

    Both DataFrames must have a single column of distinct strings. Ties go to the match that sorts first.
    """
    segment_count = max_distance + 1
    segments_df = (
        reference_df.toDF("nearest")
        .withColumn("length", F.length("nearest"))
        .withColumn("segment", explode(lit(list(range(segment_count)))))
        .withColumn("piece", _extract_segment("nearest", segment_count, shift=lit(0)))
    )
    probes_df = (
        input_df.toDF("text")
        .select("text", inline(_candidate_positions(max_distance)))
        .withColumn("length", F.length("text") - col("longer_by"))
        .withColumn(
            "piece", _extract_segment("text", segment_count, shift=col("shift"))
        )
        .filter(col("piece").isNotNull())
    )
    distance = levenshtein("text", "nearest", max_distance)
    return (
        probes_df.join(segments_df, ["length", "segment", "piece"])
        .select("text", struct(distance.alias("distance"), "nearest").alias("match"))
        .groupBy("text")
        .agg(F.min(when(col("match.distance") >= 0, col("match"))).alias("match"))
        .filter(col("match").isNotNull())
        .select("text", "match.nearest", "match.distance")
    )


def _extract_segment(text_col: str, segment_count: int, shift: Column) -> Column:
    """Extract the substring at `segment` for a string of `length`, offset by `shift`; null if out of bounds."""
    length = col("length")
    segment = col("segment")
    start, end = (
        floor(length * (segment + boundary) / segment_count).cast("int") + shift
        for boundary in (0, 1)
    )
    in_bounds = (length >= 0) & (start >= 0) & (end <= F.length(text_col))
    return when(in_bounds, substring(text_col, start + 1, end - start))


def _candidate_positions(max_distance: int) -> Column:
    """Return the positions to probe, given that some intact segment i has i edits before it and the rest after."""
    offsets = range(-max_distance, max_distance + 1)
    positions = [
        f"named_struct('longer_by', {length_diff}, 'segment', {segment}, 'shift', {shift})"
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    return expr(f"array({', '.join(positions)})")
