"""Tests for the generic operators against hand-computed results and brute-force implementations."""

import random
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import asc, desc, lit

from tallyhouse.functions.dates import month_range, utc_midnight
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.grid import fill_months
from tallyhouse.operators.latest import keep_latest
from tallyhouse.operators.nearest import find_fuzzy_matches
from tallyhouse.operators.ranking import add_row_number
from tallyhouse.operators.versions import (
    update_scd2_versions,
    build_scd2_versions,
    join_as_of,
)
from tests.brute_force import find_nearest, smallest_connected
from tests.support import collect_sorted, spark_settings


def sightings(spark, *rows):
    """Build a DataFrame of January 2024 observations from (key, day of month, city) tuples."""
    dated_rows = [(key, date(2024, 1, day), city) for key, day, city in rows]
    return create_local_df(
        spark, dated_rows, "key string, day date, city string"
    ).withColumn("seen_at", utc_midnight("day"))


def collect_validity_periods(versions_df):
    rows = collect_sorted(versions_df, "key", "valid_from", "valid_to", "city")
    return [(key, start.day, end and end.day, city) for key, start, end, city in rows]


def test_keep_latest_preserves_entire_row(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "unknown"),
        (None, 1, "x"),
        (None, 1, "x"),
    ]
    latest_df = keep_latest(
        create_local_df(spark, rows, "key string, age int, value string"),
        ["key"],
        ["age"],
    )
    assert collect_sorted(latest_df) == [("a", 2, None), (None, 1, "x")]


def test_fill_months_fills_gaps_and_keeps_keys_with_null_month(spark):
    january, february, march = (date(2024, month, 1) for month in (1, 2, 3))
    sparse_df = create_local_df(
        spark,
        [("a", january, 5), ("a", march, None), ("b", None, 9)],
        "key string, month date, n int",
    )
    filled_df = fill_months(
        sparse_df, ["key"], "month", month_range(lit(january), lit(march)), ["n"]
    )
    expected = [("a", january, 5), ("a", february, 0), ("a", march, 0)]
    assert collect_sorted(filled_df) == expected + [
        ("b", month, 0) for month in (january, february, march)
    ]


def test_row_numbers_and_running_totals_continue_across_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("xy"), number, float(rng.randrange(-5, 20)))
        for number in range(300)
    ]
    df = create_local_df(spark, rows, "kind string, number int, amount double")
    with spark_settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "7"},
    ):
        actual = collect_sorted(
            add_row_number(
                df,
                [desc("amount"), asc("number")],
                "rank",
                ["kind"],
                ("amount", "so_far"),
            )
        )

    expected = []
    for kind in "xy":
        sorted_rows = sorted(
            (row for row in rows if row[0] == kind), key=lambda row: (-row[2], row[1])
        )
        running_totals = accumulate(row[2] for row in sorted_rows)
        expected += [
            (*row, rank, total)
            for rank, (row, total) in enumerate(zip(sorted_rows, running_totals), 1)
        ]
    assert actual == sorted(expected)


@pytest.mark.parametrize("shape", ["chain", "scattered", "hub"])
def test_connected_components_match_flood_fill(spark, shape):
    rng = random.Random(2)
    edges = {
        "chain": list(pairwise(rng.sample(range(150), 150))),
        "scattered": [(rng.randrange(200), rng.randrange(200)) for _ in range(130)],
        "hub": [(100, node) for node in range(200)],
    }[shape]
    components_df = connected_components(create_local_df(spark, edges, "a int, b int"))
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in smallest_connected(edges).items() if node != root
    )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_fuzzy_matching_agrees_with_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    random_words = [
        "".join(rng.choices("abé😀", k=rng.randrange(13))) for _ in range(440)
    ]
    input_words = set(random_words[:400])
    reference_words = set(random_words[400:])
    dfs = (
        create_local_df(spark, [(word,) for word in words], "word string")
        for words in (input_words, reference_words)
    )
    expected_matches = (
        (word, *find_nearest(word, reference_words, max_distance))
        for word in input_words
    )
    assert collect_sorted(find_fuzzy_matches(*dfs, max_distance)) == sorted(
        row for row in expected_matches if row[1] is not None
    )


def test_scd2_creates_new_version_when_value_reverts(spark):
    observations_df = sightings(
        spark, ("s", 4, "A"), ("s", 1, "A"), ("s", 2, "A"), ("s", 2, "A"), ("s", 3, "B")
    )
    versions_df = build_scd2_versions(observations_df, "key", ["city"])
    assert collect_validity_periods(versions_df) == [
        ("s", 1, 3, "A"),
        ("s", 3, 4, "B"),
        ("s", 4, None, "A"),
    ]


def test_scd2_change_detection_is_null_safe(spark):
    observations_df = sightings(
        spark, ("s", 1, None), ("s", 2, None), ("s", 3, "A"), ("s", 4, None)
    )
    versions_df = build_scd2_versions(observations_df, "key", ["city"])
    assert collect_validity_periods(versions_df) == [
        ("s", 1, 3, None),
        ("s", 3, 4, "A"),
        ("s", 4, None, None),
    ]


def test_scd2_update_ignores_stale_rows_and_leaves_absent_keys_open(spark):
    current_df = build_scd2_versions(
        sightings(spark, ("s", 5, "A"), ("absent", 5, "A")), "key", ["city"]
    )
    observations_df = sightings(
        spark, ("s", 2, "Z"), ("s", 5, "A"), ("s", 9, "B"), ("new", 9, "C")
    )
    expected = [
        ("absent", 5, None, "A"),
        ("new", 9, None, "C"),
        ("s", 5, 9, "A"),
        ("s", 9, None, "B"),
    ]
    assert (
        collect_validity_periods(
            update_scd2_versions(current_df, observations_df, "key", ["city"])
        )
        == expected
    )


def test_as_of_join_matches_version_valid_on_row_date(spark):
    versions_df = build_scd2_versions(
        sightings(spark, ("s", 10, "A"), ("s", 20, "B")), "key", ["city"]
    )
    cases = [
        ("other", date(2024, 1, 15), None),
        ("s", date(2024, 1, 9), None),
        ("s", date(2024, 1, 10), "A"),
        ("s", date(2024, 1, 19), "A"),
        ("s", date(2024, 1, 20), "B"),
        ("s", date(2040, 6, 1), "B"),
        ("s", None, None),
        (None, date(2024, 1, 15), None),
    ]
    df = create_local_df(spark, [case[:2] for case in cases], "key string, day date")
    joined_df = join_as_of(df, versions_df, "key", "day", ["city"])
    assert collect_sorted(joined_df) == [(*case, case[2] is not None) for case in cases]
