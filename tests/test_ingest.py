"""Tests for ingesting pages and raw files. All responses, including malformed ones, are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.operators.frames import create_local_df
from tallyhouse.plans import bronze, ingest
from tallyhouse.plans.counts import update_count_report
from tallyhouse.plans.cursors import CursorExtract
from tallyhouse.plans.raw_zone import RawZone
from tallyhouse.plans.retention import find_unreferenced_folders
from tallyhouse.sources import schemas
from tallyhouse.sources.pages import (
    parse_page_records,
    summarize_responses,
    explode_pages,
)
from tallyhouse.sources.seeds import read_seed_file, write_seed_file
from tests.awkward import MALFORMED_BODIES
from tests.support import (
    assert_same_table,
    make_raw_row,
    make_raw_df,
    collect_sorted,
    stopped_at_commit,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)


def make_body(*records: tuple) -> str:
    return json.dumps(
        [
            dict(zip(("invoice_line_no", "date", "sale_dollars"), record))
            for record in records
        ]
    )


def make_pages_df(spark, *responses: tuple):
    """Build source pages from (requested month, status, body) tuples, with response IDs starting at 1."""
    rows = [
        (response_id, 1, month, 1, NOON, status, body)
        for response_id, (month, status, body) in enumerate(responses, 1)
    ]
    return create_local_df(spark, rows, schemas.SOURCE_PAGES_SCHEMA)


@pytest.fixture
def zone(spark, tmp_path):
    return RawZone(spark, str(tmp_path))


def test_parses_records_only_from_complete_arrays_of_objects(spark):
    valid_body = make_body(("a", "2025-01-02"))
    responses = [
        (200, valid_body),
        (200, " [ ] "),
        (503, valid_body),
        (None, valid_body),
        (200, valid_body[:-1]),
        (200, f"{valid_body[:-1]}, 7]"),
    ]
    responses += [(200, body) for body in MALFORMED_BODIES]
    summary_df = summarize_responses(
        parse_page_records(
            make_pages_df(spark, *((JANUARY, *response) for response in responses))
        )
    )
    actual = [
        row[1:]
        for row in collect_sorted(summary_df, "response_id", "is_good", "records")
    ]
    assert actual == [(True, 1), (True, 0)] + [(False, 0)] * (len(responses) - 2)


@pytest.mark.parametrize(
    "record_type",
    [
        f"struct<{schemas.SOURCE_RECORD_SCHEMA}>",
        "struct<invoice_line_no string>",
        "map<string, string>",
    ],
)
def test_rejects_trailing_content_after_json_array(spark, record_type):
    valid_body = make_body(("a", "2025-01-02"))
    suffixes = [
        ',"next":null',
        ',"closed":true} junk',
        f',"records":{valid_body}',
        f",{valid_body}",
        f",{valid_body}]}} junk",
        '],"x":[[]',
    ]
    exploded_df = explode_pages(
        make_pages_df(
            spark,
            *((JANUARY, 200, valid_body + suffix) for suffix in ["\n", *suffixes]),
        ),
        record_type,
    )
    actual = [
        row[1:]
        for row in collect_sorted(
            exploded_df, "response_id", "is_good", "record_position"
        )
    ]
    assert actual == [(True, 0)] + [(False, None)] * len(suffixes)


def test_load_month_is_idempotent_and_reports_rejects(spark, zone):
    pages_df = make_pages_df(
        spark,
        (
            JANUARY,
            200,
            make_body(
                ("a", "2025-01-02", "1"), (None, "2025-01-02"), ("b", "2025-02-01")
            ),
        ),
        (
            JANUARY,
            200,
            make_body(
                ("a", "2025-01-03", "2"),
                ("a", "2025-01-31T23:00:00", " 3"),
                ("c", "2025-01-01"),
            ),
        ),
        (JANUARY, 500, "[]"),
        (FEBRUARY, 200, make_body(("d", "2025-02-01"))),
    )
    assert ingest.load_month(zone, pages_df, JANUARY) == ingest.LoadReport(
        3, 1, 6, 2, inserted=2, updated=0
    )
    assert ingest.load_month(zone, pages_df, JANUARY) == ingest.LoadReport(
        3, 1, 6, 2, inserted=0, updated=0
    )

    stored_df = zone.lines.read()
    assert collect_sorted(stored_df, "invoice_line_no", "sale_dollars") == [
        ("a", " 3"),
        ("c", None),
    ]
    assert [
        len(set(ids))
        for ids in zip(*collect_sorted(stored_df, schemas.LOAD_ID, schemas.ROW_ID))
    ] == [1, 2]
    assert set(zone.lines.contents.partitions()) == {"year=2025/month=1"}
    assert zone.responses.read().count() == 3


def test_published_files_stay_referenced_until_next_publish(spark, zone, tmp_path):
    pages_df = make_pages_df(
        spark,
        (JANUARY, 200, make_body(("a", "2025-01-02"))),
        (FEBRUARY, 200, make_body(("a", "2025-02-02"))),
    )
    ingest.load_month(zone, pages_df, JANUARY)
    zone.publish()
    ingest.load_month(zone, pages_df, FEBRUARY)
    assert not list(find_unreferenced_folders(spark, str(tmp_path)))
    zone.publish()
    (folder,) = find_unreferenced_folders(spark, str(tmp_path))
    assert folder.endswith("year=2025/month=1")


def test_month_range_crosses_year_boundary():
    assert ingest.month_range(date(2024, 12, 15), FEBRUARY) == [
        date(2024, 12, 1),
        JANUARY,
        FEBRUARY,
    ]


def test_backfill_rejects_reversed_date_range(spark, zone):
    with pytest.raises(ValueError, match="lies before"):
        ingest.backfill(zone, make_pages_df(spark), MARCH, JANUARY)


def test_interrupted_backfill_publishes_nothing_and_resumes_from_last_commit(
    spark, zone, tmp_path
):
    ingest.bootstrap_raw_table(
        zone,
        make_raw_df(
            spark,
            [make_raw_row("moves"), make_raw_row("stays"), make_raw_row("dated", "?")],
        ),
    )
    pages_df = make_pages_df(
        spark,
        (
            JANUARY,
            200,
            make_body(
                ("new", "2025-01-05"), ("dated", "2025-01-06"), ("moves", "2025-01-07")
            ),
        ),
        (FEBRUARY, 200, make_body(("moves", "2025-02-07"))),
    )
    with stopped_at_commit("sales_raw", number=2):
        ingest.backfill(zone, pages_df, JANUARY, MARCH)
    zone = RawZone(spark, str(tmp_path))
    january_folders = zone.lines.contents.only({"year=2025/month=1"}).folders
    with pytest.raises(FileNotFoundError):
        zone.published()

    assert ingest.backfill(zone, pages_df, JANUARY, MARCH) == {
        JANUARY: (1, 1),
        FEBRUARY: (0, 1),
        MARCH: (0, 0),
    }
    expected = [
        ("dated", "2025-01-06"),
        ("moves", "2025-02-07"),
        ("new", "2025-01-05"),
        ("stays", "2024-03-11"),
    ]
    assert collect_sorted(zone.published(), "invoice_line_no", "date") == expected
    assert zone.lines.contents.only({"year=2025/month=1"}).folders == january_folders


def test_count_report_updates_only_rechecked_month(spark, zone):
    source_counts_df = create_local_df(
        spark,
        [(1, JANUARY, 2, NOON), (1, FEBRUARY, 2, NOON)],
        schemas.SOURCE_COUNTS_SCHEMA,
    )
    lines_df = create_local_df(spark, [(JANUARY,), (FEBRUARY,)], "sales_month date")
    update_count_report(zone.count_report, source_counts_df, lines_df)
    update_count_report(
        zone.count_report, source_counts_df, lines_df.union(lines_df), [FEBRUARY]
    )

    report_df = zone.count_report.read()
    assert collect_sorted(report_df, "month_start", "status") == [
        (JANUARY, "SHORT"),
        (FEBRUARY, "OK"),
    ]
    (file_uri,) = report_df.inputFiles()
    assert (
        Path(urlparse(file_uri).path)
        .read_text()
        .startswith("month_start,expected_rows,checked_at,")
    )


def test_bronze_refresh_picks_up_new_files_without_rewriting_existing_ones(
    spark, tmp_path
):
    folder = str(tmp_path / "bronze")
    table_name = "landed_sales"
    bronze.append_raw_files(
        make_raw_df(spark, [make_raw_row("a"), make_raw_row("undated", "?")]), folder
    )
    assert bronze.refresh_bronze_table(spark, table_name, folder).count() == 2
    existing_files = set(tmp_path.rglob("*.parquet"))

    bronze.append_raw_files(
        make_raw_df(
            spark, [make_raw_row("a", load=2), make_raw_row("b", "2024-04-01")]
        ),
        folder,
    )
    rows = collect_sorted(
        bronze.refresh_bronze_table(spark, table_name, folder),
        "invoice_line_no",
        "year",
        "month",
    )
    assert rows == [
        ("a", 2024, 3),
        ("a", 2024, 3),
        ("b", 2024, 4),
        ("undated", None, None),
    ]
    assert existing_files < set(tmp_path.rglob("*.parquet"))


def test_cursor_extract_recovers_from_interruption_and_accepts_only_new_rows(
    spark, tmp_path
):
    folder = f"{tmp_path}/extract"
    CursorExtract(spark, folder).run(
        make_raw_df(spark, [make_raw_row("known", "2025-01-10")])
    )
    dates_by_key = {
        "known": "2025-01-10",
        "same day": "2025-01-10",
        "older": "2025-01-09",
        "later": "2025-01-11",
        "junk": "?",
    }
    batch_df = make_raw_df(
        spark, [make_raw_row(key, day, load=2) for key, day in dates_by_key.items()] * 2
    )
    with stopped_at_commit("extract"):
        CursorExtract(spark, folder).run(batch_df)

    extract = CursorExtract(spark, folder)
    columns = ("accepted", "skipped", "cursor_date")
    assert collect_sorted(extract.run(batch_df), *columns) == [
        (2, 2, date(2025, 1, 11))
    ]
    assert collect_sorted(extract.run(batch_df), *columns) == [
        (0, 4, date(2025, 1, 11))
    ]
    assert collect_sorted(extract.rows.read(), "invoice_line_no") == [
        ("known",),
        ("later",),
        ("same day",),
    ]


def test_cursor_extract_handles_mistyped_year(spark, tmp_path):
    extract = CursorExtract(spark, str(tmp_path))
    extract.run(make_raw_df(spark, [make_raw_row("a", "0024-03-11")]))
    report_df = extract.run(
        make_raw_df(spark, [make_raw_row(key, "0024-03-11", load=2) for key in "ab"])
    )
    assert collect_sorted(report_df, "month_start", "accepted", "skipped") == [
        (date(24, 3, 1), 1, 1)
    ]


def test_seed_file_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [
        (' Añejo, "the" Co\\ ', "", None),
        ("#two\nlines", "\t", "a\r\nb"),
        (None, None, None),
    ]
    mapping_df = create_local_df(spark, rows, schemas.VENDOR_MAPPING_SCHEMA)
    write_seed_file(mapping_df, f"{tmp_path}/seed")
    assert_same_table(
        read_seed_file(spark, f"{tmp_path}/seed", schemas.VENDOR_MAPPING_SCHEMA),
        mapping_df,
    )


def test_rejects_seed_file_with_swapped_columns(spark, tmp_path):
    (tmp_path / "seed.csv").write_text(
        "canonical_vendor_name,raw_vendor_name,notes\nA,B,\n"
    )
    with pytest.raises(Exception, match="header"):
        read_seed_file(
            spark, f"{tmp_path}/seed.csv", schemas.VENDOR_MAPPING_SCHEMA
        ).collect()
