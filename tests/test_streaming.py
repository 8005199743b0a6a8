"""Tests for the streaming jobs across multiple micro-batches, including recovery from a mid-batch failure."""

from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import QUERIES
from tallyhouse.expected import build_expected_sql
from tallyhouse.models.mappings import Mappings
from tallyhouse.models.marts import VENDOR
from tallyhouse.models.views import Views
from tallyhouse.operators.frames import create_local_df
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.schemas import (
    CATEGORY_MAPPING_SCHEMA,
    LOAD_ID,
    STORE_SNAPSHOTS_SCHEMA,
    VENDOR_MAPPING_SCHEMA,
)
from tallyhouse.storage import merge
from tallyhouse.streaming.lookback import LookbackStream
from tallyhouse.streaming.pages import PageStream
from tallyhouse.streaming.sales import (
    DailyRevenueStream,
    FactStream,
    StagingStream,
    StoreChurnStream,
    VendorShareStream,
)
from tallyhouse.streaming.stores import StoreHistoryStream
from tests.awkward import generate_edge_case_tables, append_input_file, write_tables
from tests.support import (
    assert_same_table,
    make_raw_row,
    make_raw_df,
    collect_sorted,
    run_sql,
    stopped_at_commit,
)

# Query name -> (job class, last table the job writes in each micro-batch).
JOBS = {
    "stream_page_ingest": (PageStream, "responses"),
    "stream_staging_by_day": (StagingStream, "staging"),
    "stream_fact_upsert": (FactStream, "fact"),
    "stream_lookback_late_rows": (LookbackStream, "late"),
    "stream_daily_revenue": (DailyRevenueStream, "summary"),
    "stream_vendor_share": (VendorShareStream, "summary"),
    "stream_store_churn": (StoreChurnStream, "status"),
    "stream_store_history": (StoreHistoryStream, "history"),
}


@pytest.mark.parametrize("name", JOBS)
def test_micro_batching_and_restart_do_not_change_result(spark, tmp_path, name):
    job_type, last_table = JOBS[name]
    tables = generate_edge_case_tables(seed=11)
    rows = tables[job_type.input_table]
    if job_type is LookbackStream:
        rows.sort(key=lambda row: row[LOAD_ID])
    batch_size = len(rows) // 3
    input_dir = write_tables(
        tmp_path / "data", tables | {job_type.input_table: rows[:batch_size]}
    )
    for batch_rows in (rows[batch_size : 2 * batch_size], rows[2 * batch_size :]):
        append_input_file(tmp_path / "data", job_type.input_table, batch_rows)

    def run_job():
        extra_args = (
            [Views(spark, input_dir).mappings]
            if job_type in (FactStream, VendorShareStream)
            else []
        )
        job = job_type(spark, tmp_path / "job", *extra_args)
        return job.catch_up(
            Inputs(spark, input_dir).stream(job.input_table, files_per_batch=1)
        )

    with stopped_at_commit(last_table, number=2):
        run_job()
    expected = run_sql(build_expected_sql(QUERIES[name]), input_dir)
    assert_same_table(run_job().select(*expected.column_names), expected)


def append_and_run(spark, job_type, base_dir, *rows: dict):
    append_input_file(base_dir, "sales_raw", list(rows))
    return job_type(spark, base_dir / "job").catch_up(
        Inputs(spark, base_dir).stream("sales_raw")
    )


def test_correction_retracts_totals_for_previous_date_and_type(spark, tmp_path):
    append_and_run(
        spark,
        DailyRevenueStream,
        tmp_path,
        make_raw_row("a", "2024-03-11", sale_dollars="5"),
    )
    totals_df = append_and_run(
        spark,
        DailyRevenueStream,
        tmp_path,
        make_raw_row("a", "2024-04-01", 2, sale_dollars="-5"),
    )
    assert collect_sorted(totals_df) == [(date(2024, 4, 1), "RETURN", 1, -5.0, 0.0)]


def test_churn_status_updates_for_store_without_new_orders(spark, tmp_path):
    append_and_run(
        spark,
        StoreChurnStream,
        tmp_path,
        make_raw_row("a", "2024-01-01", store="quiet"),
    )
    status_df = append_and_run(
        spark,
        StoreChurnStream,
        tmp_path,
        make_raw_row("b", "2024-04-01", 2, store="busy"),
    )
    expected = [("busy", 0, "ACTIVE"), ("quiet", 91, "CHURNED_90_PLUS")]
    assert (
        collect_sorted(status_df, "store_id", "inactivity_days", "churn_status")
        == expected
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    append_input_file(tmp_path, "sales_raw", [make_raw_row("a", sale_dollars="5")])
    job = DailyRevenueStream(spark, tmp_path / "job")
    query = job.start(Inputs(spark, tmp_path).stream("sales_raw"), every="1 second")
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path, "sales_raw", [make_raw_row("b", load=2, sale_dollars="7")]
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result(), "line_count", "total_revenue") == [(2, 12.0)]


def test_correction_rewrites_only_affected_daily_partition(spark, tmp_path):
    job = DailyRevenueStream(spark, tmp_path, partition_by="day")
    initial_rows = [
        make_raw_row(day, day, sale_dollars="5")
        for day in ("2024-03-11", "2024-03-12", "2024-04-01")
    ]
    for rows in (
        initial_rows,
        [make_raw_row("2024-03-12", "2024-03-12", load=2, sale_dollars="7")],
    ):
        lines_before = job.lines.contents
        summary_before = job.summary.contents
        job.apply(job.prepare(make_raw_df(spark, rows)))
    assert job.lines.contents.partitions_unlike(lines_before) == {
        "sales_month=2024-03-01/transaction_date=2024-03-12"
    }
    assert job.summary.contents.partitions_unlike(summary_before) == {
        "sales_month=2024-03-01"
    }
    assert [
        revenue
        for _, revenue in collect_sorted(
            job.result(), "transaction_date", "total_revenue"
        )
    ] == [5, 7, 5]


def test_store_history_skips_unchanged_buckets_and_compacts_fragmented_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge, "MOST_FOLDERS_PER_PARTITION", 1)
    job = StoreHistoryStream(spark, tmp_path)
    for month, store_ids in ((1, "123456"), (2, "1")):
        history_before = job.history.contents
        snapshot = [
            (store_id, date(2024, month, 1), f"name {month}", None, None)
            for store_id in store_ids
        ]
        job.apply(job.prepare(create_local_df(spark, snapshot, STORE_SNAPSHOTS_SCHEMA)))
    assert (
        len(job.history.contents.partitions_unlike(history_before))
        == 1
        < len(history_before.folders)
    )
    assert set(job.sightings.contents.partitions().values()) == {1}
    assert job.result().count() == 7


def test_lookback_rejects_out_of_order_load(spark, tmp_path):
    append_and_run(spark, LookbackStream, tmp_path, make_raw_row("a", load=2))
    with pytest.raises(StreamingQueryException, match="landed after load"):
        append_and_run(spark, LookbackStream, tmp_path, make_raw_row("b", load=1))
    assert collect_sorted(
        LookbackStream(spark, tmp_path / "job").lines.read(), "invoice_id"
    ) == [("a",)]


@pytest.mark.parametrize("job_type", [FactStream, VendorShareStream])
def test_restart_with_updated_mapping_keeps_one_name_per_vendor(
    spark, tmp_path, job_type
):
    for month, entries in ((1, []), (2, [("old mill", "Mill", None)])):
        mappings = Mappings(
            create_local_df(spark, entries, VENDOR_MAPPING_SCHEMA),
            create_local_df(spark, [], CATEGORY_MAPPING_SCHEMA),
        )
        row = make_raw_row(
            str(month), f"2024-0{month}-05", month, vendor_name="Old Mill"
        )
        result_df = append_and_run(
            spark, partial(job_type, mappings=mappings), tmp_path, row
        )
    assert collect_sorted(result_df, VENDOR) == [("Mill",)] * 2
