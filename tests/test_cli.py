"""End-to-end tests that invoke the CLI as a scheduler would."""

import pytest

from tallyhouse import cli
from tallyhouse.storage.scratch import get_scratch_dir, materialize
from tests.awkward import append_input_file, write_tables
from tests.support import make_raw_row, collect_sorted


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda cores, settings: spark)

    def run_cli(command: str, *extra_args: str) -> tuple[int, str]:
        return cli.main([*command.split(), *extra_args]), capsys.readouterr().out

    return run_cli


def test_valid_warehouse_passes_checks_and_serves_queries(spark, run, tmp_path):
    row = make_raw_row(
        "a",
        store="1",
        vendor_name="old  mill",
        sale_bottles="2",
        sale_dollars="30",
        sale_liters="1.5",
    )
    data_dir = write_tables(tmp_path / "data", {"sales_raw": [row]})
    (tmp_path / "vendor_mapping.csv").write_text(
        'raw_vendor_name,canonical_vendor_name,notes\nOld Mill,"Mill, Co",\n'
    )
    (tmp_path / "category_mapping.csv").write_text(
        "raw_category_name,canonical_category,category_group,spirit_type\n"
    )
    warehouse_args = f"--warehouse {tmp_path}/warehouse"
    build_args = (
        f"--data {data_dir} {warehouse_args} --seeds {tmp_path} --stores-from-lines"
    )

    exit_code, output = run(f"full-refresh {build_args}")
    assert (exit_code, output.count("pass"), output.count("FAIL")) == (0, 15, 0)
    run(
        f"sql {warehouse_args} --out {tmp_path}/out",
        "SELECT vendor_name_standardized, total_revenue FROM vendor_monthly",
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/out")) == [("Mill, Co", 30.0)]
    assert "Mill, Co" in run(f"report vendor_pareto {warehouse_args}")[1]
    assert "15.0" in run(f"refresh-dashboard {warehouse_args}")[1]

    assert run(f"superseded {tmp_path}") == (0, "")
    for command in (
        f"incremental {build_args}",
        f"catch-up {build_args}",
        f"snapshot-stores {warehouse_args} --run-time 2099-01-01",
    ):
        assert run(command) == (0, "")
    assert "gold/vendor_monthly/write=00001" in run(f"superseded {tmp_path}")[1]


def test_failed_data_quality_checks_return_nonzero_exit_code(
    run, awkward_folder, tmp_path
):
    path_args = (
        f"--data {awkward_folder} --raw {tmp_path}/raw --warehouse {tmp_path}/warehouse"
    )
    for command in ("run-all", "check"):
        exit_code, output = run(f"{command} {path_args}")
        assert exit_code == 3
        assert (
            "FAIL  revenue_not_null" in output and "pass  mart_reconciliation" in output
        )
    assert run(f"report-counts {path_args} 2025-01")[1].strip().endswith(".csv")


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("load-month 2025-01 --raw {folder}", "rejected_pages="),
        ("backfill 2024-12 2025-01 --adopt --raw {folder}", "2025-01: "),
        ("extract --loaded-from 2025-01-01 --folder {folder}", "cursor_date"),
        (
            "publish-files published_sales --loaded-before 2025-01-01 --folder {folder}",
            "load_count",
        ),
        ("stream vendor-share --folder {folder}", ""),
        ("query top_stores", "revenue_rank"),
    ],
)
def test_commands_reading_input_tables_succeed(
    run, awkward_folder, tmp_path, command, printed
):
    exit_code, output = run(
        f"{command.format(folder=tmp_path)} --data {awkward_folder}"
    )
    assert exit_code == 0 and printed in output


def test_malformed_month_is_a_usage_error(run, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("load-month January --data x --raw y")
    assert "invalid month value" in capsys.readouterr().err


def test_fact_table_slicing_restatement_and_key_checks(spark, run, tmp_path):
    rows = [
        make_raw_row(day, day, vendor_name=vendor)
        for day, vendor in (
            ("2024-01-31", "a"),
            ("2024-02-01", "a"),
            ("2024-02-02", "b"),
        )
    ]
    saved_slice = {"slice_id": 7, "vendor_names": ["B"]}
    data_dir = write_tables(
        tmp_path / "data",
        {"sales_raw": [*rows, make_raw_row(None)], "dashboard_slices": [saved_slice]},
    )
    path_args = f"--data {data_dir} --warehouse {tmp_path}/warehouse"
    run(
        f"slice-lines {path_args} --date-from 2024-02-01 --vendor A --vendor C --out {tmp_path}/lines"
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/lines"), "invoice_id") == [
        ("2024-02-01",)
    ]

    run(f"incremental {path_args}")
    exit_code, output = run(f"check-keys {path_args}")
    assert (exit_code, output.count("FAIL")) == (3, 3)
    append_input_file(
        tmp_path / "data",
        "vendor_mapping",
        [{"raw_vendor_name": "a", "canonical_vendor_name": "B"}],
    )
    assert "2024-02-01" in run(f"restate {path_args}")[1]
    run(f"slice-totals {path_args} --out {tmp_path}/totals")
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/totals"), "slice_id", "line_count"
    ) == [(7, 3)]


def test_scratch_copies_are_listed_as_superseded(spark, run):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.split("/")[-2] in run(f"superseded {get_scratch_dir(spark)}")[1]
