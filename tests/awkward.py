"""Small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the corrupted text. Values are sampled from short
lists so that ties, zero totals and duplicate keys are common.
"""

import json
import os
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import INPUT_SCHEMAS

VENDORS = (
    *(
        "Acme, Inc.",
        "ACME  INC",
        " acme inc\t",
        "Acme Inc / Birch LLC",
        "Acne Inc",
        "Birch LLC",
        "birch\nllc",
    ),
    *(
        "Çedar Bräu Ltd.",
        "ÇEDAR BRAU LTD.",
        "LLCO INC",
        "INC",
        "éINC x_inc; y",
        "😀 Corp|z",
        "Ａ CORP",
        "",
        " ",
        None,
    ),
)
CATEGORIES = (
    "Vodka",
    " VODKA",
    "flavored  vodka",
    "Rum",
    "Piña",
    "Gin",
    "Mead",
    "",
    None,
)
COUNTIES = ("North", "NORTH ", "South", "So  uth", "unassigned", "", None)
CITIES = ("Ash", " ash", "Elm", "Fir", "", "\t", None)
STORES = ("1", "1", "1", "2", "3", "10", "02", "9", "", None)
AMOUNTS = (
    *(
        "10.10",
        "-10.10",
        "20.20",
        "0",
        "-0.00",
        "0.1",
        "0.2",
        "-0.3",
        " 7 ",
        "+3",
        "0.005",
        "1.01",
        "1.00",
        "90000",
    ),
    *(
        "500000",
        "500000.01",
        "-100000",
        "-100000.5",
        "1e3",
        "NaN",
        "$5",
        "5,10",
        ".5",
        "5.",
        "5\n",
        "",
        None,
    ),
)
COUNTS = ("1", "2", "12", "0", "-3", " 6 ", "12.0", "many", "", None)
EDGE_CASE_DATES = (
    *("2019-12-31", "2024-02-30", "2024-13-01", "2024-3-1", "2024"),
    *("03/11/2024", "2024-03-11 10:00", "2024-03-11\n", ""),
)
MALFORMED_BODIES = (
    *(None, "", "null", "<html>", '{"error":true}', '[{"invoice_line_no":"cut"},{"inv'),
    *("[1]", "[[]]", "[null]", "[] []", "[{'a':1}]"),
)


def _generate_record(rng: random.Random, key: str | None, sale_date: date) -> dict:
    time_suffix = rng.choice(("", "T00:00:00.000", "T23:59:59"))
    return {
        "invoice_line_no": key,
        "date": (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.06
            else f"{sale_date}{time_suffix}"
        ),
        "store": rng.choice(STORES),
        "name": rng.choice(("Corner Shop", "corner shop ", "Café", None)),
        "address": rng.choice(("1 Main St", "", None)),
        "city": rng.choice(CITIES),
        "zipcode": rng.choice(("001", " 001", "002", "", None, None)),
        "county": rng.choice(COUNTIES),
        "category_name": rng.choice(CATEGORIES),
        "vendor_no": rng.choice(
            (str(rng.randrange(4000)), str(rng.randrange(4000)), "", None)
        ),
        "vendor_name": rng.choice(VENDORS),
        "itemno": rng.choice(("a", "a", "b", None)),
        "im_desc": rng.choice(("bottle ", None)),
        "pack": rng.choice(COUNTS),
        "bottle_volume_ml": rng.choice(("750", "750ml", None)),
        "state_bottle_cost": rng.choice(("0.1", None)),
        "state_bottle_retail": rng.choice(AMOUNTS),
        "sale_bottles": rng.choice(COUNTS),
        "sale_dollars": rng.choice(AMOUNTS),
        "sale_liters": rng.choice(("0.75", "-0.75", "1.5", "0", "x", None)),
        "sale_gallons": rng.choice(("0.2", None)),
    }


def _generate_sales_raw(rng: random.Random) -> list[dict]:
    rows = []
    load_times = [
        datetime(2023, 11, 6, tzinfo=UTC) + timedelta(days=21 * i) for i in range(26)
    ]
    for i in range(700):
        loaded_at = rng.choice(load_times)
        sale_date = loaded_at.date() - timedelta(
            rng.randrange(rng.choice((21, 21, 45, 200)))
        )
        key = (
            "busy"
            if i % 4 == 0
            else rng.choice(("k{}", "k{}", "K{}", "k{} ")).format(rng.randrange(200))
        )
        load_metadata = {
            "_dlt_load_id": f"{loaded_at.timestamp():.6f}",
            "_dlt_id": f"{rng.getrandbits(48):x}",
        }
        rows += [_generate_record(rng, key, sale_date) | load_metadata] * rng.choice(
            (1, 1, 1, 1, 2)
        )
    future_record = {
        **_generate_record(rng, "future", date(2031, 1, 5)),
        "date": "2031-01-05",
    }
    return [
        *rows,
        {**future_record, "_dlt_load_id": "1790000000.000000", "_dlt_id": "future"},
    ]


def _generate_source_pages(rng: random.Random) -> list[dict]:
    pages = []
    for response_id in rng.sample(range(1, 1000), 90):
        month = rng.choice(
            (date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1), date(2025, 4, 1))
        )
        records = []
        for _ in range(rng.choice((0, 0, 1, 4, 9))):
            key = rng.choice(
                (f"k{rng.randrange(60)}", f"new{rng.randrange(60)}", "busy", None)
            )
            record = _generate_record(
                rng, key, month + timedelta(rng.randrange(-2, 33))
            )
            extra_fields = rng.choice(
                (
                    {},
                    {},
                    {"delivery": {"store": "nested", "legs": [1, 2]}},
                    {"Store": None},
                )
            )
            payload = {
                name: value
                for name, value in record.items()
                if value is not None or rng.random() < 0.3
            }
            records.append(payload | extra_fields)
        body = json.dumps(records, ensure_ascii=rng.random() < 0.5)
        pages.append(
            {
                "response_id": response_id,
                "feed_id": rng.randrange(5),
                "month_start": month,
                "page_number": rng.randrange(1, 4),
                "fetched_at": datetime(2025, 7, 1, tzinfo=UTC)
                + timedelta(minutes=response_id),
                "http_status": rng.choice((200,) * 8 + (503, None)),
                "body": rng.choice(MALFORMED_BODIES) if rng.random() < 0.2 else body,
            }
        )
    return pages


def _generate_source_counts(rng: random.Random) -> list[dict]:
    return [
        {
            "feed_id": rng.randrange(4),
            "month_start": rng.choice(
                (
                    date(2022, 1, 1),
                    date(2024, 12, 1),
                    date(2025, 1, 1),
                    date(2025, 2, 1),
                )
            ),
            "expected_rows": rng.randrange(8),
            "checked_at": datetime(
                2025, 7, rng.randrange(1, 3), 1, 2, 3, 456789, tzinfo=UTC
            ),
        }
        for _ in range(30)
    ]


def _generate_store_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for store_id in ("1", "2", "3", "10", "", "idle"):
        for batch in rng.sample(range(20), rng.randrange(1, 12)):
            row = {
                "store_id": store_id,
                "batch_date": date(2023, 12, 15) + timedelta(days=20 * batch),
                "store_name": rng.choice(("Shop", " shop", "Shop", None)),
                "city": rng.choice(("Ash", "ash", None)),
                "county": "North",
            }
            rows += [row] * rng.choice((1, 2))
    return rows


def _rows_to_dicts(table_name: str, rows: list[tuple]) -> list[dict]:
    column_names = [
        column.split()[0] for column in INPUT_SCHEMAS[table_name].split(", ")
    ]
    return [dict(zip(column_names, row, strict=True)) for row in rows]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, in random order."""
    rng = random.Random(seed)
    vendor_mapping = [
        ("acme, inc.", " Acme", 'said "yes", twice\r\nby mail'),
        ("ACME INC", "Acme", None),
        ("ACME INC", "Acme", None),
        ("Acme", "Acme", ""),
        ("Birch LLC", "Birch", None),
        ("birch  llc", "Alder", None),
        ("çedar bräu ltd.", None, "to do"),
        ("unused", "Birch", None),
        ("unused", "Acme", None),
        ("INC", "", None),
        (None, "Nobody", None),
        (None, None, None),
    ]
    category_mapping = [
        ("vodka", "VODKA", "CLEAR", "GRAIN"),
        ("Flavored Vodka", " VODKA", "SWEET", None),
        ("RUM", "RUM", "DARK", "CANE"),
        ("rum ", "CANE SPIRIT", "SWEET", "MOLASSES"),
        ("GIN", None, "CLEAR", "JUNIPER"),
        (None, "NOTHING", "NONE", "NONE"),
    ]
    slices = [
        (1, None, None, None, None),
        (2, date(2024, 3, 1), date(2024, 9, 30), [], []),
        (3, date(2024, 9, 30), date(2024, 3, 1), None, None),
        (4, None, date(2024, 12, 31), ["VODKA", "VODKA", None, "vodka"], None),
        (5, date(2024, 1, 1), None, None, ["Acme", "Acme", "", None]),
        (6, None, None, ["CANE SPIRIT", ""], ["Alder", "Acme"]),
        (7, None, None, [None], None),
        (8, None, None, None, [None]),
    ]
    tables = {
        "sales_raw": _generate_sales_raw(rng),
        "source_pages": _generate_source_pages(rng),
        "source_counts": _generate_source_counts(rng),
        "store_snapshots": _generate_store_snapshots(rng),
        "vendor_mapping": _rows_to_dicts("vendor_mapping", vendor_mapping),
        "category_mapping": _rows_to_dicts("category_mapping", category_mapping),
        "vendor_mapping_next": _rows_to_dicts(
            "vendor_mapping", [*vendor_mapping[3:], ("acme inc", "ACME", None)]
        ),
        "category_mapping_next": _rows_to_dicts(
            "category_mapping", [*category_mapping[:3], ("gin", "VODKA", None, None)]
        ),
        "dashboard_slices": _rows_to_dicts("dashboard_slices", slices),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def append_input_file(input_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to an input table as a single Parquet file. Requires an active Spark session."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[table_name]))
    file_index = len(list(table_dir.iterdir()))
    # Streaming sources need files to appear atomically and order them by modification time, which must be unique.
    temp_path = table_dir / "_landing"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    os.utime(
        temp_path, (temp_path.stat().st_atime, temp_path.stat().st_mtime + file_index)
    )
    temp_path.rename(table_dir / f"part-{file_index:04d}.parquet")


def write_tables(input_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables and return the directory path. Tables missing from `tables` are written empty."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(input_dir, table_name, tables.get(table_name, []))
    return str(input_dir)
