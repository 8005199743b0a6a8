"""Test the pipeline stages on edge-case and empty inputs, and the full pipeline on injected bad records."""

import pytest

import corpus_pipeline
from tallyhouse.llm.tokens import read_vocabulary, tokenize_documents
from tallyhouse.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    edge_case_texts,
    generate_text,
    sort_rows,
)
from tests.support import data_folder

EDGE_CASE_TEXTS = edge_case_texts()
RETAINED_BY_STAGE = {
    "quality_rules": [
        row for row in EDGE_CASE_TEXTS if len((row[1] or "").split()) >= 50
    ],
    "near_duplicates": list(dict.fromkeys(EDGE_CASE_TEXTS)),
    "decontamination": EDGE_CASE_TEXTS,
    "secret_scan": EDGE_CASE_TEXTS,
}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_handles_edge_cases_and_preserves_schema(spark, name, stage):
    result_df = stage(
        spark,
        make_documents_df(spark, EDGE_CASE_TEXTS, clashing=True),
        data_folder("sf0.001"),
    )
    expected_df = make_documents_df(spark, RETAINED_BY_STAGE[name], clashing=True)
    assert result_df.dtypes == expected_df.dtypes
    assert sort_rows(result_df) == sort_rows(expected_df)


def run_pipeline(spark, input_dir, texts, items):
    make_documents_df(spark, texts).write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(input_dir))


def test_output_batches_reflect_every_stage(spark, tmp_path):
    clean_rows = [(i, generate_text(150, i)) for i in range(60)]
    item = generate_text(30, "item").rstrip(".")
    leak_prefix = generate_text(150, "leaky")
    secret_prefix = generate_text(150, "careless")
    # The low-quality text and the password are synthetic test data.
    bad_rows = [
        (100, generate_text(150, "junk").replace(" ", "$$$ ")),
        (101, clean_rows[0][1]),
        (102, clean_rows[1][1] + " lo mi"),
        (103, f"{leak_prefix} {item}"),
        (104, f"{secret_prefix} password=not-a-real-one"),
    ]
    packed_df = run_pipeline(spark, tmp_path, clean_rows + bad_rows, [(0, item)])
    retained_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (103, f"{leak_prefix} \n"),
            (104, f"{secret_prefix} password=[REDACTED]"),
        ],
    )
    expected_df = tokenize_documents(retained_df, read_vocabulary(), 4096)
    assert sort_rows(packed_df.select(*expected_df.columns)) == sort_rows(expected_df)


def test_empty_input_produces_no_batches(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], []).isEmpty()
