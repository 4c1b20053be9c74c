"""Test the pipeline on documents with an injected case for each stage. The password and gibberish are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from placekin.llm.language import PREDICTION_COLUMNS
from placekin.llm.mixing import ADDED_COLUMNS
from placekin.session import changed_settings
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_df,
    generate_text,
    with_clashing_columns,
    write_table,
)

RNG = random.Random(0)
QUESTION = generate_text(RNG, 25)
ARTICLE = generate_text(RNG, 100_000)
CLEAN_ROWS = [
    (n, generate_text(RNG, 60, lang), lang, f"src{n % 4}")
    for n, lang in enumerate(list(SYLLABLES) * 12)
]
EDGE_CASE_ROWS = [
    (100, None, "en", "src0"),
    (101, "12 + 34", None, None),
    (102, ARTICLE, "en", None),
    (103, f"{ARTICLE} the end", "en", "src1"),
    (104, CLEAN_ROWS[0][1].upper(), "en", "src1"),
    (105, f"{generate_text(RNG, 30)} {QUESTION}", "en", "src2"),
    (106, f"{generate_text(RNG, 30)} password = madeup123", None, "src3"),
    (107, "Это совсем другой язык.", None, "src0"),
    (108, "xqzj kvvw pqqz jjxk wqzx", "en", "src0"),
    (None, generate_text(RNG, 40, "de"), "de", "src3"),
    CLEAN_ROWS[1],
]
ROWS = [(*row, row[1] and len(row[1])) for row in CLEAN_ROWS + EDGE_CASE_ROWS]


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_table(
        tmp_path, "benchmark", [(1, QUESTION), (None, None)], BENCHMARK_SCHEMA
    )


def test_each_stage_affects_only_expected_rows_and_preserves_schema(
    spark, data_dir, tmp_path
):
    docs = with_clashing_columns(
        make_df(spark, ROWS, DOCUMENT_SCHEMA),
        *PREDICTION_COLUMNS,
        "contaminated",
        "redacted",
    )
    expected_dtypes = docs.dtypes
    remaining_ids = [row[0] for row in ROWS]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [[100, 101, 107, 108], [1, 103, 104], [105], []]
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        assert docs.dtypes == expected_dtypes
    rows = docs.collect()
    (redacted_row,) = (row for row in rows if row[:5] not in ROWS)
    assert redacted_row.text.endswith(
        "password = [SECRET]"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert {value for row in rows for value in row[5:]} == {"own"}
    assert (
        corpus_pipeline.mix_sources(spark, docs, data_dir).columns[
            -len(ADDED_COLUMNS) :
        ]
        == ADDED_COLUMNS
    )


def test_run_upsamples_small_sources_and_removes_bad_rows_and_secrets(
    spark, data_dir, tmp_path
):
    write_table(tmp_path, "documents", ROWS, DOCUMENT_SCHEMA)
    curriculum = corpus_pipeline.run(spark, data_dir).collect()
    assert {row.doc_id for row in curriculum} == {
        *range(len(CLEAN_ROWS)),
        102,
        106,
        None,
    }
    assert sorted(row.epoch for row in curriculum if row.doc_id == 106) == [0, 1, 2]
    assert not any("madeup123" in row.text for row in curriculum)


def test_cli_writes_files_in_training_order_and_rejects_existing_output(
    spark, data_dir, tmp_path
):
    write_table(tmp_path, "documents", ROWS[: len(CLEAN_ROWS)], DOCUMENT_SCHEMA)
    args = [data_dir, str(tmp_path / "mix")]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus_pipeline.main(args)
    files = sorted((tmp_path / "mix").glob("part-*"))
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert len(files) > 1 and positions == sorted(positions)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(args)


def test_empty_input_produces_empty_output(spark, data_dir, tmp_path):
    write_table(tmp_path, "documents", [], DOCUMENT_SCHEMA)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
