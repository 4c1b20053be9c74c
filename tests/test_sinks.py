import gzip
import json
import re
import uuid

import pytest
from placekin.plans.scores import similarity_csv_export
from placekin.sinks.exports import export_csv, export_json
from tests import samples
from tests.comparing import assert_same_rows

SCHEMA = "indicator_id string, locale string, labels array<string>, score double"
ROWS = [
    ("I", ' "quoted", ', ["a,b", "é\\"], samples.NAN),
    ("I", "line\nbreaks\r\nof\rall kinds", ["x" * 40_000], 0.1 + 0.2),
    ("I" * 900, "#null", [], 0.0),
    *(("J", str(i), ["a"], i / 7) for i in range(20)),
]


def test_csv_export_round_trip(spark, tmp_path):
    exported_df = export_csv(
        spark.createDataFrame(ROWS[:3], SCHEMA), str(tmp_path / "csv")
    )
    literals = ['{"a,b","é\\\\"}', "{" + "x" * 40_000 + "}", "{}"]
    assert_same_rows(
        exported_df,
        [(*row[:2], literal, row[3]) for row, literal in zip(ROWS, literals)],
        tolerance=0,
    )
    assert '" ""quoted"", "' in "".join(
        file.read_text("utf-8") for file in (tmp_path / "csv").rglob("*.csv")
    )


def test_score_export_is_gzip_compressed(spark, tmp_path):
    rows = samples.make_random_panel(
        "I", samples.make_state_codes(30), [f"STUDY>breakdown:{i}" for i in range(40)]
    )
    data_dir = samples.write_tables(
        tmp_path, {"observations": [(*row, 1) for row in rows]}
    )
    assert similarity_csv_export(spark, data_dir, str(tmp_path)).count() == 30 * 30
    compressed_parts = [
        file.read_bytes() for file in (tmp_path / "scores_csv").glob("part-*")
    ]
    decompressed_parts = [
        gzip.decompress(content).decode() for content in compressed_parts
    ]
    assert all(text.startswith("locale,comp_locale,") for text in decompressed_parts)
    assert sum(map(len, compressed_parts)) < sum(map(len, decompressed_parts)) / 10


def test_csv_export_overwrites_output_with_different_compression(spark, tmp_path):
    for n_rows, gzipped in ((3, False), (2, True), (4, False)):
        df = spark.range(n_rows, numPartitions=2)
        assert_same_rows(export_csv(df, str(tmp_path / "csv"), gzipped=gzipped), df)


def test_json_export_overwrites_previous_output_and_preserves_unrelated_files(
    spark, tmp_path
):
    output_dir = tmp_path / "json"
    samples.write_lines(output_dir / "_notes.txt", ["not the job's"])
    for rows, n_partitions in ((ROWS[3:], 2), (ROWS[5:], 4), (ROWS[:3], 1), ([], 1)):
        assert_same_rows(
            export_json(
                spark.createDataFrame(rows, SCHEMA).repartition(n_partitions),
                str(output_dir),
            ),
            rows,
        )
        assert_same_rows(spark.read.json(str(output_dir), SCHEMA), rows)
    assert [file.name for file in output_dir.glob("_*")] == ["_notes.txt"]
