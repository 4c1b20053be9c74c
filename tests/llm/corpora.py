"""Small test corpora. All texts, addresses and credentials in these tests are synthetic."""

import random
import re
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import assert_same_rows

TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"
BENCHMARK_SCHEMA = "item_id long, text string"
SYLLABLES = {
    "en": "the ing th er and ly ou wh st sh ed ea".split(),
    "de": "sch ung keit ein ü ß ich der tz pf ä au".split(),
    "fr": "eau oi é que ment è aux ç ier le ê on".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = """shard packed anchor position key_id key_text carried_0 node root seed tokens size draw bucket source_no
    name block word_0 possible_hit payload content_key original scan prediction row repeat found key_hash""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(rng, 1, "fr")
    return " ".join(words)


def make_rows_with_duplicates(seed: int) -> list[tuple[int | None, str | None]]:
    """Generate rows with exact duplicates, near duplicates, shared passages and edge cases."""
    rng = random.Random(seed)
    originals = [
        generate_text(rng, rng.randint(30, 160), rng.choice(list(SYLLABLES)))
        for _ in range(12)
    ]
    line = generate_text(rng, 20)
    passage = generate_text(rng, 60, "de")
    texts = originals + [originals[0]] * 6
    texts += [
        apply_random_edits(rng, rng.choice(originals), rng.randint(1, 4))
        for _ in range(25)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 25))} {rng.choice([line, passage])} {generate_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=120)) for _ in range(4)]
    texts += [
        None,
        "",
        " \t\n",
        "one",
        "a " * 200,
        "x" * 300,
        "x" * 50,
        f"{line} {line} {line} end",
    ]
    texts += ["😀é" * 40, "😀é" * 30]
    texts += [
        originals[1].replace(" ", " \r\n\t"),
        originals[2].replace(" ", "\N{NO-BREAK SPACE}"),
        "\0 " * 60,
    ]
    rng.shuffle(texts)
    duplicate_text = generate_text(rng, 50)
    null_id_text = generate_text(rng, 50)
    rows = list(enumerate(texts, -5))
    return (
        rows
        + [(500, duplicate_text), (None, null_id_text)] * 2
        + [(501, originals[3]), (501, generate_text(rng, 40))]
    )


def make_arrow_table(rows: Sequence[tuple], schema_ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str = TEXT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl)).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in [*CLASHING_COLUMNS, *extra_columns]}
    )


def write_table(
    data_dir: Path, name: str, rows: Sequence[tuple], schema_ddl: str
) -> str:
    pq.write_table(make_arrow_table(rows, schema_ddl), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str, table: str) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
