"""Turn raw documents into a training mix: filter, deduplicate, decontaminate, redact and order them.

Each stage takes the session, the previous stage's output and the data directory. All stages except the
last preserve the input schema, including any extra columns. Empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin import filesystem
from placekin.llm.decontamination import flag_contaminated
from placekin.llm.frames import (
    with_passthrough_columns,
    read_table,
    restore_passthrough_columns,
)
from placekin.llm.language import identify_languages, train_language_model
from placekin.llm.lattice import load_pieces
from placekin.llm.queries import build_training_mix, with_secret_findings
from placekin.llm.simhash import drop_near_duplicates
from placekin.scratch import drop_materialized, materialize
from placekin.session import build_session

log = logging.getLogger(__name__)

MIN_KNOWN_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in a language the model was trained on.

    The model is trained on this stage's input, so the result is empty if no document has a ``lang``.
    """
    labelled = _select_input_columns(docs, "text", "lang")
    predicted = identify_languages(
        labelled, train_language_model(labelled, load_pieces())
    )
    return restore_passthrough_columns(
        predicted.filter(F.col("known_score") >= MIN_KNOWN_SCORE), docs
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate near duplicates, exact copies and repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Documents without text are kept."""
    flagged = flag_contaminated(
        _select_input_columns(docs, "doc_id", "text"),
        read_table(spark, sf_dir, "benchmark"),
    )
    return restore_passthrough_columns(flagged.filter(~F.col("contaminated")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. Rows without secrets are unchanged."""
    scanned = with_secret_findings(docs.select(F.struct("*").alias("row"), "text"))
    updates = {"text": F.col("redacted"), "n_chars": F.length("redacted")}
    row = F.col("row")
    for name in updates.keys() & docs.columns:
        row = row.withField(name, F.coalesce(updates[name], F.col("row")[name]))
    return scanned.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, in training order, with the columns added by ``build_curriculum``."""
    return build_training_mix(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    return _run_stages(spark, sf_dir, STAGES)


def main(arguments: Sequence[str] | None = None) -> None:
    """Write the training mix for a data directory as Parquet files in training order."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder to create")
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus pipeline")
    if filesystem.exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    # The last stage writes directly to the output, because reading it back would lose the file order.
    *upstream_stages, (_, last_stage) = STAGES
    last_stage(
        spark, _run_stages(spark, args.data_dir, upstream_stages), args.data_dir
    ).write.parquet(args.output)


def _run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    to_drop = []
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
        drop_materialized(*to_drop)
        to_drop = [docs]
        if log.isEnabledFor(logging.INFO):
            log.info("%s wrote %d rows", name, docs.count())
    return docs


def _select_input_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Expose only these columns to an operator, so its output columns cannot overwrite the passthrough columns."""
    return with_passthrough_columns(docs, **{name: F.col(name) for name in columns})


if __name__ == "__main__":
    main()
