"""Run the corpus operators with production settings on the Parquet tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Each query reports on every row; modified texts are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.llm.decontamination import flag_contaminated
from placekin.llm.frames import read_table
from placekin.llm.language import identify_languages, train_language_model
from placekin.llm.lattice import load_pieces
from placekin.llm.mixing import build_curriculum, assign_schedules_round_robin
from placekin.llm.secret_labels import build_labelled_findings
from placekin.llm.secrets import (
    SECRET_KINDS,
    LEARNED_KIND,
    RULES,
    scan_secrets,
    train_secret_model,
)
from placekin.llm.simhash import find_near_duplicate_groups
from placekin.llm.substrings import remove_repeated_passages
from placekin.llm.suffixes import remove_repeated_bytes
from placekin.llm.warc import read_archives, write_archives
from placekin.scratch import create_scratch_dir

# Assigned to sources round-robin. The mean weights are 5, 2 and 1: high-weight sources dominate early in
# training, medium-weight sources peak halfway, and low-weight sources ramp up towards the end.
SCHEDULES = [(7.0, 5.0, 3.0), (1.5, 2.5, 1.5), (0.5, 0.75, 2.0)]
# One in this many documents is also sampled as a search query.
BENCHMARK_SAMPLE_INTERVAL = 50


def is_held_out() -> Column:
    """Return whether a document is in the language model's 25% holdout set. Null IDs are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def with_language_predictions(docs: DataFrame) -> DataFrame:
    """Train the language model on documents outside the holdout set, then predict every document's language."""
    return identify_languages(
        docs, train_language_model(docs.filter(~is_held_out()), load_pieces())
    )


def with_secret_findings(docs: DataFrame) -> DataFrame:
    """Train the secret scanner on labelled findings built from the documents, then scan every document."""
    return scan_secrets(docs, train_secret_model(build_labelled_findings(docs)))


def build_training_mix(docs: DataFrame, keep_unused: bool = False) -> DataFrame:
    """Build a training mix from ``SCHEDULES`` with the corpus word count as its budget and at most three epochs."""
    return build_curriculum(
        docs,
        assign_schedules_round_robin(docs, SCHEDULES),
        max_epochs=3,
        keep_unused=keep_unused,
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once, and report counts and a digest for each document."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    predictions_df = with_language_predictions(read_table(spark, data_dir, "documents"))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and a digest of rule-based findings.

    A rule's span covers its whole match, so the span of an assignment includes the variable name.
    """
    secrets = F.col("secrets")

    def to_sortable_span(finding: Column) -> Column:
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end).alias(
            "span"
        )
        return F.struct(
            finding.match_start,
            F.array_position(F.lit(SECRET_KINDS), finding.kind),
            finding.end,
            span,
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(secrets, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(
        format_spans(F.filter(secrets, lambda finding: finding.kind != LEARNED_KIND)),
        256,
    )
    return with_secret_findings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_findings, RULES),
        digest.alias("base_sha256"),
        format_spans(secrets).alias("spans"),
        count_findings(LEARNED_KIND),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark and which items it matches."""
    flagged_df = flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").alias("n_items"),
        "n_matches",
        "item_ids",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return the records read back from them."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    return read_archives(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, ordered by first occurrence."""
    mix_df = build_training_mix(
        read_table(spark, data_dir, "documents"), keep_unused=True
    )
    n_sampled_words = (F.col("size") * F.col("n_copies")).alias("taken")
    first_epoch_df = mix_df.filter(F.coalesce("epoch", F.lit(0)) == 0)
    return first_epoch_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "position"
    )


def byte_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and report counts and a digest for each document."""
    deduplicated_df = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 2."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
