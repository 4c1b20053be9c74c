"""Remove repeated passages using seed-and-extend matching on winnowed anchors.

1. Each window of words selects an anchor, a shorter n-gram that is the same for identical windows. Spark
   counts the anchors and keeps those that occur more than once, along with their surrounding words.
2. Each occurrence is joined to a single *leader* for its anchor, so a passage in n documents costs n - 1
   comparisons and a skewed join key can be split. The match is extended word by word in both directions.
3. Occurrences that diverge from the leader may still match each other. Their remaining windows are
   compared as full-length seeds, which need no extension. This makes the result exact.
4. Matches that meet the length threshold are merged into maximal repeats and removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.llm.frames import select_id_and_text
from placekin.llm.shards import SHARD_BYTES, Columns, Shards
from placekin.llm.spans import SPANS_SCHEMA, spans_to_mask, spans_by_document
from placekin.llm.text import Words, to_binary_array, extract_spans, sizes_to_offsets
from placekin.llm.winnowing import Anchors, hash_spans
from placekin.scratch import drop_materialized, materialize

SEED_SCHEMA = "anchor long, position int, is_leader boolean, n_before int, n_after int, before binary, seed binary, after binary"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 35,
    anchor_words: int | None = None,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every word that belongs to a repeated sequence of ``min_words`` consecutive words.

    Repeats are detected on the original input, and all occurrences are removed, including those within
    one document. Words are split on ASCII whitespace and compared without normalization. Duplicate rows
    count as repeats of each other. A null text has no words.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        min_words: Minimum length of a repeated passage, in words.
        anchor_words: Anchor length, by default a third of ``min_words``; does not affect the result.
        shard_bytes: Bytes of text a task processes at once; does not affect the result.

    Returns:
        For each row: ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``,
        ``n_removed`` and ``removed`` (the maximal repeats as half-open spans of word indices).
    """
    anchor_words = anchor_words or -(-min_words // 3)
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            "an anchor needs at least one word, and at most as many as a passage"
        )
    shards = Shards.of(select_id_and_text(docs), shard_bytes)
    size_kwargs = {"min_words": min_words, "anchor_words": anchor_words}

    anchors = materialize(
        shards.map(partial(_count_anchors, **size_kwargs), "anchor long, n int"),
        "anchors",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.sum("n").alias("total"), F.min("shard").alias("first_shard")
    )
    shared_anchors = lookup_join(
        anchors.drop("n"), anchor_counts.filter(F.col("total") > 1), ["anchor"], "inner"
    )
    anchors_by_shard = shared_anchors.select(
        "shard", "anchor", (F.col("shard") == F.col("first_shard")).alias("leads")
    )
    seeds = materialize(
        shards.receive(
            anchors_by_shard, partial(_extract_seeds, **size_kwargs), SEED_SCHEMA
        ),
        "seeds",
    )
    drop_materialized(anchors)

    candidate_spans = materialize(
        _collect_matches(_extend_seeds(seeds), **size_kwargs), "matches"
    )
    drop_materialized(seeds)
    unmatched_windows = candidate_spans.filter(F.col("window").isNotNull())
    duplicate_windows = (
        unmatched_windows.groupBy("anchor", "window").count().filter(F.col("count") > 1)
    )
    follower_matches = lookup_join(
        unmatched_windows, duplicate_windows, ["anchor", "window"], "left_semi"
    )
    repeats = candidate_spans.filter(F.col("window").isNull()).union(follower_matches)
    output_schema = f"doc_id long, text string, n_words long, n_removed long, removed {SPANS_SCHEMA}"
    return shards.receive(
        repeats.select("shard", "start", "end").distinct(), _cut, output_schema
    ).drop("shard")


def _compute_anchors(words: Words, min_words: int, anchor_words: int) -> Anchors:
    hashes = hash_spans(words.data, words.starts[:-1], words.starts[1:] - 1)
    return Anchors.of(hashes, words.first, min_words, anchor_words)


def _count_anchors(docs: pa.RecordBatch, min_words: int, anchor_words: int) -> Columns:
    hashes, counts = np.unique(
        _compute_anchors(Words.of(docs["text"]), min_words, anchor_words).hash,
        return_counts=True,
    )
    return {"anchor": hashes, "n": counts}


def _extract_seeds(
    docs: pa.RecordBatch, shared: pa.Table, min_words: int, anchor_words: int
) -> Columns:
    """Return every occurrence of a shared anchor, with all words from the windows that selected it."""
    words = Words.of(docs["text"])
    anchors = _compute_anchors(words, min_words, anchor_words)
    shared_indices = (
        pc.index_in(anchors.hash, shared["anchor"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    anchors = anchors[shared_indices >= 0]
    shared_indices = shared_indices[shared_indices >= 0]
    is_leader = np.zeros(len(shared_indices), bool)
    is_leader[np.unique(shared_indices, return_index=True)[1]] = shared[
        "leads"
    ].to_numpy()

    def extract_text(start_word: np.ndarray, end_word: np.ndarray) -> pa.Array:
        return extract_spans(
            words.data, words.starts[start_word], words.starts[end_word]
        )

    start = anchors.first_window
    end = anchors.first_window + anchors.n_windows - 1 + min_words
    seed_start = anchors.position
    seed_end = anchors.position + anchor_words
    return {
        "anchor": anchors.hash,
        "position": seed_start,
        "is_leader": is_leader,
        "n_before": seed_start - start,
        "n_after": end - seed_end,
        "before": extract_text(start, seed_start),
        "seed": extract_text(seed_start, seed_end),
        "after": extract_text(seed_end, end),
    }


def _split_words(text: Column) -> Column:
    """Split text into words, dropping the empty element left by the trailing space."""
    return F.array_remove(F.split(text.cast("string"), " "), "")


def _extend_seeds(seeds: DataFrame) -> DataFrame:
    """Join each follower to its leader and add the number of matching words to the ``left`` and ``right``."""
    leaders = seeds.filter("is_leader").select(
        "anchor",
        F.struct("shard", "position", "before", "seed", "after").alias("leader"),
    )

    def count_matching_words(side: str) -> Column:
        follower_text = F.col(side)
        leader_text = F.col("leader")[side]
        n_words = F.col(f"n_{side}")
        word_arrays = (
            F.reverse(_split_words(text)) if side == "before" else _split_words(text)
            for text in (follower_text, leader_text)
        )
        first_mismatch = F.array_position(
            F.zip_with(*word_arrays, lambda a, b: a.eqNullSafe(b)), False
        )
        # Treat a hash collision between different seeds as no match.
        collision = F.when(F.col("seed") != F.col("leader.seed"), -1)
        return (
            collision.when(follower_text == leader_text, n_words)
            .otherwise(first_mismatch - 1)
            .cast("int")
        )

    pairs = lookup_join(seeds.filter(~F.col("is_leader")), leaders, ["anchor"], "inner")
    return pairs.withColumns(
        {"left": count_matching_words("before"), "right": count_matching_words("after")}
    )


def _collect_matches(
    extended_seeds: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    """Return both spans of each long enough match, plus the follower's unmatched windows, hashed in ``window``."""
    left, right, n_before, n_after = map(
        F.col, ("left", "right", "n_before", "n_after")
    )
    min_extension = min_words - anchor_words
    null_hash = F.lit(None).cast("long")

    def build_span(
        shard_col: str,
        start: Column,
        length: Column,
        anchor_hash: Column,
        window_hash: Column,
    ) -> Column:
        fields = {
            "shard": F.col(shard_col),
            "start": start,
            "end": start + length,
            "anchor": anchor_hash,
            "window": window_hash,
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    def build_match_span(shard_col: str, position_col: str) -> Column:
        return build_span(
            shard_col,
            F.col(position_col) - left,
            left + anchor_words + right,
            null_hash,
            null_hash,
        )

    def build_unmatched_windows(words: Column) -> Column:
        def build_window_span(seed_offset: Column) -> Column:
            window_hash = F.xxhash64(
                F.slice(words, n_before - seed_offset + 1, min_words)
            )
            return build_span(
                "shard",
                F.col("position") - seed_offset,
                F.lit(min_words),
                F.col("anchor"),
                window_hash,
            )

        seed_offsets = F.sequence(min_extension - n_after, n_before)
        return F.transform(
            F.filter(
                seed_offsets,
                lambda offset: (offset > left) | (min_extension - offset > right),
            ),
            build_window_span,
        )

    match_spans = F.array(
        build_match_span("shard", "position"),
        build_match_span("leader.shard", "leader.position"),
    )
    matches = F.when(left + right >= min_extension, match_spans)
    # Bind the words to a lambda variable via a one-element array, so the text is split once, not per window.
    window_spans = F.transform(
        F.array(_split_words(F.concat("before", "seed", "after"))),
        build_unmatched_windows,
    )[0]
    unmatched = F.when((left < n_before) | (right < n_after), window_spans)
    return extended_seeds.select(
        F.inline(
            F.concat(F.coalesce(matches, F.array()), F.coalesce(unmatched, F.array()))
        )
    )


def _cut(docs: pa.RecordBatch, repeats: pa.Table) -> Columns:
    words = Words.of(docs["text"])
    is_removed = spans_to_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(words)
    )
    word_sizes = np.diff(words.starts)
    remaining_text = to_binary_array(
        words.data[np.repeat(~is_removed, word_sizes)],
        sizes_to_offsets(word_sizes * ~is_removed)[words.first],
    )
    return {
        "doc_id": docs["doc_id"],
        "text": pc.ascii_rtrim(remaining_text.view(pa.large_string()), " "),
        "n_words": np.diff(words.first),
        "n_removed": np.diff(sizes_to_offsets(is_removed)[words.first]),
        "removed": spans_by_document(is_removed, words.first),
    }
