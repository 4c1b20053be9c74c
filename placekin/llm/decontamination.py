"""Find benchmark passages in training documents, allowing for token substitutions.

A *spaced seed* is a hash of the tokens at the ``1`` positions of a fixed mask, so it tolerates substitutions
at the ``0`` positions. Benchmark items and documents are hashed at every position and joined on the seeds.
Each hit aligns a document with an item, and the surrounding tokens are then compared one by one.
The implementation uses only Spark's built-in functions.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.llm.frames import (
    with_passthrough_columns,
    document_key_columns,
    select_id_and_text,
    restore_passthrough_columns,
)
from placekin.scratch import materialize

log = logging.getLogger(__name__)

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"฀-໿က-႟ក-៿々-ヿㇰ-ㇿ㐀-鿿豈-﫿ｦ-ﾟ" r"\x{20000}-\x{3FFFF}"
TOKEN_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
# Each seed is a row of four numbers, so this limits the broadcast to about 100 MB.
MAX_BROADCAST_SEEDS = 2_000_000


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria, with seed masks that are validated to detect every qualifying overlap.

    Attributes:
        min_matches: Minimum number of matching tokens in an aligned span of a document and an item.
        max_substitutions: Maximum number of mismatched tokens in that span.
        min_item_tokens: Items with fewer tokens must match exactly and in full. Other items shorter than
            the window allow the same fraction of substitutions as a full window, rounded down.
        masks: Spaced seed patterns; ``0`` marks an ignored position.
    """

    min_matches: int = 13
    max_substitutions: int = 3
    min_item_tokens: int = 8
    masks: Sequence[str] = ("1110111", "111010000011")

    def __post_init__(self) -> None:
        if not all(
            mask.strip("0") == mask and set(mask) <= {"0", "1"} and mask
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and starts and ends with a one"
            )
        if not self._hits_all(self.window):
            raise ValueError(
                "these masks would miss some overlaps; add one, or use lighter ones"
            )

    @property
    def window(self) -> int:
        """The maximum span, in tokens, within which the required matches must occur."""
        return self.min_matches + self.max_substitutions

    def needed(self, length: int) -> int:
        """Return the number of matches required for an item of ``length`` tokens, up to the window size."""
        return (
            length
            if length < self.min_item_tokens
            else length - length * self.max_substitutions // self.window
        )

    def masks_for(self, length: int) -> dict[str, int]:
        """Return masks that detect every overlap with an item of ``length`` tokens, each mapped to its stride."""
        if self._hits_all(length):
            return dict.fromkeys(self.masks, 1)
        # Pigeonhole principle: with more segments than substitutions, at least one segment matches exactly.
        segment_length = length // (length - self.needed(length) + 1)
        return {"1" * segment_length: segment_length}

    def _hits_all(self, length: int) -> bool:
        mismatch_sets = combinations(range(length), length - self.needed(length))
        return all(self._is_hit(length, mismatches) for mismatches in mismatch_sets)

    def _is_hit(self, length: int, mismatches: Sequence[int]) -> bool:
        placements = (
            (mask, start)
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        )
        return any(
            all(start + offset not in mismatches for offset in _get_mask_offsets(mask))
            for mask, start in placements
        )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row for each alignment of a document and a benchmark item that contains an overlap.

    Tokens are lower-cased runs of letters and digits. ``start_token`` and ``end_token`` (exclusive)
    delimit the overlap in the document, and ``n_matches`` counts the matching tokens in that range. The
    document is identified by ``doc_id`` and ``document_key_columns``, the item by ``item_id``. Items with
    identical tokens are deduplicated, keeping the smallest id.

    In scripts without spaces, each letter with its combining marks is a token. Very short items can
    match by chance, and items with no tokens never match; both counts are logged as warnings.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        benchmark: Rows with ``item_id`` and ``text``.
        rule: The overlap criteria.
        broadcast_seeds: Maximum number of seeds to broadcast. Larger benchmarks use a shuffle join,
            with the same result.
    """
    tokenized_items = select_id_and_text(benchmark, "item_id").withColumn(
        "tokens", _tokenize(F.col("text"))
    )
    length_counts = dict(
        tokenized_items.groupBy(_effective_window_length(rule)).count().collect()
    )
    if n_empty := length_counts.pop(0, 0):
        log.warning(
            "%d benchmark items have no letter or digit, and match nothing", n_empty
        )
    if n_short := sum(
        count
        for length, count in length_counts.items()
        if length < rule.min_item_tokens
    ):
        log.warning(
            "%d benchmark items have under %d tokens, and may match by chance",
            n_short,
            rule.min_item_tokens,
        )
    distinct_items = (
        tokenized_items.filter(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.min("item_id"))
    )
    numbered_items = distinct_items.toDF("tokens", "item_id").withColumn(
        "item_no", F.monotonically_increasing_id()
    )
    items = materialize(numbered_items, "benchmark-items")
    item_masks = _build_item_mask_conditions(sorted(length_counts), rule)
    item_seeds = _generate_seeds(
        items.withColumn("n_item", F.size("tokens")),
        item_masks,
        "item_position",
        "item_no",
        "n_item",
    )
    if item_seeds.count() <= broadcast_seeds:
        item_seeds = F.broadcast(item_seeds)

    doc_key = document_key_columns()
    texts = select_id_and_text(docs).withColumns(doc_key)
    tokenized_docs = texts.withColumn("tokens", _tokenize(F.col("text")))
    doc_masks = dict.fromkeys(item_masks, F.lit(True))
    hits = _generate_seeds(tokenized_docs, doc_masks, "position", *doc_key).join(
        item_seeds, "seed"
    )
    candidates = lookup_join(
        texts,
        materialize(_build_candidate_alignments(hits, rule), "alignments"),
        list(doc_key),
        "inner",
    )
    return _verify_overlaps(candidates, items, rule)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    broadcast_seeds: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids`` and ``n_matches`` (of the largest overlap) to every document.

    See :func:`find_overlaps`. Documents with null or empty text are clean, and such items match nothing;
    with an empty benchmark all documents are clean. Duplicate rows get the same flags, and documents that
    only share an id are evaluated independently. An item with a null id still matches, but is omitted
    from ``item_ids``.
    """
    doc_key = document_key_columns()
    overlaps_by_doc = find_overlaps(docs, benchmark, rule, broadcast_seeds).groupBy(
        *doc_key
    )
    summary = overlaps_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("found"),
        F.max("n_matches").alias("most"),
    )
    flagged = lookup_join(
        with_passthrough_columns(docs, **doc_key),
        materialize(summary, "contaminated"),
        list(doc_key),
    )
    flags = {
        "contaminated": F.col("most").isNotNull(),
        "item_ids": F.coalesce("found", F.array().cast("array<long>")),
        "n_matches": F.coalesce("most", F.lit(0)),
    }
    return restore_passthrough_columns(flagged.withColumns(flags), docs, list(flags))


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def _effective_window_length(rule: OverlapRule) -> Column:
    return F.least(F.size("tokens"), F.lit(rule.window))


def _build_item_mask_conditions(
    lengths: Iterable[int], rule: OverlapRule
) -> dict[str, Column]:
    """Map each mask to the condition under which it applies at an item position.

    Low-weight masks produce many hits, so they are applied only to the items that need them.
    """
    conditions = dict.fromkeys(rule.masks, F.lit(False))
    for length in lengths:
        for mask, stride in rule.masks_for(length).items():
            condition = (F.least("n_item", F.lit(rule.window)) == length) & (
                F.col("item_position") % stride == 0
            )
            conditions[mask] = conditions.get(mask, F.lit(False)) | condition
    return conditions


def _generate_seeds(
    df: DataFrame,
    masks: Mapping[str, Column],
    position_col: str,
    *passthrough_cols: str,
) -> DataFrame:
    """Generate one ``seed`` per mask at every position in ``tokens`` where the mask fits and its condition holds."""
    hashed = df.select(
        *passthrough_cols,
        F.transform("tokens", lambda token: F.xxhash64(token)).alias("hashes"),
    )
    exploded = hashed.withColumn(
        position_col, F.explode(F.sequence(F.lit(0), F.size("hashes")))
    )
    start = F.col(position_col)
    hashes = F.col("hashes")
    seeds = (
        F.when(
            condition & (start + len(mask) <= F.size(hashes)),
            F.xxhash64(
                F.lit(mask_index),
                *(hashes[start + offset] for offset in _get_mask_offsets(mask)),
            ),
        )
        for mask_index, (mask, condition) in enumerate(masks.items())
    )
    return exploded.select(
        *passthrough_cols, position_col, F.explode(F.array(*seeds)).alias("seed")
    ).dropna(subset="seed")


def _build_candidate_alignments(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Collect the item spans to compare with each document, covering all tokens within a window of a seed hit."""
    doc_key = list(document_key_columns())
    shift = F.col("shift")
    shifted = hits.withColumn("shift", F.col("position") - F.col("item_position"))
    alignments = shifted.groupBy(*doc_key, "item_no", "n_item", "shift").agg(
        F.greatest(F.min("item_position") - rule.window, -shift, F.lit(0)).alias(
            "first"
        ),
        F.least(F.max("item_position") + rule.window, F.col("n_item")).alias("end"),
    )
    return alignments.groupBy(*doc_key).agg(
        F.collect_list(F.struct("item_no", "shift", "first", "end")).alias("parts")
    )


def _verify_overlaps(
    candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    id_cols = ["doc_id", *document_key_columns()]
    start = F.col("first") + F.col("shift")
    length = F.col("end") - F.col("first")
    alignments = candidates.withColumn("words", _tokenize(F.col("text"))).select(
        *id_cols, "words", F.inline("parts")
    )
    spans = lookup_join(
        alignments.withColumn("words", F.slice("words", start + 1, length)),
        items,
        ["item_no"],
        "inner",
    )

    match_flags = F.zip_with(
        "words",
        F.slice("tokens", F.col("first") + 1, length),
        lambda left, right: left == right,
    )
    match_positions = F.array_compact(
        F.transform(
            match_flags, lambda is_match, index: F.when(is_match, start + index)
        )
    )
    required_matches = F.get(
        F.lit([rule.needed(size) for size in range(rule.window + 1)]),
        _effective_window_length(rule),
    )
    compared = spans.select(
        *id_cols,
        "item_id",
        match_positions.alias("agreeing"),
        required_matches.alias("needed"),
    )

    def index_if_overlap_start(position: Column, index: Column) -> Column:
        return F.when(
            F.get("agreeing", index + F.col("needed") - 1) - position < rule.window,
            index,
        )

    # Exploding an array of at most one element stops the optimizer from duplicating the comparison in a filter.
    start_indices = F.nullif(
        F.array_compact(F.transform("agreeing", index_if_overlap_start)),
        F.array().cast("array<int>"),
    )
    overlaps = compared.withColumn(
        "openers", F.explode(F.array_compact(F.array(start_indices)))
    )
    first_index = F.array_min("openers")
    last_index = F.array_max("openers") + F.col("needed") - 1
    return overlaps.select(
        *id_cols,
        "item_id",
        F.get("agreeing", first_index).alias("start_token"),
        (F.get("agreeing", last_index) + 1).alias("end_token"),
        (last_index - first_index + 1).alias("n_matches"),
    )
