"""Remove substrings that already occur in an earlier document, using suffix sorting.

Sorting every suffix would shuffle about twenty times the corpus size in each pass, so the text is
first reduced in a way that preserves every match. Windows that share a winnowed anchor form a *piece*,
and identical windows always fall in pieces with identical anchors. Pieces are deduplicated to their
earliest copy, and a piece that shares its anchor with no other is known to be unique without sorting.
The remaining pieces are match candidates (``contested``), resolved by prefix doubling (see ``doubling``).
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.doubling import INITIAL_PREFIX_LENGTH, find_earliest_occurrences
from placekin.llm.frames import MAX_LONG, select_id_and_text
from placekin.llm.shards import (
    SHARD_BYTES,
    Columns,
    Shards,
    bundled,
    flatten_list_columns,
)
from placekin.llm.spans import (
    SPANS_SCHEMA,
    spans_to_mask,
    find_maximal_runs,
    spans_by_document,
)
from placekin.llm.text import (
    to_binary_array,
    to_bytes_and_offsets,
    extract_spans,
    sizes_to_offsets,
    run_start_mask,
)
from placekin.llm.winnowing import HALF, LOW_HALF, Anchors, mix64, hash_spans
from placekin.scratch import drop_materialized, materialize

# Each bucket holds about this many shards' worth of pieces, which one task compares at once.
SHARDS_PER_BUCKET = 4
# Anchor length as a fraction of the window. Longer anchors produce more pieces but fewer candidate bytes.
ANCHOR_LENGTH_RATIO = 0.64
# Status bit flags sent back to a shard for each of its pieces.
HELD_EARLIER, CONTESTED = 1, 2
COMBINED_SCHEMA = """
    later_copies array<struct<start: int, end: int>>,
    contested array<struct<starts: array<int>, route: long, text: binary, holder: long>>
"""


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 50, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte in a ``min_bytes`` window that also occurs in a document with a smaller id.

    Matches are computed on the original input and may overlap, but never cross document boundaries. Rows
    with the same id, including duplicate rows, are not deduplicated against each other. Null ids sort
    last, and null text is treated as empty.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        min_bytes: Minimum match length. Must be greater than eight.
        shard_bytes: Bytes of text that a task processes at once. Does not affect the result.

    Returns:
        One row per input row with ``doc_id``, ``kept`` (the remaining bytes, possibly cut mid-character),
        ``n_bytes``, ``n_removed`` and ``removed`` (the maximal removed spans, end-exclusive).
    """
    if min_bytes <= INITIAL_PREFIX_LENGTH:
        raise ValueError(f"a match must be longer than {INITIAL_PREFIX_LENGTH} bytes")
    shards = Shards.of(select_id_and_text(docs), shard_bytes)
    piece_params = {
        "min_bytes": min_bytes,
        "n_buckets": max(1, math.ceil(shards.table.count() / SHARDS_PER_BUCKET)),
    }

    piece_hashes = shards.map(
        partial(_emit_piece_hashes, **piece_params),
        "bucket int, route array<int>, key array<long>, holder array<long>",
    )
    buckets = piece_hashes.repartitionById(piece_params["n_buckets"], "bucket").groupBy(
        "bucket"
    )
    statuses = materialize(
        buckets.applyInArrow(_compare, "shard long, bucket int, status array<byte>"),
        "statuses",
    )
    combined = materialize(
        shards.receive(
            statuses, partial(_combine_piece_statuses, **piece_params), COMBINED_SCHEMA
        ),
        "pieces",
    )

    # Co-locate pieces with the same anchor so that their many shared prefixes are sorted only once.
    candidates = (
        combined.select("shard", F.inline("contested"))
        .repartition("route")
        .sortWithinPartitions("route")
    )
    pieces = Shards.of(
        candidates.select(F.struct("shard", "starts").alias("key"), "text", "holder"),
        shard_bytes // 2,
    )
    duplicate_spans = materialize(
        combined.select("shard", F.inline("later_copies")), "later-copies"
    )
    drop_materialized(statuses, combined)

    windows = find_earliest_occurrences(
        pieces, min_bytes, "struct<shard: long, starts: array<int>>"
    )
    spans_to_remove = materialize(
        _windows_to_spans(windows, min_bytes), "matches"
    ).union(duplicate_spans)
    output_schema = f"doc_id long, kept binary, n_bytes long, n_removed long, removed {SPANS_SCHEMA}"
    return shards.receive(spans_to_remove, _cut, output_schema).drop("shard")


@dataclass(frozen=True)
class _ShardPieces:
    """The pieces of one shard, computed deterministically so that all executors agree.

    Attributes:
        start, end, owner, distinct: For each occurrence, its byte range, its document id and its index
            into the distinct pieces.
        key, holder: For each distinct piece, its content hash and the smallest id of a document containing it.
        route, bucket: The piece's partition key, normally its anchor hash, and the bucket that key maps to.
        is_crowded: Whether the piece is partitioned by content hash instead, because two other pieces in
            this shard already mark its anchor as contested. This prevents skew from frequent anchors.
    """

    start: np.ndarray
    end: np.ndarray
    owner: np.ndarray
    distinct: np.ndarray
    key: np.ndarray
    holder: np.ndarray
    route: np.ndarray
    bucket: np.ndarray
    is_crowded: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, min_bytes: int, n_buckets: int) -> Self:
        data, offsets = to_bytes_and_offsets(docs["text"])
        anchors = Anchors.of(
            data, offsets, min_bytes, round(ANCHOR_LENGTH_RATIO * min_bytes)
        )
        start = anchors.first_window
        end = anchors.first_window + anchors.n_windows - 1 + min_bytes
        doc_id = np.repeat(
            docs["doc_id"].fill_null(MAX_LONG).to_numpy(),
            np.diff(np.searchsorted(start, offsets)),
        )

        key, piece_index = np.unique(hash_spans(data, start, end), return_inverse=True)
        min_doc_id = np.full(len(key), MAX_LONG)
        anchor_hash = np.empty_like(key)
        np.minimum.at(min_doc_id, piece_index, doc_id)
        anchor_hash[piece_index] = mix64(anchors.hash.view(np.uint64))

        anchor_order = (
            np.sort(anchor_hash & ~LOW_HALF | np.arange(len(key), dtype=np.uint64))
            & LOW_HALF
        ).view(np.int64)
        same_as_prev = ~run_start_mask(anchor_hash[anchor_order])
        is_hot_anchor = np.zeros(len(key), bool)
        is_hot_anchor[anchor_order[1:]] = same_as_prev[1:] & same_as_prev[:-1]
        route = np.where(is_hot_anchor, key, anchor_hash)
        bucket = ((route >> HALF) * np.uint64(n_buckets) >> HALF).astype(
            np.min_scalar_type(n_buckets)
        )
        return cls(
            start,
            end,
            doc_id,
            piece_index,
            key.view(np.int64),
            min_doc_id,
            route.view(np.int64),
            bucket,
            is_hot_anchor,
        )


def _emit_piece_hashes(docs: pa.RecordBatch, min_bytes: int, n_buckets: int) -> Columns:
    """Group piece hashes by bucket. Routes are truncated to 32 bits, as a collision only adds two pieces to the sort."""
    pieces = _ShardPieces.of(docs, min_bytes, n_buckets)
    return bundled(
        "bucket",
        pieces.bucket,
        route=pieces.route.astype(np.int32),
        key=pieces.key,
        holder=pieces.holder,
    )


def _compare(offers: pa.Table) -> pa.Table:
    """Compare the piece hashes in one bucket and return the status flags of each shard's pieces."""
    route, key, doc_id = flatten_list_columns(offers, "route", "key", "holder")
    order = np.argsort(key + route)
    group_starts = np.flatnonzero(run_start_mask(key[order], route[order]))
    sorted_routes = np.sort(route[order[group_starts]])
    is_contested = pc.is_in(
        route, pa.array(sorted_routes[~run_start_mask(sorted_routes)])
    ).to_numpy(zero_copy_only=False)
    min_doc_id = np.repeat(
        np.minimum.reduceat(doc_id[order], group_starts),
        np.diff(group_starts, append=len(order)),
    )

    status = (CONTESTED * is_contested).astype(np.int8)
    status[order[min_doc_id < doc_id[order]]] |= HELD_EARLIER
    statuses = pa.ListArray.from_arrays(
        sizes_to_offsets(pc.list_value_length(offers["key"])).astype(np.int32), status
    )
    return offers.select(["shard", "bucket"]).append_column("status", statuses)


def _combine_piece_statuses(
    docs: pa.RecordBatch, statuses: pa.Table, min_bytes: int, n_buckets: int
) -> Columns:
    """Return one row with the shard's duplicate spans and the earliest copies of its candidate pieces."""
    (data, offsets), pieces = to_bytes_and_offsets(docs["text"]), _ShardPieces.of(
        docs, min_bytes, n_buckets
    )
    status = np.empty(len(pieces.key), np.int8)
    (status[np.argsort(pieces.bucket, kind="stable")],) = flatten_list_columns(
        statuses.sort_by("bucket"), "status"
    )
    is_duplicate = (status & HELD_EARLIER > 0)[pieces.distinct] | (
        pieces.owner > pieces.holder[pieces.distinct]
    )
    duplicate_spans = find_maximal_runs(
        spans_to_mask(pieces.start[is_duplicate], pieces.end[is_duplicate], len(data)),
        offsets,
    )

    candidate_rows = np.flatnonzero(
        ((status & CONTESTED > 0) | pieces.is_crowded)[pieces.distinct] & ~is_duplicate
    )
    candidate_rows = candidate_rows[
        np.argsort(pieces.distinct[candidate_rows], kind="stable")
    ]
    group_starts = np.flatnonzero(run_start_mask(pieces.distinct[candidate_rows]))
    start, end, piece_index = (
        column[candidate_rows[group_starts]]
        for column in (pieces.start, pieces.end, pieces.distinct)
    )
    candidates = {
        "starts": pa.LargeListArray.from_arrays(
            np.append(group_starts, len(candidate_rows)), pieces.start[candidate_rows]
        ),
        "route": pieces.route[piece_index],
        "text": extract_spans(data, start, end),
        "holder": pieces.holder[piece_index],
    }
    return {
        "later_copies": _to_single_list_array(
            dict(zip(("start", "end"), duplicate_spans))
        ),
        "contested": _to_single_list_array(candidates),
    }


def _to_single_list_array(columns: Columns) -> pa.Array:
    entries = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _windows_to_spans(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Merge a piece's windows that match an earlier document. They all overlap, so they form a single span."""
    matched_offsets = F.transform(
        "earliest", lambda doc_id, index: F.when(doc_id < F.col("holder"), index)
    )
    occurrences = windows.filter(F.array_min("earliest") < F.col("holder")).select(
        "key.shard",
        matched_offsets.alias("matched"),
        F.explode("key.starts").alias("start"),
    )
    first_start = F.col("start") + F.array_min("matched")
    last_start = F.col("start") + F.array_max("matched")
    return occurrences.select(
        "shard", first_start.alias("start"), (last_start + min_bytes).alias("end")
    )


def _cut(docs: pa.RecordBatch, repeats: pa.Table) -> Columns:
    data, offsets = to_bytes_and_offsets(docs["text"])
    is_removed = spans_to_mask(
        repeats["start"].to_numpy(), repeats["end"].to_numpy(), len(data)
    )
    n_removed = np.diff(sizes_to_offsets(is_removed)[offsets])
    return {
        "doc_id": docs["doc_id"],
        "kept": to_binary_array(
            data[~is_removed], offsets - sizes_to_offsets(n_removed)
        ),
        "n_bytes": np.diff(offsets),
        "n_removed": n_removed,
        "removed": spans_by_document(is_removed, offsets),
    }
