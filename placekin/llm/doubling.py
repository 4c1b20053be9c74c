"""Sort the suffixes of a corpus by distributed prefix doubling, up to a threshold length.

A position's initial rank is its next eight bytes. Each pass pairs that rank with the rank at an offset
equal to the current prefix length. Spark range-partitions and sorts the pairs, which gives the ranks
of prefixes twice as long. A suffix is dropped from the sort once any part of it is unique. The last
offset is shortened to end exactly at the threshold, where equal ranks mean equal windows.

Ranks of adjacent positions are stored in the same shard, so reading the rank at an offset is an array
lookup rather than a join. Each shard deduplicates its pairs before the shuffle to avoid hot keys.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.shards import Columns, Shards, bundled, pack, flatten_list_columns
from placekin.llm.text import (
    to_bytes_and_offsets,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from placekin.llm.winnowing import sliding_uint64, mix64
from placekin.scratch import drop_materialized, materialize

INITIAL_PREFIX_LENGTH = 8
PAIRS_PER_PARTITION = 2_000_000
# A rank stores the sort partition ID in its high bits and the index within that partition in this many low bits.
POSITION_BITS = 36
RERANK_ROWS = 500_000


def find_earliest_occurrences(
    shards: Shards, threshold: int, key_type: str
) -> DataFrame:
    """For each ``threshold``-byte window of each string, find the minimum ``holder`` among identical windows.

    Args:
        shards: Rows with a ``key``, binary ``text`` and a non-null numeric ``holder``. Each pass
            materializes them with updated ranks and drops the previous table.
        threshold: Window length in bytes. Must be greater than eight.
        key_type: Spark SQL type of ``key``, which is passed through unchanged.

    Returns:
        ``key``, ``holder`` and the array ``earliest``, with one entry per window of the string.
    """
    step = Doubling(INITIAL_PREFIX_LENGTH, threshold)
    n_ranked = shards.table.agg(F.sum("n_bytes")).first()[0]
    while n_ranked and not step.is_last:
        reranked_df = shards.receive(
            _sort_and_rank_pairs(shards, step, n_ranked),
            step.advance,
            "packed binary, n_ranked long",
        )
        previous_shards = shards
        shards = Shards(materialize(reranked_df, "suffix-ranks"))
        drop_materialized(previous_shards.table)
        step = step.following
        n_ranked = shards.table.agg(F.sum("n_ranked")).first()[0]
    schema = f"key {key_type}, holder long, earliest array<long>"
    if not n_ranked:
        return shards.map(step.finish, schema).drop("shard")
    return shards.receive(
        _sort_and_rank_pairs(shards, step, n_ranked), step.finish, schema
    ).drop("shard")


class _RankPairs(NamedTuple):
    """One shard's rank pairs, with equal pairs adjacent. ``firsts`` holds the start index of each group."""

    positions: np.ndarray
    rank: np.ndarray
    next_rank: np.ndarray
    firsts: np.ndarray

    @property
    def group_sizes(self) -> np.ndarray:
        return np.diff(self.firsts, append=len(self.positions))


@dataclass(frozen=True)
class Doubling:
    """One prefix-doubling pass, starting from the ranks of ``length``-byte prefixes.

    Between passes, each string in a shard has two state columns: ``is_open`` flags the active windows,
    which may still have duplicates, and ``ranks`` holds the prefix ranks that make up those windows.
    """

    length: int
    threshold: int

    @property
    def offset(self) -> int:
        """The distance in bytes between the two positions of a rank pair."""
        return min(self.length, self.threshold - self.length)

    @property
    def following(self) -> "Doubling":
        """The next pass."""
        return Doubling(self.length + self.offset, self.threshold)

    @property
    def is_last(self) -> bool:
        """Whether this pass ranks whole windows."""
        return self.length + self.offset == self.threshold

    @property
    def parts(self) -> list[int]:
        """The offsets within a window of the ``length``-byte prefixes that determine its final rank."""
        if self.length == self.threshold:
            return [0]
        return sorted(
            {
                part_offset + offset
                for part_offset in self.following.parts
                for offset in (0, self.offset)
            }
        )

    def advance(self, batch: pa.RecordBatch, rank_results: pa.Table) -> Columns:
        """Apply the new ranks and deactivate windows that contain a unique substring."""
        offsets, window_starts, window_offsets = self._layout(batch)
        ranks, is_repeated = self._by_position(batch, rank_results)
        is_active = self._is_open(batch, len(window_starts))
        for part_offset in self.following.parts:
            is_active = is_active & is_repeated[window_starts + part_offset]
        positions = self.following._positions(window_starts[is_active], offsets[-1])
        state = {name: batch[name] for name in ("key", "text", "holder")} | {
            "is_open": pa.LargeListArray.from_arrays(window_offsets, is_active),
            "ranks": pa.LargeListArray.from_arrays(
                np.searchsorted(positions, offsets), ranks[positions]
            ),
        }
        return {
            "packed": pa.array([pack(pa.record_batch(state))]),
            "n_ranked": pa.array([len(positions)]),
        }

    def finish(
        self, batch: pa.RecordBatch, rank_results: pa.Table | None = None
    ) -> Columns:
        """Return the minimum ``holder`` for each window. Inactive windows use their own string's ``holder``."""
        _, window_starts, window_offsets = self._layout(batch)
        earliest = np.repeat(batch["holder"].to_numpy(), np.diff(window_offsets))
        if rank_results is not None:
            is_active = self._is_open(batch, len(window_starts))
            earliest[is_active] = self._by_position(batch, rank_results)[0][
                window_starts[is_active]
            ]
        earliest_lists = pa.LargeListArray.from_arrays(window_offsets, earliest)
        return {
            "key": batch["key"],
            "holder": batch["holder"],
            "earliest": earliest_lists,
        }

    def _layout(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the string byte offsets, the window start positions and the index of each string's first window."""
        offsets = to_bytes_and_offsets(batch["text"])[1]
        n_windows = np.maximum(np.diff(offsets) - self.threshold + 1, 0)
        return (
            offsets,
            concat_ranges(offsets[:-1], n_windows),
            sizes_to_offsets(n_windows),
        )

    def _is_open(self, batch: pa.RecordBatch, n_windows: int) -> np.ndarray:
        if self.length == INITIAL_PREFIX_LENGTH:
            return np.ones(n_windows, bool)
        return batch["is_open"].flatten().to_numpy(zero_copy_only=False)

    def _positions(self, active_starts: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return the positions that need a rank at the start of this pass."""
        is_needed = np.zeros(n_bytes, bool)
        for part_offset in self.parts:
            is_needed[active_starts + part_offset] = True
        return np.flatnonzero(is_needed)

    def _pairs(self, batch: pa.RecordBatch) -> _RankPairs:
        offsets, window_starts, _ = self._layout(batch)
        active_starts = window_starts[self._is_open(batch, len(window_starts))]
        if self.length == INITIAL_PREFIX_LENGTH:
            # Flip the sign bit so that signed integer order matches lexicographic byte order.
            ranks = (
                sliding_uint64(to_bytes_and_offsets(batch["text"])[0], ">")
                ^ np.uint64(1 << 63)
            ).view(np.int64)
        else:
            ranks = np.empty(offsets[-1], np.int64)
            ranks[self._positions(active_starts, offsets[-1])] = (
                batch["ranks"].flatten().to_numpy()
            )
        positions = self.following._positions(active_starts, offsets[-1])
        rank = ranks[positions]
        next_rank = ranks[positions + self.offset]
        order = np.argsort(mix64(rank.view(np.uint64)) + next_rank.view(np.uint64))
        rank, next_rank = rank[order], next_rank[order]
        return _RankPairs(
            positions[order],
            rank,
            next_rank,
            np.flatnonzero(run_start_mask(rank, next_rank)),
        )

    def distinct_pairs(self, batch: pa.RecordBatch) -> Columns:
        """Return each distinct rank pair in the shard with its first position."""
        pairs = self._pairs(batch)
        columns = {
            "position": np.minimum.reduceat(pairs.positions, pairs.firsts),
            "rank": pairs.rank[pairs.firsts],
            "next_rank": pairs.next_rank[pairs.firsts],
        }
        if self.is_last:
            holder_ids = np.repeat(
                batch["holder"].to_numpy(),
                np.diff(to_bytes_and_offsets(batch["text"])[1]),
            )
            columns["holder"] = np.minimum.reduceat(
                holder_ids[pairs.positions], pairs.firsts
            )
        return columns

    def _by_position(
        self, batch: pa.RecordBatch, rank_results: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scatter each distinct pair's result and duplicate flag to every position where the pair occurs."""
        pairs = self._pairs(batch)
        n_bytes = to_bytes_and_offsets(batch["text"])[1][-1]
        first_positions = np.minimum.reduceat(pairs.positions, pairs.firsts)
        group_sizes = pairs.group_sizes
        values = np.zeros(n_bytes, np.int64)
        is_repeated = np.zeros(n_bytes, bool)
        positions, *result_columns = flatten_list_columns(
            rank_results, "position", "answer", "is_repeated"
        )
        values[positions], is_repeated[positions] = result_columns
        values[pairs.positions] = np.repeat(values[first_positions], group_sizes)
        is_repeated[pairs.positions] = np.repeat(
            is_repeated[first_positions] | (group_sizes > 1), group_sizes
        )
        return values, is_repeated

    def rerank(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign dense ranks to the pairs of one sorted partition and group the results by shard."""
        base_rank = TaskContext.get().partitionId() << POSITION_BITS
        for pairs in _rebatch_by_group(batches):
            group_starts = np.flatnonzero(
                run_start_mask(pairs["rank"].to_numpy(), pairs["next_rank"].to_numpy())
            )
            group_sizes = np.diff(group_starts, append=len(pairs))
            ranks = np.arange(base_rank, base_rank + len(group_starts))
            base_rank = base_rank + len(group_starts)
            values = (
                np.minimum.reduceat(pairs["holder"].to_numpy(), group_starts)
                if self.is_last
                else ranks
            )
            result_columns = {
                "position": pairs["position"].to_numpy(),
                "answer": np.repeat(values, group_sizes),
                "is_repeated": np.repeat(group_sizes > 1, group_sizes),
            }
            yield pa.record_batch(
                bundled("shard", pairs["shard"].to_numpy(), **result_columns)
            )


def _sort_and_rank_pairs(shards: Shards, step: Doubling, n_pairs: int) -> DataFrame:
    """Sort all pairs globally and return each position's new rank and duplicate flag, keyed by shard.

    The last pass returns the pair's minimum ``holder`` instead of a rank.
    """
    schema = "position int, rank long, next_rank long" + (
        ", holder long" if step.is_last else ""
    )
    parallelism = shards.table.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(n_pairs / PAIRS_PER_PARTITION))
    pairs_df = shards.map(step.distinct_pairs, schema).repartitionByRange(
        n_partitions, "rank", "next_rank"
    )
    return pairs_df.sortWithinPartitions("rank", "next_rank").mapInArrow(
        step.rerank,
        "shard long, position array<int>, answer array<long>, is_repeated array<boolean>",
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted pairs into tables of about ``RERANK_ROWS`` rows without splitting a group of equal pairs."""
    buffer, n_new_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_new_rows += len(batch)
        if n_new_rows >= RERANK_ROWS:
            pairs = pa.Table.from_batches(buffer)
            last_group_start = np.flatnonzero(
                run_start_mask(pairs["rank"].to_numpy(), pairs["next_rank"].to_numpy())
            )[-1]
            yield pairs[:last_group_start]
            buffer = pairs[last_group_start:].to_batches()
            n_new_rows = 0
    if buffer:
        yield pa.Table.from_batches(buffer)
