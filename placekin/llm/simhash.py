"""Find near-duplicate documents using SimHash fingerprints and a distributed vantage-point tree.

Fingerprints are deduplicated first, so any number of exact copies is searched as a single point.
The upper levels of the tree partition the points into overlapping shards. Each task searches a shard
using the lower levels and emits only a spanning forest of the pairs it finds.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placekin.joins import lookup_join
from placekin.llm.components import connected_components, reduce_to_star_edges
from placekin.llm.frames import (
    bounded_sample,
    get_passthrough_names,
    with_passthrough_columns,
    document_key_columns,
    select_id_and_text,
    restore_passthrough_columns,
)
from placekin.llm.text import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    segment_sums,
    rebatch_by_text_size,
)
from placekin.llm.vantage import FINGERPRINT_BITS, ShardTree, find_pairs_within_radius
from placekin.scratch import materialize

HASH_SEED = 42
# Sized so that a batch's hashes stay in the CPU cache while their 64 bit positions are counted.
VOTE_BATCH_BYTES = 256 << 10
# Fingerprints sampled per target shard to fit the upper tree levels, capped at MAX_SAMPLE_SIZE in total.
SAMPLES_PER_SHARD = 32
MAX_SAMPLE_SIZE = 500_000
# A task compacts its pairs into a spanning forest whenever it has buffered more than this many new ones.
MAX_PENDING_PAIRS = 1_000_000


def compute_fingerprints(texts: pa.Array, shingle_words: int = 3) -> np.ndarray:
    """Compute the SimHash of each text as a signed integer.

    ASCII letters are lowercased. Each shingle of ``shingle_words`` space-joined words is hashed with XXH64,
    and a fingerprint bit is set if it is set in more than half of the hashes. A shorter text forms a single
    shingle, and a text with no words has fingerprint zero.
    """
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.first)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    starts = concat_ranges(words.first[:-1], n_shingles)
    shingles = words.phrases(
        starts, starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    hashes = hashes.view(np.int64)
    offsets = sizes_to_offsets(n_shingles)
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints |= (
            2 * segment_sums((hashes >> bit) & 1, offsets) > n_shingles
        ).astype(np.int64) << bit
    return fingerprints


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = 200_000,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. The search is exact. Null and
    empty texts have fingerprint zero and are linked like any others. Duplicate rows are preserved.
    Null ids are ignored when choosing ``component_id``, so it is null only if all ids in the component are.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        shingle_words: See :func:`compute_fingerprints`.
        max_distance: Maximum Hamming distance between linked fingerprints.
        shard_points: Target number of fingerprints per task; does not affect the result.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance, shard_points)
    component_ids = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    fingerprint_hex = F.lower(F.lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0"))
    return lookup_join(grouped, component_ids, ["root"]).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_points: int = 200_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last). Ties are broken deterministically by row content.
    """
    key_columns = document_key_columns()
    groups = _assign_duplicate_groups(
        docs, shingle_words, max_distance, shard_points
    ).groupBy("root")
    canonical_keys = groups.agg(F.min(F.struct(*key_columns)).alias("keeper")).select(
        "keeper.*"
    )
    content_hash = F.xxhash64(F.struct(*get_passthrough_names(docs)).cast("string"))
    ranked = with_passthrough_columns(docs, **key_columns).withColumn(
        "repeat",
        F.row_number().over(Window.partitionBy(*key_columns).orderBy(content_hash)),
    )
    return restore_passthrough_columns(
        ranked.filter(F.col("repeat") == 1).join(
            canonical_keys, list(key_columns), "left_semi"
        ),
        docs,
    )


def build_hamming_edges(points: DataFrame, radius: int, shard_points: int) -> DataFrame:
    """Return ``(node, root)`` edges with the same connectivity as all pairs of distinct nodes within ``radius``."""
    spark = points.sparkSession
    n_points = points.count()
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(n_points / shard_points)
    )
    sampled_points = bounded_sample(
        points, ["node"], min(SAMPLES_PER_SHARD * n_shards, MAX_SAMPLE_SIZE), n_points
    )
    sample = np.array([row.node for row in sampled_points.collect()], np.int64)
    tree = ShardTree.fit(sample, radius, SAMPLES_PER_SHARD)

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            shard_ids, members = zip(*tree.route(batch["node"].to_numpy()))
            yield pa.record_batch(
                {
                    "shard": np.repeat(shard_ids, [*map(len, members)]),
                    "node": np.concatenate(members),
                }
            )

    def search_shard(shard: pa.Table) -> pa.Table:
        empty = np.empty(0, np.int64)
        edges, n_pending = [(empty, empty)], 0
        for pairs in find_pairs_within_radius(
            np.sort(shard["node"].to_numpy()), radius
        ):
            edges.append(pairs)
            n_pending += len(pairs[0])
            if n_pending > MAX_PENDING_PAIRS:
                edges = [reduce_to_star_edges(*map(np.concatenate, zip(*edges)))]
                n_pending = 0
        return pa.table(
            list(reduce_to_star_edges(*map(np.concatenate, zip(*edges)))),
            names=["node", "root"],
        )

    tiles = _split_oversized_shards(
        points.mapInArrow(assign_shards, "shard long, node long"), 2 * shard_points
    )
    # The search is CPU-heavy for its input size, so fix the partition count to prevent coalescing by size.
    repartitioned = tiles.repartition(2 * n_shards, "shard", "tile")
    return repartitioned.groupBy("shard", "tile").applyInArrow(
        search_shard, "node long, root long"
    )


def _split_oversized_shards(sharded_points: DataFrame, max_points: int) -> DataFrame:
    """Split shards that the vantage-point tree left oversized into blocks, with one ``tile`` per pair of blocks."""
    block_counts = sharded_points.groupBy("shard").agg(
        F.ceil(2 * F.count("*") / max_points).alias("n_blocks")
    )
    with_block_counts = lookup_join(
        sharded_points,
        materialize(block_counts.filter(F.col("n_blocks") > 2), "crowded-shards"),
        ["shard"],
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    replicated = with_block_counts.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    block = F.pmod(F.xxhash64("node"), n_blocks)
    return replicated.select(
        "shard",
        "node",
        (F.least(block, "other") * n_blocks + F.greatest(block, "other")).alias("tile"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_points: int
) -> DataFrame:
    """Return each document's id, key, fingerprint (``node``) and the smallest fingerprint in its group (``root``)."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"shingles need a word, and the distance must lie between 0 and {FINGERPRINT_BITS - 1}"
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, VOTE_BATCH_BYTES):
            nodes = pa.array(compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("node", nodes)

    keyed_docs = select_id_and_text(docs).withColumns(document_key_columns())
    fingerprints = materialize(
        keyed_docs.mapInArrow(
            fingerprint_batches, "doc_id long, key_id long, key_text long, node long"
        ),
        "simhash",
    )
    points = materialize(fingerprints.select("node").distinct(), "fingerprints")
    roots = connected_components(
        build_hamming_edges(points, max_distance, shard_points)
    )
    return lookup_join(fingerprints, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
