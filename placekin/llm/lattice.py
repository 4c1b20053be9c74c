"""Sum over all segmentations of words into subword pieces from a fixed vocabulary."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import sentencepiece

from placekin.llm.text import to_bytes_and_offsets, run_start_mask

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# SentencePiece's marker for the space at the start of a word.
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
# Words are split into runs of at most this many bytes to bound the steps of the forward algorithm. No piece spans two runs.
MAX_RUN_BYTES = 1024


def load_pieces(path: str | None = None) -> list[bytes]:
    """Load the text pieces of a SentencePiece model, by default from the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a SentencePiece model, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    text_piece_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    return [
        model.id_to_piece(i).replace(WORD_START, " ").encode() for i in text_piece_ids
    ]


@dataclass(frozen=True)
class PieceTrie:
    """A vocabulary trie that includes all single bytes as a fallback, so any text can be segmented.

    Attributes:
        steps: The sorted transition keys ``node * 256 + byte``; the key at index ``i`` leads to node ``i + 1``.
        piece_at: For each node, the ID of the piece that ends there, or -1. IDs follow the sorted
            order of the pieces.
    """

    steps: np.ndarray
    piece_at: np.ndarray

    @classmethod
    def of(cls, pieces: Iterable[bytes]) -> Self:
        """Build a trie from ``pieces``."""
        vocabulary = sorted(
            {*filter(None, pieces), *(bytes([byte]) for byte in range(256))}
        )
        piece_to_id = {piece: piece_id for piece_id, piece in enumerate(vocabulary)}
        prefixes = sorted(
            sorted(
                {piece[:end] for piece in vocabulary for end in range(len(piece) + 1)}
            ),
            key=len,
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = np.array(
            [prefix_to_node[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            transitions,
            np.array([piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32),
        )

    def __len__(self) -> int:
        return int(self.piece_at.max()) + 1

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, lengths and IDs of all pieces in ``data``, limited by ``max_lengths`` at each start."""
        starts = np.arange(len(data))
        nodes = data.astype(np.int64) + 1
        length = 1
        while len(starts):
            piece_ids = self.piece_at[nodes]
            is_match = piece_ids >= 0
            yield starts[is_match], np.full(is_match.sum(), length), piece_ids[is_match]
            can_extend = max_lengths[starts] > length
            starts = starts[can_extend]
            keys = nodes[can_extend] * 256 + data[starts + length]
            indices = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            has_transition = self.steps[indices] == keys
            starts = starts[has_transition]
            nodes = indices[has_transition] + 1
            length = length + 1


@dataclass(frozen=True)
class Lattice:
    """The segmentation lattice of a batch of words, with a node per byte boundary and an edge per matched piece.

    Attributes:
        source, target, piece: The source node, target node and piece ID of each edge.
        depth: For each node, its byte offset within its run. A word is one run unless it is very long.
        last: For each node, the final node of its run.
        first_run: For each word, the index of its first run.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    depth: np.ndarray
    last: np.ndarray
    first_run: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, trie: PieceTrie) -> Self:
        """Build the lattice for a non-empty array of words, prefixing each word with a space."""
        data, offsets = to_bytes_and_offsets(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        sizes = np.diff(offsets) + 1
        offset_in_word = np.arange(len(data)) - np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )
        is_run_start = offset_in_word % MAX_RUN_BYTES == 0
        byte_to_run = np.cumsum(is_run_start) - 1
        run_starts = np.flatnonzero(is_run_start)
        run_ends = np.append(run_starts[1:], len(data))
        starts, lengths, piece_ids = map(
            np.concatenate,
            zip(*trie.matches(data, run_ends[byte_to_run] - np.arange(len(data)))),
        )

        run_ids = np.arange(len(run_starts))
        n_nodes = run_ends - run_starts + 1
        depth = np.arange(n_nodes.sum()) - np.repeat(run_starts + run_ids, n_nodes)
        sources = starts + byte_to_run[starts]
        final_nodes = np.repeat(run_ends + run_ids, n_nodes)
        return cls(
            sources,
            sources + lengths,
            piece_ids,
            depth.astype(np.int16),
            final_nodes,
            byte_to_run[offset_in_word == 0],
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood over all segmentations, under each column's model."""
        forward = self._sweep(self.source, self.target, self.depth, log_probabilities)
        return np.add.reduceat(
            forward[self.last[self.depth == 0]], self.first_run, axis=0
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute the expected count of each piece under one model, using the forward-backward algorithm."""
        forward = self._sweep(self.source, self.target, self.depth, log_probabilities)
        backward = self._sweep(
            self.target,
            self.source,
            self.depth[self.last] - self.depth,
            log_probabilities,
        )
        edge_log_probs = (
            forward[self.source] + log_probabilities[self.piece] + backward[self.target]
        )
        node_to_word = (
            np.searchsorted(
                self.first_run, np.cumsum(self.depth == 0) - 1, side="right"
            )
            - 1
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self.last[self.source]])
            * word_counts[node_to_word[self.source]]
        )
        return np.bincount(self.piece, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depth: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm on all words, one depth at a time; return the log-sum-exp of paths into each node."""
        order = np.argsort(targets, kind="stable")
        order = order[np.argsort(depth[targets[order]], kind="stable")]
        sources = sources[order]
        targets = targets[order]
        piece_ids = self.piece[order]
        node_scores = np.zeros((len(depth), *weights.shape[1:]))
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(depth[targets])), len(targets)]
        ):
            path_scores = node_scores.take(sources[start:end], axis=0) + weights.take(
                piece_ids[start:end], axis=0
            )
            group_starts = np.flatnonzero(run_start_mask(targets[start:end]))
            node_scores[targets[start:end][group_starts]] = np.logaddexp.reduceat(
                path_scores, group_starts, axis=0
            )
        return node_scores
