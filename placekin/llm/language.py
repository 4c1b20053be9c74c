"""Identify languages with unigram models that sum over all segmentations of a text.

All languages share one fixed vocabulary of subword pieces, and each has its own piece probabilities.
The likelihood of a word is the product of its piece probabilities, summed over all segmentations.
No piece spans two words, so a text's likelihood is the product over its words, and each distinct
word is scored only once per batch. Words are lower-cased runs of letters.

The trained languages are scored against an *unknown* language with uniform piece probabilities. Without
this background model, gibberish and unseen languages would be confidently assigned to the closest match.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.frames import (
    with_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from placekin.llm.lattice import Lattice, PieceTrie
from placekin.llm.text import (
    Terms,
    to_bytes_and_offsets,
    slice_by_size,
    segment_sums,
    rebatch_by_text_size,
)
from placekin.scratch import materialize

UNDETERMINED_LANGUAGE = "und"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
# Limits the size of the broadcast model, which stores one value per language and piece.
MAX_LANGUAGES = 512
# Fraction of each language's probability mass that is spread uniformly, so no piece has zero probability.
SMOOTHING = 1e-3
# Prior probability that a word follows the unknown language, so a few names or codes cannot dominate a prediction.
FOREIGN_WORD_PRIOR = 0.05
# Prior probability that a text is in none of the trained languages.
UNKNOWN_LANGUAGE_PRIOR = 0.1
PREDICTION_COLUMNS = ["lang_pred", "score", "known_score"]
# Size limits: text bytes per batch of deduplicated words, and cells (bytes times languages) per lattice.
BATCH_BYTES = 16 << 20
LATTICE_CELLS = 256 << 10


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities for each language.

    Attributes:
        languages: The sorted language labels.
        trie: The vocabulary.
        log_probabilities: Matrix with one row per piece and one column per language.
    """

    languages: Sequence[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihood ratios against the unknown language, with a row per text and a column per language."""
        terms = Terms.of(texts, NON_LETTER_PATTERN)
        n_languages = len(self.languages)
        log_probs_with_unknown = np.hstack(
            [self.log_probabilities, _uniform_log_probabilities(self.trie, 1)]
        )
        word_log_ratios = np.empty((len(terms.vocabulary), n_languages))
        for chunk in slice_by_size(
            to_bytes_and_offsets(terms.vocabulary)[1],
            LATTICE_CELLS // (n_languages + 1),
        ):
            log_likelihoods = Lattice.of(
                terms.vocabulary[chunk], self.trie
            ).log_likelihoods(log_probs_with_unknown)
            native_log_ratios = (
                np.log1p(-FOREIGN_WORD_PRIOR)
                + log_likelihoods[:, :-1]
                - log_likelihoods[:, -1:]
            )
            word_log_ratios[chunk] = np.logaddexp(
                native_log_ratios, np.log(FOREIGN_WORD_PRIOR)
            )
        return np.column_stack(
            [
                segment_sums(column[terms.ids], terms.first)
                for column in word_log_ratios.T
            ]
        )

    def log_posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return each language's log-posterior for each text. The remaining probability mass is the unknown language's."""
        log_joint = self.log_ratios(texts) + np.log(
            (1 - UNKNOWN_LANGUAGE_PRIOR) / len(self.languages)
        )
        return log_joint - np.logaddexp.reduce(
            log_joint, axis=1, keepdims=True, initial=np.log(UNKNOWN_LANGUAGE_PRIOR)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct of ``PREDICTION_COLUMNS`` for each text; see :func:`identify_languages`."""
        labels, (scores, known_scores) = np.full(
            len(texts), UNDETERMINED_LANGUAGE, object
        ), np.zeros((2, len(texts)))
        # Use smaller batches for models with many languages to bound the memory used by word likelihoods.
        batch_bytes = BATCH_BYTES // max(1, len(self.languages) // 16)
        for chunk in (
            slice_by_size(to_bytes_and_offsets(texts)[1], batch_bytes)
            if self.languages
            else ()
        ):
            log_posteriors = self.log_posteriors(texts[chunk])
            has_letter = pc.match_substring_regex(
                texts[chunk].fill_null(""), r"\p{L}"
            ).to_numpy(zero_copy_only=False)
            labels[chunk] = np.where(
                has_letter,
                np.array(self.languages, object)[log_posteriors.argmax(1)],
                UNDETERMINED_LANGUAGE,
            )
            scores[chunk] = has_letter * np.exp(log_posteriors.max(1))
            known_scores[chunk] = has_letter * np.minimum(
                np.exp(log_posteriors).sum(1), 1
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores, known_scores], PREDICTION_COLUMNS
        )


def train_language_model(
    labelled_df: DataFrame, pieces: Sequence[bytes], iterations: int = 4
) -> LanguageModel:
    """Fit the piece probabilities by expectation-maximisation (EM) on all rows that have a ``lang``.

    Spark counts each language's words once. Every iteration then runs the forward-backward algorithm
    over those counts and sums the expected count of each piece; only these sums are collected.

    Args:
        labelled_df: Rows with ``text`` and ``lang``. Rows with a null language or no letters are ignored,
            and duplicate rows are all counted. If no usable rows remain, the model has no languages.
        pieces: The fixed vocabulary; see ``lattice.load_pieces``.
        iterations: Number of EM iterations, starting from uniform probabilities.
    """
    texts_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    partial_counts_df = texts_df.mapInArrow(
        _count_words, "lang string, word string, n long"
    )
    word_counts_df = materialize(
        partial_counts_df.groupBy("lang", "word").agg(F.sum("n").alias("n")),
        "word-counts",
    )
    languages = sorted(
        row.lang
        for row in word_counts_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    trie = PieceTrie.of(pieces)
    model = LanguageModel(
        languages, trie, _uniform_log_probabilities(trie, len(languages))
    )
    for _ in range(iterations if languages else 0):
        counts = _compute_expected_counts(word_counts_df, model)
        probabilities = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(
            trie
        )
        model = LanguageModel(languages, trie, np.log(probabilities))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``known_score`` to every document, using only its full text.

    ``lang_pred`` is the most likely trained language, with ties broken by label order, and ``score`` is
    its probability. ``known_score`` is the probability that the text is in any trained language:
    high for a word that two of them share, and low for gibberish and unseen languages.

    A text that is null or has no letters gets ``und`` and scores of 0, as does every text if the model
    has no languages.
    """
    languages = model.languages
    broadcast_model = _broadcast_model(docs, model)

    @F.arrow_udf("lang_pred string, score double, known_score double")
    def predict(texts: pa.Array) -> pa.Array:
        return _deserialize_model(languages, broadcast_model.value).predict(texts)

    # Mark the UDF nondeterministic so that it runs once per row even if a downstream filter uses its result.
    predictions_df = with_passthrough_columns(
        docs, prediction=predict.asNondeterministic()(text_or_empty())
    )
    return restore_passthrough_columns(
        predictions_df.select("*", "prediction.*"), docs, PREDICTION_COLUMNS
    )


def _uniform_log_probabilities(trie: PieceTrie, n_languages: int) -> np.ndarray:
    return np.full((len(trie), n_languages), -np.log(len(trie)))


def _broadcast_model(df: DataFrame, model: LanguageModel) -> Broadcast:
    """Broadcast the model as plain arrays, which executors can deserialize without this package."""
    return df.sparkSession.sparkContext.broadcast(
        (model.trie.steps, model.trie.piece_at, model.log_probabilities)
    )


def _deserialize_model(
    languages: Sequence[str], arrays: Sequence[np.ndarray]
) -> LanguageModel:
    transitions, node_piece_ids, log_probabilities = arrays
    return LanguageModel(
        languages, PieceTrie(transitions, node_piece_ids), log_probabilities
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, BATCH_BYTES):
        for language in batch["lang"].unique():
            terms = Terms.of(
                batch["text"].filter(pc.equal(batch["lang"], language)),
                NON_LETTER_PATTERN,
            )
            counts = np.bincount(terms.ids, minlength=len(terms.vocabulary))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(counts)),
                    "word": terms.vocabulary,
                    "n": counts,
                }
            )


def _compute_expected_counts(
    word_counts_df: DataFrame, model: LanguageModel
) -> np.ndarray:
    languages = model.languages
    broadcast_model = _broadcast_model(word_counts_df, model)

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = _deserialize_model(languages, broadcast_model.value)
        partial_counts = np.zeros_like(local_model.log_probabilities)
        for batch in batches:
            for language in batch["lang"].unique():
                rows = batch.filter(pc.equal(batch["lang"], language))
                lang_index = languages.index(language.as_py())
                log_probabilities = np.ascontiguousarray(
                    local_model.log_probabilities[:, lang_index]
                )
                for chunk in slice_by_size(
                    to_bytes_and_offsets(rows["word"])[1], LATTICE_CELLS
                ):
                    lattice = Lattice.of(rows["word"][chunk], local_model.trie)
                    partial_counts[:, lang_index] += lattice.expected_counts(
                        log_probabilities, rows["n"][chunk].to_numpy()
                    )
        nonzero_indices = np.flatnonzero(partial_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "n": partial_counts.flat[nonzero_indices]}
        )

    totals = (
        word_counts_df.mapInArrow(compute_partition_counts, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_model.destroy()
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts
