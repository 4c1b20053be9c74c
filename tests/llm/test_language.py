"""Test the forward algorithm against brute-force segmentation, and evaluate the model on held-out texts."""

import math
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from placekin.llm.frames import read_table
from placekin.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from placekin.llm.lattice import MAX_RUN_BYTES, Lattice, PieceTrie, load_pieces
from placekin.llm.queries import language_predictions
from tests.llm.corpora import SYLLABLES, make_df, generate_text, with_clashing_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"
PIECES = [b" a", b"ab", b"aba", b"bab", b" abab", "é".encode(), b"bbbb"]
PIECE_IDS = {
    piece: n
    for n, piece in enumerate(
        sorted({*PIECES, *(bytes([byte]) for byte in range(256))})
    )
}
WORDS = ["abab", "a", "ababa", "béab", "bbb"]


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in (end for end in range(1, len(data) + 1) if data[:end] in PIECE_IDS):
        yield from (
            [PIECE_IDS[data[:end]], *rest]
            for rest in enumerate_segmentations(data[end:])
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (None, generate_text(rng, 80, lang), lang)
        for lang in SYLLABLES
        for _ in range(10)
    ]
    edge_case_rows = [
        (1, None, "xx"),
        (2, "123", "yy"),
        (3, generate_text(rng, 9), None),
        rows[0],
    ]
    return train_language_model(
        make_df(spark, rows + edge_case_rows, LABELLED_SCHEMA), load_pieces()
    )


def test_likelihood_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(PIECE_IDS)), 2).T
    actual = Lattice.of(pa.array(WORDS), PieceTrie.of(PIECES)).log_likelihoods(
        np.log(probabilities)
    )
    expected = [
        sum(
            probabilities[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(f" {word}".encode())
        )
        for word in WORDS
    ]
    assert actual == pytest.approx(np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECE_IDS)))
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(len(PIECE_IDS))
    for word, count in zip(WORDS, counts):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for segmentation in segmentations:
            np.add.at(
                expected,
                segmentation,
                count
                * probabilities[segmentation].prod()
                / sum(probabilities[s].prod() for s in segmentations),
            )
    lattice = Lattice.of(pa.array(WORDS), PieceTrie.of(PIECES))
    assert lattice.expected_counts(np.log(probabilities), counts) == pytest.approx(
        expected
    )


def test_scores_every_byte_of_long_word():
    n_bytes = 5 * MAX_RUN_BYTES + 7
    lattice = Lattice.of(pa.array(["z" * n_bytes, "z"]), PieceTrie.of([]))
    actual = lattice.log_likelihoods(np.full((256, 1), -math.log(256)))
    assert actual[:, 0] == pytest.approx(
        [-(n_bytes + 1) * math.log(256), -2 * math.log(256)]
    )


def test_identifies_language_of_unseen_short_texts(model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 100
    predicted = model.predict(
        pa.array([generate_text(rng, 3, lang).title() for lang in labels])
    ).field("lang_pred")
    assert np.mean(np.array(predicted) == labels) > 0.98


def test_gibberish_and_unseen_languages_get_known_label_with_low_score(model):
    # Three synthetic sentences in languages absent from the training data, plus synthetic gibberish.
    texts = [
        "Это совсем другой язык.",
        "これは別の言語です",
        "Tämä on kirjoitettu toisella kielellä",
        "xqzj kvvw " * 9_000,
    ]
    for prediction in model.predict(pa.array(texts)).to_pylist():
        assert prediction["lang_pred"] in SYLLABLES
        assert 0 <= prediction["score"] <= prediction["known_score"] < 0.5


def test_prediction_is_robust_to_names_and_long_random_token(model):
    rng = random.Random(3)
    random_token = "".join(rng.choices(string.ascii_letters, k=5_000))
    (prediction,) = model.predict(
        pa.array([f"{generate_text(rng, 8, 'de')} Иван Xqzj {random_token}"])
    ).to_pylist()
    assert prediction == {
        "lang_pred": "de",
        "score": pytest.approx(1),
        "known_score": pytest.approx(1),
    }


def test_ambiguous_text_has_low_confidence_but_high_known_score(model):
    tied_model = LanguageModel(
        ["a", "b", "c"], model.trie, model.log_probabilities[:, [0, 0, 0]]
    )
    (prediction,) = tied_model.predict(
        pa.array([generate_text(random.Random(4), 20, model.languages[0])])
    ).to_pylist()
    assert prediction == {
        "lang_pred": "a",
        "score": pytest.approx(1 / 3),
        "known_score": pytest.approx(1),
    }


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    mostly_french = f"{generate_text(rng, 50_000)} {generate_text(rng, 150_000, 'fr')}"
    rows = [
        (1, None, "en"),
        (2, "", None),
        (None, "12 !?", "de"),
        (4, mostly_french, "en"),
        *[(5, "Schung", "fr")] * 2,
    ]
    docs = with_clashing_columns(make_df(spark, rows, LABELLED_SCHEMA), "SCORE")
    actual = identify_languages(docs, model).collect()
    assert [row.lang_pred for row in actual] == ["und", "und", "und", "fr", "de", "de"]
    assert [row.score for row in actual] == pytest.approx([0, 0, 0, 1, 1, 1], abs=0.01)
    assert {row.prediction for row in actual} == {"own"}
    assert model.languages == sorted(SYLLABLES)


def test_model_trained_on_empty_data_predicts_undetermined(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    model = train_language_model(empty_df, PIECES)
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(make_df(spark, [(1, "the")]), model).collect() == [
        (1, "the", "und", 0.0, 0.0)
    ]


def test_query_is_accurate_on_held_out_documents(spark, sample_dir):
    rows = (
        language_predictions(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.15 < len(held_out) / len(rows) < 0.35
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.95
