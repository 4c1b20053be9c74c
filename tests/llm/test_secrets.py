"""Tests for secret detection rules, the classifier and its thresholds. All credentials here are fake."""

import hashlib
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placekin.llm.charnet import (
    CharNet,
    Snippet,
    fit_platt_scaling,
    find_recall_threshold,
    sigmoid,
)
from placekin.llm.queries import secret_report
from placekin.llm.secret_labels import (
    LABELLED_FINDING_SCHEMA,
    generate_synthetic_findings,
    build_labelled_findings,
)
from placekin.llm.secrets import (
    find_candidate_spans,
    find_rule_spans,
    scan_secrets,
    prefilter_texts,
    train_secret_model,
)
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_df,
    generate_text,
    with_clashing_columns,
    write_table,
)

FAKE_HEX_KEY = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_KEY = "".join(
    random.Random(0).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(rng, 8)} {rng.randrange(10**15, 10**16)} {generate_text(rng, 8)}",
        )
        for n in range(200)
    ]
    return train_secret_model(
        build_labelled_findings(
            make_df(spark, [*rows, (None, None), (1, f"token={FAKE_HEX_KEY}")])
        )
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        ("PassWord\" :  'madeup1", [("assign", 14, 21)]),
        ("é😀 api_key=abcdef apikey=abcde", [("assign", 11, 17)]),
        ("token=token=abcdef", [("assign", 6, 18)]),
        ("secret=token abcdef, secret:token:abcdef", []),
        ("to\N{KELVIN SIGN}en=abcdef token\t=abcdef", []),
        (f"token={FAKE_HEX_KEY}", [("assign", 6, 38), ("hex", 6, 38)]),
        (
            f"x{FAKE_AWS_ACCESS_KEY}y {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_KEY[:23]}",
            [("access", 1, 21)],
        ),
    ],
)
def test_rules_match_expected_spans(text, expected):
    assert find_rule_spans(text) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "=",
                " ",
                "abcdefabcdef",
                "A",
                "7",
                "/",
                ".",
                FAKE_AWS_ACCESS_KEY,
                "é",
            ]
        )
    ).map("".join)
)
def test_prefilter_keeps_texts_with_rule_matches_or_candidates(text):
    assert list(prefilter_texts(pa.array([text]))) or not (
        find_rule_spans(text) or find_candidate_spans(text)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharNet(
        {
            name: array.astype(float)
            for name, array in CharNet.initial(rng).weights.items()
        }
    )
    snippets = [Snippet("a = ", "Xy3zzzzzzzzz", " é"), Snippet("", "plain", "")]
    labels = np.array([True, False])
    for name, gradient in network.gradients(snippets, labels).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = (
            CharNet(network.weights | {name: network.weights[name] + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            np.logaddexp(0, np.where(labels, -1, 1) * net.logits(snippets)).mean()
            for net in perturbed
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3, abs=1e-14
        )


def test_platt_scaling_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.5 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.5, -1), abs=0.06)


def test_threshold_is_lowered_to_meet_target_recall():
    assert find_recall_threshold(np.arange(1, 100) / 100, 0.95) == 0.05
    assert find_recall_threshold(np.full(99, 0.9), 0.95) == 0.5
    assert find_recall_threshold(np.full(5, 0.9), 0.95) == 0


def test_recall_precision_and_calibration_on_unseen_findings(model):
    *snippet_fields, labels = zip(
        *generate_synthetic_findings([], 3_000, random.Random(99))
    )
    probabilities = model.probabilities(list(map(Snippet, *snippet_fields)))
    labels = np.array(labels)
    assert (probabilities[labels] >= max(model.thresholds)).mean() >= 0.97
    assert (probabilities[~labels] >= min(model.thresholds)).mean() <= 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_model_supplements_rules_and_ignores_non_secrets(spark, model):
    long_text = generate_text(random.Random(1), 300_000)
    rows = [
        (1, f"use ghp_{RANDOM_KEY} to log in"),
        (
            2,
            "call getUserNameFromTable on 2024-03-01-report, order 1234567890123456, INTERNATIONALISATION",
        ),
        (3, f"{long_text} token={FAKE_HEX_KEY}."),
        (
            4,
            f"{'x1' * 5_000}{''.join(random.Random(2).choices(string.ascii_letters + string.digits, k=600))}",
        ),
        *[(None, None)] * 2,
        (6, ""),
    ]
    actual = scan_secrets(
        with_clashing_columns(make_df(spark, rows), "secrets"), model
    ).collect()
    start = len(long_text) + 7
    assert [[finding[:3] for finding in row.secrets] for row in actual] == [
        [("learned", 4, 44)],
        [],
        [("assign", start, start + 33), ("hex", start, start + 32)],
        [("learned", 0, 10_600)],
        [],
        [],
        [],
    ]
    assert [row.redacted for row in actual[:3]] == [
        "use [SECRET] to log in",
        None,
        f"{long_text} token=[SECRET]",
    ]
    assert scan_secrets(make_df(spark, []), model).collect() == []


def test_short_and_punctuated_credentials_are_redacted(spark, model):
    # These passwords and URLs are fake.
    cases = {
        "pwd=Xk29fLq81": "pwd=[SECRET]",
        "postgres://app:Xk2!9fLq81@db": "postgres://app:[SECRET]@db",
        "url=mysql://service:q7@Lm2#x@db/main": "url=mysql://service:[SECRET]@db/main",
        'set {"pass": "r8$Kp;2w"} first': 'set {"pass": "[SECRET]"} first',
        "password=Xk29fL!q81&z, then": "password=[SECRET], then",
        "status: release, version=1.20.300 at https://example.org/index": None,
    }
    scanned_df = scan_secrets(make_df(spark, list(enumerate(cases))), model)
    assert dict(scanned_df.select("text", "redacted").collect()) == cases


def test_end_to_end_recall_and_false_positive_rate(spark, model):
    examples = list(generate_synthetic_findings([], 6_000, random.Random(7)))
    docs_df = make_df(
        spark, [(n, "".join(example[:3])) for n, example in enumerate(examples)]
    )
    findings_by_doc = dict(
        scan_secrets(docs_df, model).select("doc_id", "secrets").collect()
    )
    short_hits = []
    long_hits = []
    false_positives = []
    for n, (prefix, value, _, is_secret) in enumerate(examples):
        redacted_offsets = {
            offset
            for finding in findings_by_doc[n]
            for offset in range(finding.start, finding.end)
        }
        is_redacted = [
            offset in redacted_offsets
            for offset, char in enumerate(value, len(prefix))
            if char.isalnum()
        ]
        if is_secret:
            (short_hits if len(value) < 16 else long_hits).append(all(is_redacted))
        elif not find_rule_spans(value):
            false_positives.append(any(is_redacted))
    assert np.mean(short_hits) >= 0.97
    assert np.mean(long_hits) >= 0.97
    assert np.mean(false_positives) <= 0.02


def test_training_requires_both_classes(spark):
    with pytest.raises(ValueError, match="too few labelled findings"):
        train_secret_model(
            make_df(
                spark,
                [("", FAKE_HEX_KEY, None, True), (None, None, None, None)],
                LABELLED_FINDING_SCHEMA,
            )
        )


def test_report_digest_covers_only_rule_findings(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "documents",
        [(1, f"token={FAKE_HEX_KEY} {FAKE_AWS_ACCESS_KEY} sk-{RANDOM_KEY}"), (2, None)],
        TEXT_SCHEMA,
    )
    rule_spans = "assign:0:38,hex:6:38,access:39:59"
    assert sorted(secret_report(spark, data_dir).collect()) == [
        (
            1,
            1,
            1,
            1,
            hashlib.sha256(rule_spans.encode()).hexdigest(),
            f"{rule_spans},learned:60:99",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "", 0),
    ]


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    data_dir = write_table(
        tmp_path,
        "documents",
        [(1, f"é😀 {FAKE_HEX_KEY}api_key' : '{FAKE_AWS_ACCESS_KEY}' token=short")],
        TEXT_SCHEMA,
    )
    (report,) = secret_report(spark, data_dir).collect()
    rule_spans = ["hex:3:36", "assign:35:67", "access:47:67"]
    assert [
        span for span in report.spans.split(",") if not span.startswith("learned")
    ] == rule_spans
    assert report[1:5] == (
        1,
        1,
        1,
        hashlib.sha256(",".join(rule_spans).encode()).hexdigest(),
    )
