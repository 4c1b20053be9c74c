"""Detect and redact credentials in documents using regex rules and a character-level neural network.

Rule matches are always reported. The network also scores every *candidate* in its context. A candidate
is any long run of token characters that is not a plain word, or any value of at least six characters
that follows ``=`` or ``:`` or appears in the userinfo part of a URL.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from placekin.llm.charnet import (
    CharNet,
    Snippet,
    fit_platt_scaling,
    find_recall_threshold,
    sigmoid,
)
from placekin.llm.frames import (
    bounded_sample,
    with_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)

# Maps each rule kind to (pattern, minimum secret length). The pattern's last group captures the secret.
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "learned"
SECRET_KINDS = [*RULES, LEARNED_KIND]
# At least twelve token characters, containing a digit or an uppercase letter after the first character.
CANDIDATE_PATTERN = re.compile(
    r"(?<![\w+/-])(?=[\w+/-]{12})(?=\d|.[a-z_+/-]*+[A-Z\d])[\w+/-]+(?:\.[\w+/-]{8,})*={0,2}",
    re.ASCII,
)
MIN_VALUE_CHARS = 6
URL_USERINFO_PATTERN = re.compile(r"://([^\s/:]*)(?::([^\s/]*))?@")
# The value after a separator, quoted or up to the next whitespace. URLs are scored by component instead.
VALUE_PREFIX_PATTERN = (
    r"""(?<=[:=])(?!(?<=:)//)[\x20\t]*+(?!["']?[a-z][a-z0-9+:]{0,30}://)"""
)
VALUE_PATTERN = re.compile(
    VALUE_PREFIX_PATTERN + r"""(?:"([^\s"]*+)"|'([^\s']*+)'|["']?(\S+))"""
)
# Like VALUE_PATTERN, but for individual fields when the value is itself a list of key-value pairs.
FIELD_PATTERN = re.compile(
    VALUE_PREFIX_PATTERN
    + r"""(?:"([^\s"]*+)"|'([^\s']*+)'|([^\s:=&;,"']++=*+)(?![\w:]))"""
)
TRAILING_PUNCTUATION = ".,;)]}\"'"
# Cheap linear-time check that matches every text containing a finding or a candidate.
PREFILTER_PATTERN = r"[:=]|AKIA|[0-9a-f]{24}|[\w+/-][A-Z\d]|\d[\w+/-]"
AFTER_SEPARATOR_PATTERN = re.compile(r"""[:=]\x20*["']?\Z""")
CONTEXT_CHARS = 24
# Longer candidates are scored in chunks of at most this length, and the highest score is used.
CHUNK_CHARS = 256
REDACTION_PLACEHOLDER = "[SECRET]"
FINDING_SCHEMA = "struct<kind: string, start: bigint, end: bigint, probability: double, match_start: bigint>"
SCAN_SCHEMA = f"secrets array<{FINDING_SCHEMA}>, redacted string"


def find_rule_matches(text: str) -> list[tuple[str, re.Match]]:
    """Return ``(kind, match)`` for each rule's leftmost non-overlapping matches whose secret is long enough."""
    return [
        (kind, match)
        for kind, (pattern, min_length) in RULES.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def find_rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for the secret in each match from :func:`find_rule_matches`."""
    return [
        (kind, *match.span(match.lastindex)) for kind, match in find_rule_matches(text)
    ]


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the sorted ``(start, end)`` spans for the network to score. Spans may be nested."""
    userinfo_matches = list(URL_USERINFO_PATTERN.finditer(text))
    value_spans = {match.span(group) for match in userinfo_matches for group in (1, 2)}
    password_starts = {match.start(2) for match in userinfo_matches}
    for match in chain(VALUE_PATTERN.finditer(text), FIELD_PATTERN.finditer(text)):
        start, end = match.span(match.lastindex)
        if (
            match[3]
            and (length := len(match[3].rstrip(TRAILING_PUNCTUATION)))
            >= MIN_VALUE_CHARS
        ):
            end = start + length
        if start not in password_starts:
            value_spans.add((start, end))
    token_spans = {match.span() for match in CANDIDATE_PATTERN.finditer(text)}
    return sorted(
        token_spans
        | {(start, end) for start, end in value_spans if end - start >= MIN_VALUE_CHARS}
    )


def extract_snippets(text: str, start: int, end: int) -> list[Snippet]:
    """Split a span into evenly sized chunks, each with its surrounding context, as input for the network."""
    bounds = (
        np.linspace(start, end, -(-(end - start) // CHUNK_CHARS) + 1)
        .astype(int)
        .tolist()
    )
    return [
        Snippet(
            text[max(0, left - CONTEXT_CHARS) : left],
            text[left:right],
            text[right : right + CONTEXT_CHARS],
        )
        for left, right in zip(bounds, bounds[1:])
    ]


def prefilter_texts(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for every text that may contain a finding or a candidate."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts.fill_null(""), PREFILTER_PATTERN)
    ).to_pylist():
        yield index, texts[index].as_py()


@dataclass(frozen=True)
class SecretModel:
    """A calibrated secret classifier.

    Attributes:
        network: Outputs one logit per snippet.
        slope, intercept: Platt scaling parameters that convert a logit to calibrated log-odds.
        thresholds: Minimum probability to report, for a long token in free text, a long token after
            ``=`` or ``:``, and a short or punctuated value. They are tuned separately so that high
            recall in one category cannot mask low recall in another.
    """

    network: CharNet
    slope: float
    intercept: float
    thresholds: tuple[float, float, float]

    def probabilities(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return the probability that each snippet's value is a secret."""
        return sigmoid(self.slope * self.network.logits(snippets) + self.intercept)

    def findings(self, text: str) -> list[tuple[str, int, int, float, int]]:
        """Return a :data:`FINDING_SCHEMA` tuple for each secret in ``text``, sorted by start and then kind."""
        match_starts = {
            (kind, *match.span(match.lastindex)): match.start()
            for kind, match in find_rule_matches(text)
        }
        rule_spans = list(match_starts)
        rule_mask = np.zeros(len(text), bool)
        for _, start, end in rule_spans:
            rule_mask[start:end] = True
        spans = rule_spans + [
            (LEARNED_KIND, start, end)
            for start, end in find_candidate_spans(text)
            if not rule_mask[start:end].all()
        ]

        probabilities = np.zeros(len(spans))
        indexed_snippets = (
            (i, snippet)
            for i, (_, start, end) in enumerate(spans)
            for snippet in extract_snippets(text, start, end)
        )
        for batch in batched(indexed_snippets, 1024):
            span_indices, snippets = zip(*batch)
            np.maximum.at(
                probabilities, list(span_indices), self.probabilities(snippets)
            )
        findings = [
            (
                kind,
                start,
                end,
                float(probability),
                match_starts.get((kind, start, end), start),
            )
            for (kind, start, end), probability in zip(spans, probabilities)
            if kind != LEARNED_KIND
            or probability >= self.thresholds[_get_threshold_index(text, start, end)]
        ]
        return sorted(
            findings, key=lambda finding: (finding[1], SECRET_KINDS.index(finding[0]))
        )


def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.97,
    max_examples: int = 16_000,
    n_steps: int = 500,
) -> SecretModel:
    """Train the network on labelled findings, then calibrate it and tune its thresholds on a 25% holdout set.

    Args:
        findings: Rows with the strings ``before``, ``value`` and ``after`` and the boolean ``is_secret``.
            Duplicates and rows missing a value or label are dropped. Both labels must be present.
        min_recall: Minimum recall each threshold must achieve on secrets like those in the holdout set.
        max_examples: Maximum number of findings to use, sampled by hash.
        n_steps: Number of gradient steps.
    """
    before, value, after = (text_or_empty(name) for name in Snippet._fields)
    examples = findings.select(
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        F.left(value, F.lit(CHUNK_CHARS)).alias("value"),
        F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
        F.col("is_secret").cast("boolean").alias("is_secret"),
    )
    valid_examples = examples.dropna().where(F.col("value") != "").distinct()
    # Split by value so the same secret cannot leak from the training set into the holdout set.
    sampled = bounded_sample(valid_examples, valid_examples.columns, max_examples)
    rows = sampled.withColumn("fold", F.pmod(F.xxhash64("value"), F.lit(4))).collect()
    (train_snippets, train_labels), (holdout_snippets, holdout_labels) = (
        _select_split(rows, is_holdout) for is_holdout in (False, True)
    )

    network = CharNet.train(train_snippets, train_labels, n_steps)
    logits = network.logits(holdout_snippets)
    slope, intercept = fit_platt_scaling(logits, holdout_labels)
    probabilities = sigmoid(slope * logits + intercept)
    categories = np.array(
        [
            _get_threshold_index(
                prefix + candidate, len(prefix), len(prefix + candidate)
            )
            for prefix, candidate, _ in holdout_snippets
        ]
    )
    free_text_threshold, assignment_threshold, short_threshold = (
        find_recall_threshold(
            probabilities[holdout_labels & (categories == i)], min_recall
        )
        for i in range(3)
    )
    return SecretModel(
        network,
        slope,
        intercept,
        (free_text_threshold, assignment_threshold, short_threshold),
    )


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``secrets`` and ``redacted`` columns to every document.

    ``secrets`` lists the ``kind``, ``start``, ``end`` (in code points, exclusive) and ``probability`` of
    each finding, sorted by start and then in ``SECRET_KINDS`` order; findings of different kinds may overlap.
    ``match_start`` is the start of the full match, which for an assignment is the name rather than the value.
    ``redacted`` is the text with each run of overlapping or adjacent findings replaced by ``[SECRET]``, or null
    if there are no findings. A null text has no findings. Rows are scanned independently, without a shuffle.
    """
    scan_type = to_arrow_type(StructType.fromDDL(SCAN_SCHEMA))

    @F.arrow_udf(SCAN_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        results = [([], None)] * len(texts)
        for index, text in prefilter_texts(texts):
            if findings := model.findings(text):
                results[index] = findings, _redact(
                    text, (finding[1:3] for finding in findings)
                )
        return pa.array(results, scan_type)

    # Mark the UDF nondeterministic so it runs once per row even if a later filter uses its result.
    scanned = with_passthrough_columns(
        docs, scan=scan.asNondeterministic()(text_or_empty())
    )
    return restore_passthrough_columns(
        scanned.select("*", "scan.*"), docs, ["secrets", "redacted"]
    )


def _get_threshold_index(text: str, start: int, end: int) -> int:
    if not CANDIDATE_PATTERN.fullmatch(text[start:end]):
        return 2
    return (
        1
        if AFTER_SEPARATOR_PATTERN.search(text, max(0, start - CONTEXT_CHARS), start)
        else 0
    )


def _select_split(rows: Sequence, is_holdout: bool) -> tuple[list[Snippet], np.ndarray]:
    split_rows = [row for row in rows if (row.fold == 0) == is_holdout]
    labels = np.array([row.is_secret for row in split_rows], bool)
    if labels.all() or not labels.any():
        raise ValueError(
            "too few labelled findings: training and calibration each need secrets and harmless values"
        )
    return [Snippet(row.before, row.value, row.after) for row in split_rows], labels


def _redact(text: str, spans: Iterable[tuple[int, int]]) -> str:
    parts, last_end = [], -1
    for start, end in spans:
        if start > last_end:
            parts += [text[max(last_end, 0) : start], REDACTION_PLACEHOLDER]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
