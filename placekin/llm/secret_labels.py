"""Build training data for secret detection from a corpus with no manually reviewed findings.

The rules provide weak labels for the corpus: rule matches are secrets, and all other candidates are
assumed benign. Those labels alone would only teach the network to reproduce the rules, so synthetic
credentials in publicly documented formats and hard negatives are inserted into contexts from the same
corpus. Short passwords and the benign config values they resemble are added the same way.
"""

import random
import string
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placekin.llm.frames import bounded_sample, text_or_empty
from placekin.llm.secrets import (
    MIN_VALUE_CHARS,
    find_candidate_spans,
    find_rule_spans,
    prefilter_texts,
    extract_snippets,
)
from placekin.scratch import materialize

LABELLED_FINDING_SCHEMA = "before string, value string, after string, is_secret boolean"
LABELLED_FINDING_ARROW_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

ALPHANUMERIC = string.ascii_letters + string.digits
UPPERCASE_ALPHANUMERIC = string.ascii_uppercase + string.digits
# (prefix, alphabet, min length, max length) for common access tokens and unprefixed random keys.
TOKEN_FORMATS = [
    ("ghp_", ALPHANUMERIC, 36, 36),
    ("glpat-", ALPHANUMERIC + "-_", 20, 20),
    ("sk_live_", ALPHANUMERIC, 24, 48),
    ("sk-", ALPHANUMERIC, 32, 48),
    ("xoxb-", ALPHANUMERIC + "-", 32, 50),
    ("AIza", ALPHANUMERIC + "-_", 35, 35),
    ("ASIA", UPPERCASE_ALPHANUMERIC, 16, 16),
    ("eyJ", ALPHANUMERIC + "-_", 60, 140),
    ("", ALPHANUMERIC, 16, 48),
    ("", ALPHANUMERIC + "+/", 24, 88),
    ("", string.ascii_lowercase + string.digits, 24, 48),
    ("", "0123456789ABCDEF", 32, 64),
]
# Templates for the text around a value; ``{}`` is the value placeholder.
NEUTRAL_TEMPLATES = ["{}", "{}", "{}", "{}.", '"{}"', "({})", "value: {}", 'x = "{}"']
SECRET_TEMPLATES = [
    "Bearer {}",
    "key={}",
    "auth: {}",
    'credential = "{}"',
    '"private_key": "{}"',
    "pwd={}",
]
BENIGN_TEMPLATES = [
    "id={}",
    "name: {}",
    'path = "{}"',
    '"type": "{}"',
    "https://example.org/{}",
    "{}@example.org",
]
# Short values are only candidates when they appear in an assignment or a URL.
PASSWORD_ALPHABETS = [
    ALPHANUMERIC,
    ALPHANUMERIC + "!#$%&*+-.?@^_~;,=:",
    string.ascii_lowercase + string.digits,
]
PASSWORD_FIELD_NAMES = (
    "pwd pwd pw pass db_pass password passphrase secret auth key credential".split()
)
ASSIGNMENT_TEMPLATES = [
    "{name}={{}}",
    "{name}={{}}",
    "{name}: {{}}",
    '{name} = "{{}}"',
    '"{name}": "{{}}",',
    "a=1;{name}={{}};",
]
URL_SCHEMES = ["postgres", "mysql", "redis", "amqp", "mongodb", "ftp", "https"]
# Common words from code and documentation, used to build benign identifiers.
CODE_WORDS = """get set user name file path data value index config server client request response handler manager
    service test build release version table column report image page item list count total error message update
    create delete default public private static main source target input output string number object model""".split()


def build_labelled_findings(
    docs: DataFrame,
    max_per_label: int = 2_000,
    n_synthetic: int = 12_000,
    seed: int = 0,
) -> DataFrame:
    """Build a deterministic training set for ``train_secret_model``.

    Args:
        docs: Rows with a ``text`` column. If empty, only synthetic findings are returned.
        max_per_label: Maximum number of examples per label (secret or benign) to sample from the corpus.
        n_synthetic: Number of synthetic findings, half of which are secrets.
        seed: Random seed for the synthetic findings.
    """
    texts = docs.select(text_or_empty().alias("text"))
    rule_labelled = materialize(
        texts.mapInArrow(_label_by_rules, LABELLED_FINDING_SCHEMA).distinct(),
        "ruled-findings",
    )
    positives, negatives = (
        bounded_sample(
            rule_labelled.filter(F.col("is_secret") == label),
            rule_labelled.columns,
            max_per_label,
        ).collect()
        for label in (True, False)
    )
    contexts = [(row.before, row.after) for row in negatives]
    findings = [
        *map(tuple, positives + negatives),
        *generate_synthetic_findings(contexts, n_synthetic, random.Random(seed)),
    ]
    return docs.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(findings, LABELLED_FINDING_ARROW_TYPE))
    )


def generate_synthetic_findings(
    contexts: Sequence[tuple[str, str]], count: int, rng: random.Random
) -> Iterator[tuple[str, str, str, bool]]:
    """Yield alternating random credentials and hard negatives, surrounded by a given context or filler words."""
    context_words = {word for context in contexts for word in " ".join(context).split()}
    vocabularies = [
        CODE_WORDS,
        sorted(word for word in context_words if word.isascii() and word.isalpha())
        or CODE_WORDS,
    ]
    for i in range(count):
        is_secret = i % 2 == 0
        if i % 6 < 2:
            value, template = (
                _generate_password(rng)
                if is_secret
                else _generate_benign_setting(rng, rng.choice(vocabularies))
            )
        else:
            value = (
                _generate_credential(rng)
                if is_secret
                else _generate_hard_negative(rng, rng.choice(vocabularies))
            )
            templates = rng.choice(
                [
                    NEUTRAL_TEMPLATES,
                    NEUTRAL_TEMPLATES,
                    SECRET_TEMPLATES if is_secret else BENIGN_TEMPLATES,
                ]
            )
            template = rng.choice(templates)
        prefix, suffix = template.split("{}")
        filler = (
            " ".join(rng.choices(CODE_WORDS, k=rng.randrange(6))) for _ in range(2)
        )
        before, after = (
            rng.choice(contexts) if contexts and rng.random() < 0.7 else filler
        )
        yield f"{before.rstrip()} {prefix}".lstrip(), value, f"{suffix} {after.lstrip()}".rstrip(), is_secret


def _generate_credential(rng: random.Random) -> str:
    prefix, alphabet, min_length, max_length = rng.choice(TOKEN_FORMATS)
    return prefix + "".join(
        rng.choices(alphabet, k=rng.randint(min_length, max_length))
    )


def _generate_password(rng: random.Random) -> tuple[str, str]:
    """Return a short or punctuated password and its template."""
    value = "".join(
        rng.choices(rng.choice(PASSWORD_ALPHABETS), k=rng.randint(MIN_VALUE_CHARS, 16))
    )
    word, user, host = rng.choices(CODE_WORDS, k=3)
    if rng.random() < 0.15:
        value = f"{rng.choice([word, word.capitalize()])}{rng.randint(100, 9999)}{rng.choice(['', '!', '#'])}"
    if rng.random() < 0.25:
        return value, f"{rng.choice(URL_SCHEMES)}://{user}:{{}}@{host}"
    return value, _generate_assignment_template(rng, rng.choice(PASSWORD_FIELD_NAMES))


def _generate_benign_setting(
    rng: random.Random, vocabulary: Sequence[str]
) -> tuple[str, str]:
    """Return a short or punctuated benign value and its template."""
    (first, second), number = rng.choices(vocabulary, k=2), rng.randrange(100)
    word = first if len(first) >= MIN_VALUE_CHARS else first + second
    if rng.random() < 0.1:
        return (
            word,
            f"{rng.choice(URL_SCHEMES)}://{{}}{rng.choice(['', ':' + _generate_password(rng)[0]])}@{second}",
        )
    variants = [
        word,
        word.capitalize() + rng.choice(["", "!", "?"]),
        word.upper(),
        first + rng.choice("_-./") + second,
        f"{first}@{second}.org",
        f"/{first}/{second}.txt",
        f"{number}&{first}={second}",
        f"{first}({second}",
        f"{rng.randrange(20)}.{number}.{rng.randrange(100, 999)}",
        f"{rng.randrange(24):02}:{rng.randrange(60):02}:{rng.randrange(60):02}",
        f"{rng.randrange(1000, 9999)}/{first}",
        str(rng.randrange(10**5, 10**9)),
    ]
    value = rng.choice(variants)
    if rng.random() < 0.2:
        name = rng.choice([second, second.upper(), second.capitalize()])
        value = f"{rng.choice([number % 10, first])}{rng.choice(';&,')}{name}={value}"
    return value, _generate_assignment_template(rng, rng.choice(vocabulary))


def _generate_assignment_template(rng: random.Random, name: str) -> str:
    return rng.choice(ASSIGNMENT_TEMPLATES).format(
        name=rng.choice([name, name, name.upper(), name.capitalize()])
    )


def _generate_hard_negative(rng: random.Random, vocabulary: Sequence[str]) -> str:
    words = rng.choices(vocabulary, k=rng.randint(2, 6))
    number = str(rng.randrange(10 ** rng.randint(1, 5)))
    date = f"{rng.randint(1990, 2030)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    variants = [
        "".join(word.capitalize() for word in words),
        words[0]
        + "".join(word.capitalize() for word in words[1:])
        + rng.choice(["", number]),
        rng.choice(["_", ""]).join(words).upper(),
        rng.choice(["_", "-", "/", ""]).join([*words, number]),
        "/".join([words[0], number, *words[1:]]),
        f"{date}{rng.choice(['T12', '-', '_'])}{rng.choice([words[0], number])}",
        "".join(rng.choices(string.digits, k=rng.randint(12, 22))),
        "-".join(
            "".join(rng.choices(string.digits, k=rng.randint(3, 4))) for _ in range(4)
        ),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        rng.choice(["X", "0", "A", "ab1", "1234"]) * rng.randint(12, 24),
    ]
    return rng.choice(variants)


def _label_by_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, text in prefilter_texts(batch["text"]):
            span_labels = {
                (start, end): True for _, start, end in find_rule_spans(text)
            }
            rule_mask = bytearray(len(text))
            for start, end in span_labels:
                rule_mask[start:end] = b"\1" * (end - start)
            span_labels |= {
                (start, end): False
                for start, end in find_candidate_spans(text)
                if not any(rule_mask[start:end])
            }
            rows += [
                (*snippet, label)
                for span, label in span_labels.items()
                for snippet in extract_snippets(text, *span)
            ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, LABELLED_FINDING_ARROW_TYPE)
        )
