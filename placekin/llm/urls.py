"""Allow or block web pages using host and path rules and a URL blocklist.

The blocklist may be too large to broadcast, so a blocked Bloom filter of it is broadcast instead. This
rules out nearly all unlisted pages without a shuffle, and only possible hits are joined to the blocklist.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placekin.llm.frames import with_passthrough_columns, restore_passthrough_columns
from placekin.scratch import materialize

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each of them.
BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
BLOOM_BLOCK_BYTES = 8 * len(BLOOM_WORD_COLUMNS)
# Maximum hash table size for the exact join, and the per-entry overhead on top of the URL itself.
HASH_TABLE_BYTES = 32 << 20
ENTRY_BYTES = 64
TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to the path prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return F.translate(
        _extract_or_empty(url, r"://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return _extract_or_empty(url, r"://[^/?#]*([^?#]*)")


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, default port, ``www.``, fragment, tracking parameters and repeated or
    trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    params = F.split(_extract_or_empty(url, r"://[^?#]*\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(filtered_params), "&"), F.lit(""))
    return F.when(url_host(url) != "", F.concat_ws("?", F.concat(host, path), query))


def build_bloom_filter(listed: DataFrame, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the ``canonical_url`` column, with one row per non-empty block."""
    url = F.col("canonical_url")
    words = (F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(url).items())
    return listed.groupBy(_block(url, n_blocks).alias("block")).agg(*words)


def probe(df: DataFrame, blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Add ``possible_hit``, which is true for every listed ``canonical_url`` and for a few false positives."""
    url = F.col("canonical_url")
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_bit_masks(url).items()
        ),
    )
    probed = df.withColumn("block", _block(url, n_blocks)).join(
        F.broadcast(blocks), "block", "left"
    )
    return probed.select(
        *df.columns,
        F.coalesce(url.isNotNull() & all_bits_set, F.lit(False)).alias("possible_hit"),
    )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict`` to every page.

    The longest matching rule applies, with ties going to the earlier rule. If no rule matches, ``rule``
    is null and the page is blocked if and only if it is on the blocklist. URLs that are null or lack
    ``://`` get an empty host and path and are allowed. In the blocklist, such URLs are ignored, as are
    duplicates. Pages are not deduplicated.

    Args:
        pages: DataFrame with a ``url`` column.
        blocklist: DataFrame with a ``url`` column, which need not be normalized.
        rules: Rules for whole sites or path prefixes. These take precedence over the blocklist.
        bits_per_url: Bloom filter bits per listed URL. 16 gives a false positive rate of about 0.1%.
        max_filter_bytes: Maximum size of the broadcast filter. A blocklist that needs more space gets a
            higher false positive rate, but the exact join still removes all false positives.
    """
    url = F.col("url").cast("string")
    listed = materialize(
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct(),
        "blocklist",
    )
    n_listed, url_bytes = listed.agg(
        F.count("*"), F.sum(F.octet_length("canonical_url"))
    ).first()
    n_blocks = max(
        1,
        math.ceil(
            min(n_listed * bits_per_url / 8, max_filter_bytes) / BLOOM_BLOCK_BYTES
        ),
    )

    parsed = with_passthrough_columns(
        pages, host=url_host(url), path=url_path(url), canonical_url=canonical_url(url)
    )
    probed = probe(parsed, build_bloom_filter(listed, n_blocks), n_blocks)
    lookup = _with_hash_join_hint(
        listed.withColumn("listed", F.lit(True)),
        (url_bytes or 0) + ENTRY_BYTES * n_listed,
    )
    bloom_hits = (
        probed.filter("possible_hit")
        .join(lookup, "canonical_url", "left")
        .fillna({"listed": False})
    )
    bloom_misses = probed.filter(~F.col("possible_hit")).withColumn(
        "listed", F.lit(False)
    )

    matched_rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(
        matched_rule["verdict"], F.when(F.col("listed"), "block").otherwise("allow")
    )
    classified = bloom_hits.unionByName(bloom_misses).withColumns(
        {"rule": matched_rule["name"], "verdict": verdict}
    )
    return restore_passthrough_columns(
        classified,
        pages,
        ["host", "path", "canonical_url", "listed", "rule", "verdict"],
    )


def _extract_or_empty(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _block(url: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), url), F.lit(n_blocks))


def _bloom_bit_masks(url: Column) -> dict[str, Column]:
    """Return a single-bit mask for each word in the block, each selected by six bits of the URL hash."""
    bit_positions = (
        F.shiftrightunsigned(F.xxhash64(url), 6 * index).bitwiseAND(63)
        for index in range(len(BLOOM_WORD_COLUMNS))
    )
    one = F.lit(1).cast("long")
    return {
        word: F.call_function("shiftleft", one, position.cast("int"))
        for word, position in zip(BLOOM_WORD_COLUMNS, bit_positions)
    }


def _with_hash_join_hint(df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join if the hash table fits; otherwise let Spark use a join that can spill."""
    if n_bytes <= HASH_TABLE_BYTES:
        return F.broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint("shuffle_hash") if n_bytes <= HASH_TABLE_BYTES * n_partitions else df


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    matches = (
        F.when(
            rule.fits(host, path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
