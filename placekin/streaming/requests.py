"""Answer the front end's requests for similar places."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placekin.functions.text import all_non_empty
from placekin.joins import lookup_join
from placekin.operators.peers import collect_by_peer_rank, peer_rank
from placekin.options import PEER_COUNT
from placekin.schema import PAIR_KEY, INDICATOR_LOCALE_KEY
from placekin.scratch import materialize
from placekin.sinks.revisions import RevisedTables
from placekin.streaming.runner import run_available_now

ANSWERS_TABLE = "answers"


def answer_requests(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return a ``status`` and the top ``peer_count`` peers with their scores for each request.

    Most requests repeat a few lookups, so each distinct lookup is computed once. Collected peer lists
    are capped at the largest ``peer_count`` requested for that indicator and locale.
    """
    lookup_key = [*INDICATOR_LOCALE_KEY, "peer_count"]
    is_valid = all_non_empty(*INDICATOR_LOCALE_KEY) & (F.col("peer_count") >= 1)
    requests = requests.fillna({"peer_count": PEER_COUNT})
    distinct_lookups = requests.filter(is_valid).select(lookup_key).distinct()
    max_peer_counts = distinct_lookups.groupBy(INDICATOR_LOCALE_KEY).agg(
        F.max("peer_count").alias("longest")
    )
    requested_scores = scores.select(*PAIR_KEY, "weighted_distance").join(
        max_peer_counts, INDICATOR_LOCALE_KEY
    )
    ranked_scores = requested_scores.withColumn(
        "peer_rank", F.when(peer_rank() <= F.col("longest"), peer_rank())
    )
    peer_lists = ranked_scores.groupBy(INDICATOR_LOCALE_KEY).agg(
        collect_by_peer_rank("comp_locale", "weighted_distance").alias("peers")
    )
    top_peers = F.slice("peers", 1, F.least("peer_count", F.size("peers")))
    answers = distinct_lookups.join(peer_lists, INDICATOR_LOCALE_KEY).withColumn(
        "peers", top_peers
    )
    return lookup_join(requests, answers, lookup_key).select(
        "request_id",
        F.when(~is_valid, "invalid")
        .when(F.isnull("peers"), "unknown")
        .otherwise("ok")
        .alias("status"),
        F.coalesce("peers.comp_locale", F.array().cast("array<string>")).alias(
            "peer_locales"
        ),
        F.coalesce("peers.weighted_distance", F.array().cast("array<double>")).alias(
            "peer_scores"
        ),
    )


class PeerRequestJob:
    """Answer each request exactly once from stored ``scores``, even if it is redelivered or arrives late.

    Duplicates can arrive arbitrarily late, so no watermark could bound the state of streaming
    deduplication. Requests are deduplicated with an anti join against the answers table instead.
    """

    def __init__(self, spark: SparkSession, state_dir: str, scores: DataFrame) -> None:
        self.store = RevisedTables(spark, state_dir)
        self.scores = scores

    def run(self, requests: DataFrame) -> None:
        """Process new requests from the stream."""
        run_available_now(requests, self.store, self._answer)

    def answers(self) -> DataFrame:
        """Return all committed answers."""
        return self.store.appended(ANSWERS_TABLE)

    def _answer(self, batch_df: DataFrame, batch_token: str) -> None:
        pending_requests = batch_df.select(
            "request_id", *INDICATOR_LOCALE_KEY, "peer_count"
        ).distinct()
        if self.store.revisions():
            pending_requests = pending_requests.join(
                self.answers(), "request_id", "left_anti"
            )
        self.store.commit(
            {
                ANSWERS_TABLE: answer_requests(
                    materialize(pending_requests, "requests"), self.scores
                )
            },
            batch_token,
        )
