"""Running statistics for each cross-section."""

from pyspark.sql import DataFrame, SparkSession

from placekin.operators.cells import filter_scorable
from placekin.operators.standardize import cross_section_stats
from placekin.schema import CROSS_SECTION_KEY
from placekin.sinks.revisions import RevisedTables
from placekin.streaming.runner import run_available_now

STATS_TABLE = "cell_stats"


class RunningStatsJob:
    """Run a stateful aggregation over all scorable rows, including duplicates, and publish each batch's updates.

    There is no watermark because data for any past period may still arrive. The state holds only a few
    numbers per cross-section, regardless of the row count.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.store = RevisedTables(spark, state_dir)

    def run(self, observations: DataFrame) -> None:
        """Update the statistics with new rows from a stream of observations."""
        stats = cross_section_stats(filter_scorable(observations), count_as="n_rows")
        run_available_now(stats, self.store, self._publish, output_mode="update")

    def table(self) -> DataFrame:
        """Return the latest statistics for each cross-section."""
        return self.store.latest_by_key(STATS_TABLE, CROSS_SECTION_KEY)

    def _publish(self, updated_stats: DataFrame, _batch_token: str) -> None:
        # Omit the token: a replayed batch must be re-read to rebuild the state, and rewriting its stats is idempotent.
        self.store.commit({STATS_TABLE: updated_stats})
