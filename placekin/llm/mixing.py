"""Mix sources into one training order whose composition changes as training proceeds.

Each source has a piecewise-linear *schedule*: its weights at evenly spaced time points (knots) from the
start of training to the end. The integral of the schedule sets the source's target word count, and its
cumulative integral gives the demand in words over time. Each source's documents are read in the same
pseudo-random order every epoch, so inverting the cumulative demand gives each document's scheduled time.
"""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placekin.functions.numbers import is_finite
from placekin.joins import lookup_join
from placekin.llm.frames import (
    WORD_PATTERN,
    with_passthrough_columns,
    restore_passthrough_columns,
    text_or_empty,
)
from placekin.scratch import materialize

ADDED_COLUMNS = ["size", "source_size", "target", "n_copies", "epoch", "position"]
SOURCE = ["source_key"]
BUCKET = ["source_key", "bucket"]
# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
ROW_BITS = 33


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with null last."""
    sources_df = (
        docs.select(F.col("source").cast("string")).distinct().orderBy(_source_key())
    )
    numbered_df = materialize(
        sources_df.withColumn("number", F.monotonically_increasing_id()), "sources"
    )
    with_partition_df = numbered_df.withColumn("part", F.shiftright("number", ROW_BITS))
    partition_stats_df = with_partition_df.groupBy("part").agg(
        F.count("*").alias("n_sources"), F.max("number").alias("last_number")
    )
    offsets_df = partition_stats_df.withColumn(
        "shift",
        F.sum("n_sources").over(Window.orderBy("part")) - 1 - F.col("last_number"),
    )
    schedule_index = ((F.col("number") + F.col("shift")) % len(schedules)).cast("int")
    weights = F.get(
        F.lit([[float(weight) for weight in schedule] for schedule in schedules]),
        schedule_index,
    )
    return lookup_join(with_partition_df, offsets_df, ["part"]).select(
        "source", weights.alias("weights")
    )


def compute_water_filling_level(sources_df: DataFrame, budget: float) -> float:
    """Compute the allocation per unit of ``weight`` that uses up ``budget`` without any source exceeding its ``cap``.

    Each iteration caps the sources that are saturated at the current level and redistributes their excess.
    """
    level = 0.0
    while True:
        is_capped = F.col("cap") <= level * F.col("weight")
        agg_exprs = F.sum(F.when(is_capped, F.col("cap")).otherwise(0)), F.sum(
            F.when(~is_capped, F.col("weight"))
        )
        capped_total, uncapped_weight = (
            sources_df.filter(F.col("weight") > 0).agg(*agg_exprs).first()
        )
        if (
            not uncapped_weight
            or (next_level := (budget - capped_total) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def build_curriculum(
    docs: DataFrame,
    schedules_df: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    keep_unused: bool = False,
    bucket_rows: int = 2_000,
) -> DataFrame:
    """Return the documents in training order, with one row per copy, globally sorted by ``position``.

    Adds ``size`` (word count), ``source_size`` and ``target`` (the source's available and target word
    counts), ``n_copies`` (copies of the document in the mix), ``epoch`` (zero-based) and ``position``
    (words scheduled across all sources before the midpoint of this copy). Each source's sampled word
    count is within half a document of its target.

    A null source is treated as its own source. Documents without words and sources without a schedule
    are not used. Duplicate rows are separate documents. The order depends only on IDs, texts and the
    seed, so it is deterministic; ties in position are broken by source.

    Args:
        docs: Rows with ``doc_id``, ``text`` and ``source``.
        schedules_df: One row per ``source`` with its ``weights`` array. All arrays must have the same
            length, except that a single weight defines a constant schedule.
        budget_fraction: Size of the mix as a fraction of the total word count.
        max_epochs: Maximum copies of a document. A source's shortfall is redistributed to the others.
        seed: Seed for the document order within each source.
        keep_unused: Also return each unused document once, at the end, with a null epoch and position.
        bucket_rows: Target documents per window partition for the cumulative sum. Does not affect the result.
    """
    sized_df = with_passthrough_columns(
        docs,
        source_key=_source_key(),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        draw=F.xxhash64(F.lit(seed), "doc_id", "text"),
    )
    bucketed_df = _assign_range_buckets(sized_df, bucket_rows)
    bucket_sizes_df = materialize(
        bucketed_df.groupBy(BUCKET).agg(F.sum("size").alias("size")), "mix-buckets"
    )
    targets_df, total_rates = _plan_source_targets(
        bucket_sizes_df, schedules_df, budget_fraction, max_epochs
    )
    bucket_starts_df = bucket_sizes_df.select(
        *BUCKET,
        (_cumulative_size(SOURCE, "bucket") - F.col("size")).alias("bucket_start"),
    )
    bucket_plan_df = materialize(
        lookup_join(bucket_starts_df, targets_df, SOURCE), "mix-plan"
    )

    # A document's midpoint is the number of words before it in its source plus half its own word count.
    midpoint = (
        F.col("bucket_start") + _cumulative_size(BUCKET, "draw") - F.col("size") / 2
    )
    copies_df = _explode_epochs(
        bucketed_df.join(bucket_plan_df, BUCKET).withColumn("middle", midpoint),
        max_epochs,
        keep_unused,
    )
    word_offset = F.col("epoch") * F.col("source_size") + F.col("middle")
    scheduled_df = copies_df.withColumn(
        "moment",
        _time_at_demand(word_offset, F.col("rates"), F.col("demand"), len(total_rates)),
    )
    positioned_df = scheduled_df.withColumn(
        "position", _demand_at_time(F.col("moment"), total_rates)
    )
    return restore_passthrough_columns(
        positioned_df.orderBy(F.asc_nulls_last("position"), *SOURCE, "draw"),
        docs,
        ADDED_COLUMNS,
    )


def _source_key() -> Column:
    """Return a non-null string key for the source that sorts null sources last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("null")
    )


def _assign_range_buckets(sized_df: DataFrame, bucket_rows: int) -> DataFrame:
    """Bucket each source by ranges of the ``draw`` hash, so that no window partition spans a large source."""
    bucket_counts_df = sized_df.groupBy(SOURCE).agg(
        F.ceil(F.count("*") / bucket_rows).alias("n_buckets")
    )
    joined_df = lookup_join(
        sized_df, materialize(bucket_counts_df, "sources"), SOURCE, "inner"
    )
    return joined_df.withColumn(
        "bucket", F.floor((F.col("draw") / 2.0**64 + 0.5) * F.col("n_buckets"))
    )


def _cumulative_size(partition_by: Sequence[str], order_by: str) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window)


def _validate_schedules(schedules_df: DataFrame) -> tuple[DataFrame, int]:
    """Validate the schedules and return them keyed by source, along with the number of knots."""
    weights = F.col("weights").cast("array<double>")
    keyed_df = materialize(
        schedules_df.select(_source_key().alias(*SOURCE), weights.alias("weights")),
        "schedules",
    )
    is_valid = F.forall(
        weights, lambda weight: is_finite(weight) & (weight >= 0)
    ).eqNullSafe(True)
    n_duplicates = F.count("*") - F.count_distinct(*SOURCE)
    lengths, n_invalid = keyed_df.agg(
        F.collect_set(F.size(weights)), F.count_if(~is_valid) + n_duplicates
    ).first()
    n_knots = max([2, *lengths])
    if n_invalid or set(lengths) - {1, n_knots}:
        raise ValueError(
            f"a source needs a single schedule of one weight or {n_knots}, finite and not negative"
        )
    return keyed_df, n_knots


def _plan_source_targets(
    bucket_sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget_fraction: float,
    max_epochs: int,
) -> tuple[DataFrame, list]:
    """Return each source's ``target`` and per-knot ``rates`` and cumulative ``demand`` in words, plus the total rates."""
    schedules_df, n_knots = _validate_schedules(schedules_df)
    weights = [
        F.coalesce(F.get("weights", knot), F.get("weights", 0), F.lit(0.0))
        for knot in range(n_knots)
    ]
    source_sizes_df = (
        bucket_sizes_df.groupBy(SOURCE)
        .agg(F.sum("size").alias("source_size"))
        .join(schedules_df, SOURCE, "left")
    )
    allocation_columns = {
        "weight": _cumulative_integral(weights)[-1],
        "cap": max_epochs * F.col("source_size"),
    }
    sources_df = materialize(source_sizes_df.withColumns(allocation_columns), "sources")

    level = compute_water_filling_level(
        sources_df,
        budget_fraction * (sources_df.agg(F.sum("source_size")).first()[0] or 0),
    )
    target = F.least("cap", level * F.col("weight"))
    rates = [
        weight * F.coalesce(F.try_divide(target, "weight"), F.lit(0.0))
        for weight in weights
    ]
    curve_columns = F.array(rates).alias("rates"), F.array(
        _cumulative_integral(rates)
    ).alias("demand")
    total_rates = [total or 0.0 for total in sources_df.agg(*map(F.sum, rates)).first()]
    return (
        sources_df.select(
            *SOURCE, "source_size", target.alias("target"), *curve_columns
        ),
        total_rates,
    )


def _explode_epochs(docs: DataFrame, max_epochs: int, keep_unused: bool) -> DataFrame:
    """Emit one row for each epoch in which the document's midpoint falls before the source's target."""
    n_epochs = F.ceil(
        F.try_divide(F.col("target") - F.col("middle"), F.col("source_size"))
    )
    n_copies = F.when(
        F.col("size") > 0, F.greatest(F.least(n_epochs, F.lit(max_epochs)), F.lit(0))
    ).otherwise(0)
    epoch_indices = F.when(
        F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1)
    )
    explode = F.explode_outer if keep_unused else F.explode
    return docs.withColumn("n_copies", n_copies.cast("int")).withColumn(
        "epoch", explode(epoch_indices)
    )


def _cumulative_integral[Rate: (float, Column)](rates: Sequence[Rate]) -> list[Rate]:
    """Return the cumulative trapezoidal integral of ``rates`` at each knot, with knots one unit apart."""
    return list(
        accumulate(
            ((left + right) / 2 for left, right in pairwise(rates)),
            initial=0 * rates[0],
        )
    )


def _time_at_demand(
    word_offset: Column, rates: Column, demand: Column, n_knots: int
) -> Column:
    """Return the time at which the integral of ``rates`` reaches ``word_offset``, using a numerically stable quadratic formula."""
    segment = sum(
        ((demand[index] < word_offset).cast("int") for index in range(1, n_knots - 1)),
        F.lit(0),
    )
    rate = F.get(rates, segment)
    remaining = word_offset - F.get(demand, segment)
    slope = F.get(rates, segment + 1) - rate
    return segment + F.try_divide(
        2 * remaining,
        rate + F.sqrt(F.greatest(rate * rate + 2 * slope * remaining, F.lit(0.0))),
    )


def _demand_at_time(time: Column, rates: list[float]) -> Column:
    segment = F.least(F.floor(time), F.lit(len(rates) - 2)).cast("int")
    start_demand, rate, next_rate = (
        F.get(F.lit(curve), segment)
        for curve in (_cumulative_integral(rates), rates, rates[1:])
    )
    elapsed = time - segment
    return start_demand + elapsed * (rate + (next_rate - rate) * elapsed / 2)
