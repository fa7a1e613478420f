"""Approximate aggregations that shuffle mergeable sketches (a few KB per task), not raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.detection.activity_rules import filter_user_failures
from vigilake.functions.calls import (
    event_date,
    failed,
    all_not_null,
    has_specific_resource,
)
from vigilake.functions.times import MICROS_PER_SECOND, to_micros
from vigilake.operators.timeline import with_running_totals

# 2^14 registers give a standard error of about 0.8%.
_HLL_BITS = 14
# A frequent-items sketch with n counters has a maximum error of 3.5 / n of the total count.
_COUNTERS_PER_SHARE = 10
_QUANTILE_ACCURACY = 2000
_MERGE_GROUPS = 256


def daily_overview(log: DataFrame) -> DataFrame:
    """Count calls and estimate distinct users, IP addresses, targets and 7-day users per date."""
    daily_sketches = (
        log.where(all_not_null("event_time"))
        .groupBy(event_date())
        .agg(
            F.count("*").alias("calls"),
            _distinct_sketch(F.col("user_name")).alias("users"),
            _distinct_sketch(F.col("ip_address")).alias("addresses"),
            _distinct_sketch(
                F.when(has_specific_resource(), F.col("resource_id"))
            ).alias("targets"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(name).alias(name) for name in daily_sketches.columns[2:]
    ]
    # Replicate each date's user sketch to the next six dates so the log is scanned only once.
    replicated = daily_sketches.select(
        "event_date",
        "users",
        F.struct("calls", *estimates).alias("figures"),
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead"),
    )
    return (
        replicated.groupBy(F.date_add("event_date", "ahead").alias("event_date"))
        .agg(
            F.max(F.when(F.col("ahead") == 0, F.col("figures"))).alias("own"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_7d"),
        )
        .where(all_not_null("own"))
        .select("event_date", "own.*", "users_7d")
    )


def top_failure_sources(log: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Return IP addresses with at least 1 / `one_in_n` of all failures, with estimated counts.

    The error is under half that threshold, so no address below half the threshold is returned.
    """
    num_counters = _COUNTERS_PER_SHARE * one_in_n
    # Merge in two stages so that a very large scan does not send every sketch to a single task.
    merged = (
        log.where(failed() & all_not_null("ip_address"))
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(ip_address, {num_counters:d})").alias(
                "sketch"
            ),
            F.count("*").alias("failures"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters:d})").alias("sketch"),
            F.sum("failures").alias("total_failures"),
        )
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {2 * one_in_n:d})")
    return merged.select(
        F.inline(top_k).alias("ip_address", "estimated_failures"), "total_failures"
    ).where(F.col("estimated_failures") * one_in_n >= F.col("total_failures"))


def failure_gap_quantiles(log: DataFrame) -> DataFrame:
    """Estimate daily quantiles of the gap in seconds between a user's consecutive failures."""
    event_time = F.col("event_time")
    failure_times = (
        filter_user_failures(log)
        .where(all_not_null("event_time"))
        .select("user_name", event_time)
        .distinct()
    )
    gap_seconds = (
        to_micros(event_time) - to_micros(F.col("previous"))
    ) / MICROS_PER_SECOND
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        gap_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        with_running_totals(failure_times, ["user_name"], previous=(F.max, event_time))
        .where(all_not_null("previous"))
        .groupBy(event_date())
        .agg(
            F.count("*").alias("gaps"),
            *(quantiles[index].alias(f"p{p}") for index, p in enumerate(percentiles)),
        )
    )


def _distinct_sketch(column: Column) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(column.isNotNull(), F.xxhash64(column)), _HLL_BITS)
