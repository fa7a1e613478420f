"""Per-key sliding windows, running aggregates, sessionization and range joins on `event_time`.

A window partitioned only by user would send the busiest user's entire history to one task.
These operators instead partition by key and time slice, after aggregating rows with the same
timestamp, so partition size is bounded by the slice duration regardless of key skew.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from vigilake.functions.logic import is_true
from vigilake.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    to_micros,
    interval_seconds,
    time_bucket_index,
)
from vigilake.operators.joins import lookup_join
from vigilake.workspace import materialize

AggregateFn = Callable[[str], Column]


def sliding_counts(
    events: DataFrame, keys: Sequence[str], windows: Mapping[str, int]
) -> DataFrame:
    """For each key and timestamp t, count the events in [t, t + width].

    `windows` maps output columns to widths in seconds. Each also produces `<name>_end`, the last
    event time in that window. The `events` column counts the events at exactly t. Events with a
    null timestamp form their own group, whose window results are null.
    """
    timestamp_counts = events.groupBy(*keys, "event_time").agg(
        F.count("*").alias("events")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    preceding_count = F.zeroifnull(
        F.sum("events").over(_preceding_rows_frame(slice_window))
    )
    output_cols = {}
    for name, width in windows.items():
        frame = _expanding_range_frame(slice_window, width)
        output_cols[name] = F.when(
            F.col("_at").isNotNull(), F.sum("events").over(frame) - preceding_count
        )
        output_cols[f"{name}_end"] = F.max("event_time").over(frame)
    return (
        _overlapping_slices(timestamp_counts, max(windows.values()))
        .withColumns(output_cols)
        .where("_own")
        .select(*keys, "event_time", "events", *output_cols)
    )


def sliding_distinct(
    events: DataFrame, keys: Sequence[str], value_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """For each key and timestamp t, count the distinct values in [t, t + width].

    `events` must have non-null timestamps and one row per key, value and timestamp. `windows`
    maps output columns to widths in seconds.

    To avoid collecting sets, each value's events are split into runs with no gap longer than the
    width, so a window overlaps at most one run per value. The distinct count is then the
    difference of two running sums: runs started by the window's end minus runs ended before its
    start.
    """
    value_window = Window.partitionBy(*keys, "_slice", value_col).orderBy("_at")
    gaps = _overlapping_slices(events, max(windows.values())).withColumns(
        {
            "_before": F.col("_at") - F.lag("_at").over(value_window),
            "_after": F.lead("_at").over(value_window) - F.col("_at"),
        }
    )
    run_boundary_counts = [
        F.count_if(~is_true(F.col(gap_col) <= width * MICROS_PER_SECOND)).alias(
            f"{name}_{suffix}"
        )
        for name, width in windows.items()
        for suffix, gap_col in (("begun", "_before"), ("finished", "_after"))
    ]
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    output_cols = {
        name: F.sum(f"{name}_begun").over(_expanding_range_frame(slice_window, width))
        - F.zeroifnull(
            F.sum(f"{name}_finished").over(_preceding_rows_frame(slice_window))
        )
        for name, width in windows.items()
    }
    return (
        gaps.groupBy(*keys, "_slice", "_own", "_at", "event_time")
        .agg(*run_boundary_counts)
        .withColumns(output_cols)
        .where("_own")
        .select(*keys, "event_time", *output_cols)
    )


def first_windows_with_min_distinct(
    events: DataFrame,
    keys: Sequence[str],
    value_col: str,
    min_distinct: int,
    width_seconds: int,
) -> DataFrame:
    """Return each key's earliest window with at least `min_distinct` distinct values.

    Windows start at an event, and `events` must have non-null timestamps and values. The result
    has `window_start` and `window_end`.
    """
    if min_distinct == 2:
        window_starts = _multi_value_windows(events, keys, value_col, width_seconds)
    else:
        deduplicated = events.select(*keys, value_col, "event_time").distinct()
        counts = sliding_distinct(
            deduplicated, keys, value_col, {"values": width_seconds}
        )
        window_starts = counts.where(F.col("values") >= min_distinct)
    return (
        window_starts.groupBy(*keys)
        .agg(F.min("event_time").alias("window_start"))
        .withColumn(
            "window_end", F.col("window_start") + interval_seconds(width_seconds)
        )
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    ties: Sequence[str] = (),
    **aggregates: tuple[AggregateFn, Column],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each key, or null if there are none.

    Rows are ordered by `event_time`, then by the tiebreaker columns `ties`. Each aggregate pairs
    `F.sum`, `F.min` or `F.max` with an input column. Each hour of a key is aggregated separately,
    seeded with a carry-over row that holds the aggregate of all earlier hours. Both steps read
    `df`, so it is materialized first.
    """

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(name).over(_preceding_rows_frame(window))
            for name, (agg_fn, _) in aggregates.items()
        }

    input_cols = {name: column for name, (_, column) in aggregates.items()}
    hour = time_bucket_index(F.col("event_time"), HOUR)
    sliced = materialize(df).withColumns({"_slice": hour, **input_cols})
    carry_over = (
        sliced.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_slice")))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        "_own", "event_time", *ties
    )
    return (
        sliced.withColumn("_own", F.lit(True))
        .unionByName(
            carry_over.withColumn("_own", F.lit(False)), allowMissingColumns=True
        )
        .withColumns(aggregate_preceding(slice_window))
        .where("_own")
        .drop("_slice", "_own")
    )


def sessionize_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    continues_session: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `chain`, a session number shared by the connected spans of a key.

    `continues_session(start, max_prev_end)` decides whether a span extends the current session,
    given the latest end of the preceding spans. All spans of a key go to one task, so pre-aggregate
    them to one per time slice, port or other unit of bounded cardinality.
    """
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    max_prev_end = F.max(end_col).over(_preceding_rows_frame(key_window))
    is_new_session = ~is_true(continues_session(F.col(start_col), max_prev_end))
    return spans.withColumn("chain", is_new_session.cast("long")).withColumn(
        "chain", F.sum("chain").over(key_window)
    )


def range_join(
    events: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each event to the span with the same key that contains it, bounds inclusive.

    The spans of a key must not overlap. The time slice is part of the join key, which spreads a
    hot key over many tasks and compares each event only with nearby spans. If the spans are small
    enough to broadcast, the events are not shuffled.
    """
    slice_seconds = 15 * MINUTE
    span_slices = F.sequence(
        time_bucket_index(F.col(start_col), slice_seconds),
        time_bucket_index(F.col(end_col), slice_seconds),
    )
    sliced = events.withColumn(
        "_slice", time_bucket_index(F.col("event_time"), slice_seconds)
    )
    candidates = lookup_join(
        sliced, spans.withColumn("_slice", F.explode(span_slices)), [*keys, "_slice"]
    )
    return candidates.where(
        F.col("event_time").between(F.col(start_col), F.col(end_col))
    ).drop("_slice")


def _multi_value_windows(
    events: DataFrame, keys: Sequence[str], value_col: str, width_seconds: int
) -> DataFrame:
    """Return the timestamps that start a window with at least two distinct values.

    This is equivalent to the value changing within the window, which takes half as many shuffles
    to detect as a distinct count.
    """
    timestamp_values = events.groupBy(*keys, "event_time").agg(
        F.when(F.min(value_col) == F.max(value_col), F.min(value_col)).alias("_only")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_at")
    changes = F.count_if("_changed")
    changes_ahead = changes.over(
        _expanding_range_frame(slice_window, width_seconds)
    ) - changes.over(slice_window)
    return (
        _overlapping_slices(timestamp_values, width_seconds)
        .withColumn(
            "_changed", ~is_true(F.col("_only") == F.lag("_only").over(slice_window))
        )
        .withColumn("_ahead", changes_ahead)
        .where("_own AND (_only IS NULL OR _ahead > 0)")
    )


def _overlapping_slices(events: DataFrame, lookahead_seconds: int) -> DataFrame:
    """Assign each event to its time slice, and to the previous slice if within its lookahead."""
    slice_seconds = max(2 * lookahead_seconds, MINUTE)
    event_time = F.col("event_time")
    event_slice = time_bucket_index(event_time, slice_seconds)
    first_slice = time_bucket_index(
        event_time - interval_seconds(lookahead_seconds), slice_seconds
    )
    return events.select(
        "*",
        to_micros(event_time).alias("_at"),
        F.explode_outer(F.sequence(first_slice, event_slice)).alias("_slice"),
    ).withColumn("_own", F.col("_slice").eqNullSafe(event_slice))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _expanding_range_frame(window: WindowSpec, width_seconds: int) -> WindowSpec:
    """Return an expanding frame, which Spark updates incrementally instead of recomputing."""
    return window.rangeBetween(
        Window.unboundedPreceding, width_seconds * MICROS_PER_SECOND
    )
