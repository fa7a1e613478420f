"""Column expressions that scale to very large arrays within a single row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with `combine`, in log2(size) passes over the array."""

    def scan_step(acc: Column, pass_index: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), pass_index)
        return F.transform(
            acc,
            lambda value, i: F.when(i < offset, value).otherwise(
                combine(acc[i - offset], value)
            ),
        )

    def scan(start: Column) -> Column:
        last_pass = F.log2(F.greatest(F.size(start), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_pass), start, scan_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent [`start`, `end`) spans into sorted, disjoint spans."""

    def merge_sorted_endpoints(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (F.get(ends, i - 1) < start)
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (end < F.get(starts, i + 1))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    def sort_and_merge(span_array: Column) -> Column:
        endpoints = F.array(
            F.sort_array(span_array["start"]), F.sort_array(span_array["end"])
        )
        return let(endpoints, lambda pair: merge_sorted_endpoints(pair[0], pair[1]))

    return let(spans, sort_and_merge)


def gaps(spans: Column, length: Column) -> Column:
    """Return the gaps in [0, `length`) before, between and after sorted, disjoint spans."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    return F.zip_with(starts, F.concat(spans["start"], F.array(length)), span)


def total_span_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
