"""Null-safe predicates and aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)


def has_elements(array: Column) -> Column:
    return is_true(F.size(array) > 0)


def any_true(condition: Column) -> Column:
    """Check whether any row in the group satisfies `condition`, treating null as false."""
    return F.bool_or(is_true(condition))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows in the group that satisfy `condition`, defaulting to 0."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(value_col))))
