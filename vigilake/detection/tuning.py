"""Parameter sweeps that count activity rule findings under alternative thresholds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.detection.activity_rules import (
    count_admin_calls_by_date,
    logins,
    filter_user_failures,
)
from vigilake.detection.catalog import ADMIN_OVERUSE, BRUTE_FORCE, SUSPICIOUS_IP, Rule
from vigilake.functions.times import DAY, MINUTE
from vigilake.operators.timeline import sliding_counts, sliding_distinct


@dataclass(frozen=True)
class ParameterGrid:
    """Thresholds and window sizes to evaluate for one rule, in every combination."""

    thresholds: Sequence[int]
    window_minutes: Sequence[int]

    def windows(self) -> dict[str, int]:
        return {
            f"in_{minutes}_minutes": minutes * MINUTE for minutes in self.window_minutes
        }


FAILURE_GRID = ParameterGrid(thresholds=(3, 5, 10), window_minutes=(1, 5, 15))
ADDRESS_GRID = ParameterGrid(thresholds=(2, 3, 4), window_minutes=(10, 30, 60))
ADMIN_THRESHOLDS = (5, 50, 500)


def sweep_thresholds(
    log: DataFrame,
    failure_grid: ParameterGrid = FAILURE_GRID,
    address_grid: ParameterGrid = ADDRESS_GRID,
    admin_thresholds: Sequence[int] = ADMIN_THRESHOLDS,
) -> DataFrame:
    """Return the finding count for each combination of rule, threshold and window size.

    Each rule runs once for its whole grid, since every threshold can be checked against each
    user's maximum count per window size.
    """
    failure_counts = sliding_counts(
        filter_user_failures(log), ["user_name"], failure_grid.windows()
    )
    attempts = logins(log).select("user_name", "ip_address", "event_time").distinct()
    address_counts = sliding_distinct(
        attempts, ["user_name"], "ip_address", address_grid.windows()
    )
    admin_grid = ParameterGrid(admin_thresholds, [DAY // MINUTE])
    daily_admin_counts = (
        count_admin_calls_by_date(log).select("calls").toDF(*admin_grid.windows())
    )
    return (
        _count_findings(
            BRUTE_FORCE, _max_counts_by_user(failure_counts, failure_grid), failure_grid
        )
        .union(
            _count_findings(
                SUSPICIOUS_IP,
                _max_counts_by_user(address_counts, address_grid),
                address_grid,
            )
        )
        .union(_count_findings(ADMIN_OVERUSE, daily_admin_counts, admin_grid))
    )


def _max_counts_by_user(counts: DataFrame, grid: ParameterGrid) -> DataFrame:
    return counts.groupBy("user_name").agg(
        *(F.max(name).alias(name) for name in grid.windows())
    )


def _count_findings(rule: Rule, counts: DataFrame, grid: ParameterGrid) -> DataFrame:
    grid_aggs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(window_seconds // MINUTE).alias("window_minutes"),
            F.count_if(F.col(count_col) >= threshold).alias("findings"),
        )
        for threshold in grid.thresholds
        for count_col, window_seconds in grid.windows().items()
    ]
    return counts.agg(F.array(*grid_aggs).alias("settings")).select(
        F.lit(rule.name).alias("rule"), F.inline("settings")
    )
