"""Call volume baselines and forecasts, per user and for the whole log."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.calls import is_admin_call, event_date, all_not_null
from vigilake.functions.times import DAY, HOUR, interval_seconds, time_bucket_start
from vigilake.workspace import checkpoint

WEEK_DAYS = 7

# Forecast weight of each week relative to the following week.
_WEEKLY_DECAY = 0.85
# A date below this fraction of typical daily volume is not evidence that logging was enabled.
_STRAY_SHARE = 0.02


def daily_baseline(log_df: DataFrame, lookback_days: int = WEEK_DAYS) -> DataFrame:
    """Compare each user's daily calls with their rolling baseline over the prior `lookback_days`.

    Dates without calls count as 0. A user's first `lookback_days` days have no baseline and are
    omitted.
    """
    daily_df = (
        log_df.where(all_not_null("user_name", "event_time"))
        .groupBy("user_name", event_date())
        .agg(F.count("*").alias("calls"))
    )
    user_window = Window.partitionBy("user_name").orderBy(F.unix_date("event_date"))
    lookback_window = user_window.rangeBetween(-lookback_days, -1)
    # Exact integer arithmetic keeps the variance of identical counts at exactly 0.
    calls = F.col("calls").cast("decimal(18, 0)")
    rolling_df = daily_df.withColumns(
        {
            "total": F.zeroifnull(F.sum(calls).over(lookback_window)),
            "squares": F.zeroifnull(F.sum(calls * calls).over(lookback_window)),
            "age": F.datediff("event_date", F.min("event_date").over(user_window)),
        }
    )
    total = F.col("total")
    mean = total.cast("double") / lookback_days
    stddev = F.sqrt(
        (F.col("squares") * lookback_days - total * total).cast("double")
        / (lookback_days * (lookback_days - 1))
    )
    return rolling_df.where(F.col("age") >= lookback_days).select(
        *daily_df.columns,
        mean.alias("baseline_mean"),
        stddev.alias("baseline_stddev"),
        F.try_divide(F.col("calls") - mean, stddev).alias("z_score"),
    )


def forecast_last_week(log_df: DataFrame) -> DataFrame:
    """Return actual and forecast hourly counts of non-admin calls for the log's last week.

    The forecast uses only earlier weeks, weighted by recency. It averages two estimates: the same
    hour of the week, which is specific but noisy, and the weekday's volume times that hour's share
    of daily volume, which is pooled across all days. Dates without log coverage, such as those
    between an isolated old record and the actual start of the log, are excluded from the history.
    """
    hourly = checkpoint(
        log_df.where(all_not_null("event_time") & ~is_admin_call())
        .groupBy(time_bucket_start(F.col("event_time"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("calls")),
        last=F.max("hour_start").cast("date"),
    )
    last_date = hourly.metrics["last"]
    if last_date is None:
        return hourly.frame.withColumn("forecast", F.lit(0.0))
    dates = _covered_dates(hourly.frame, last_date)

    day = F.col("hour_start").cast("date")
    weeks_back = F.floor(F.datediff(F.lit(last_date), day) / WEEK_DAYS)
    weight = F.when(weeks_back > 0, F.pow(_WEEKLY_DECAY, weeks_back))
    aligned_hour = F.col("hour_start") + interval_seconds(WEEK_DAYS * DAY) * weeks_back
    week_df = (
        _fill_missing_hours(hourly.frame, dates)
        .groupBy(aligned_hour.alias("hour_start"))
        .agg(
            F.sum(F.when(weeks_back == 0, F.col("calls"))).alias("calls"),
            F.try_divide(F.sum(weight * F.col("calls")), F.sum(weight)).alias("usual"),
        )
    )
    day_window = Window.partitionBy(day)
    hour_window = Window.partitionBy(F.hour("hour_start"))
    levels_df = week_df.withColumn("day_level", F.sum("usual").over(day_window))
    hour_share = F.try_divide(
        F.sum("usual").over(hour_window), F.sum("day_level").over(hour_window)
    )
    blended = (F.col("usual") + F.col("day_level") * hour_share) / 2
    forecast = F.coalesce(blended, F.avg("usual").over(hour_window), F.lit(0.0))
    return levels_df.select("hour_start", "calls", forecast.alias("forecast"))


def _covered_dates(hourly_df: DataFrame, last_date: date) -> list[date]:
    """Return the last week's dates, earlier active dates, and gaps of under a week between them."""
    last_week = [
        last_date - timedelta(days=offset) for offset in reversed(range(WEEK_DAYS))
    ]
    day = F.col("hour_start").cast("date")
    daily_calls = dict(
        hourly_df.where(day < last_week[0]).groupBy(day).sum("calls").collect()
    )
    # The seventh-highest count is robust to a few spikes and to any number of near-empty dates.
    typical_calls = min(sorted(daily_calls.values())[-WEEK_DAYS:], default=0)
    active_dates = sorted(
        dt for dt, calls in daily_calls.items() if calls >= _STRAY_SHARE * typical_calls
    )
    covered = []
    for start, next_date in pairwise([*active_dates, last_week[0]]):
        gap = (next_date - start).days
        covered += [
            start + timedelta(days=n) for n in range(gap if gap <= WEEK_DAYS else 1)
        ]
    return covered + last_week


def _fill_missing_hours(hourly_df: DataFrame, dates: list[date]) -> DataFrame:
    """Return call counts for every hour of `dates`, using 0 for hours missing from `hourly_df`."""
    midnight = F.col("day").cast("timestamp_ntz")
    time_spine_df = (
        hourly_df.sparkSession.range(24, numPartitions=1)
        .withColumn("day", F.explode(F.split(F.lit(" ".join(map(str, dates))), " ")))
        .select((midnight + interval_seconds(HOUR) * F.col("id")).alias("hour_start"))
    )
    return time_spine_df.join(hourly_df, "hour_start", "left").fillna(0, ["calls"])
