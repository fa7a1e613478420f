"""Fit a Markov chain to action sequences and score each user-day by its surprisal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilake.functions.calls import event_date, all_not_null
from vigilake.functions.times import HOUR, time_bucket_index
from vigilake.operators.joins import lookup_join
from vigilake.sources.tables import write_table
from vigilake.workspace import checkpoint, materialize

_USER_DAY_KEY = ("user_name", "event_date")


def score_daily_surprisal(log: DataFrame, output_dir: str) -> DataFrame:
    """Fit the chain on the full log, write it to `output_dir`/transitions and score user-days."""
    transitions = count_daily_transitions(log)
    return score(
        transitions,
        write_table(fit_markov_chain(transitions), f"{output_dir}/transitions"),
    )


def count_daily_transitions(log: DataFrame) -> DataFrame:
    """Return the `count` of transitions from `previous` to `action` per user and date.

    `previous` is null for the day's first call. A pair may have several rows; sum their counts.

    Calls are ordered by time, then by action. Each user-hour is sorted independently, and
    transitions between hours are derived from each hour's first and last action.
    """
    calls = (
        log.where(all_not_null("user_name", "action", "event_time"))
        .groupBy("user_name", "event_time", "action")
        .agg(F.count("*").alias("copies"))
        .select(
            "*",
            event_date(),
            time_bucket_index(F.col("event_time"), HOUR).alias("hour"),
        )
    )
    hour_window = Window.partitionBy(*_USER_DAY_KEY, "hour").orderBy(
        "event_time", "action"
    )
    hourly_counts = materialize(
        calls.withColumns(
            {
                "previous": F.lag("action").over(hour_window),
                "next": F.lead("action").over(hour_window),
            }
        )
        .groupBy(*_USER_DAY_KEY, "hour", "previous", "action")
        .agg(
            F.count("*").alias("count"),
            F.sum(F.col("copies") - 1).alias("repeats"),
            F.bool_or(~all_not_null("next")).alias("ends_hour"),
        )
    )
    starts_hour = ~all_not_null("previous")
    prior_hours_window = (
        Window.partitionBy(*_USER_DAY_KEY)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    last_action = F.when(F.col("ends_hour"), F.col("action"))
    cross_hour = materialize(
        hourly_counts.where(starts_hour | F.col("ends_hour"))
        .withColumn(
            "carried", F.last(last_action, ignorenulls=True).over(prior_hours_window)
        )
        .where(starts_hour)
        .select(*_USER_DAY_KEY, "carried", "action", "count")
    )
    within_hour = F.array(
        F.struct(
            "previous", "action", F.when(~starts_hour, F.col("count")).alias("count")
        ),
        F.struct(
            F.col("action").alias("previous"), "action", F.col("repeats").alias("count")
        ),
    )
    return (
        hourly_counts.select(*_USER_DAY_KEY, F.inline(within_hour))
        .where(F.col("count") > 0)
        .union(cross_hour)
    )


def fit_markov_chain(transitions: DataFrame) -> DataFrame:
    """Estimate the `probability` of `action` given `previous`, with Laplace (add-one) smoothing.

    Rows with a null `action` or `previous` are fallbacks for values with no row of their own.
    """
    pair_counts = materialize(
        transitions.groupBy("previous", "action").agg(F.sum("count").alias("seen"))
    )
    num_actions = max(pair_counts.select("action").distinct().count(), 1)
    outgoing_count = F.when(all_not_null("previous"), F.sum("seen")).otherwise(0)
    totals = checkpoint(
        pair_counts.groupBy("previous").agg(
            (outgoing_count + num_actions).alias("total")
        )
    )
    with_fallbacks = lookup_join(pair_counts, totals, ["previous"]).unionByName(
        totals.frame, allowMissingColumns=True
    )
    probability = (F.zeroifnull("seen") + 1) / F.col("total")
    return with_fallbacks.select("previous", "action", probability.alias("probability"))


def score(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute mean and max surprisal per user-day from `count_daily_transitions` output."""
    model_table = checkpoint(
        model, uniform=F.max(F.when(~all_not_null("previous"), F.col("probability")))
    )
    fallbacks = model_table.where(~all_not_null("action")).select(
        "previous", unseen="probability"
    )
    with_probability = lookup_join(
        transitions.where(all_not_null("previous")),
        model_table,
        ["previous", "action"],
        "left",
    )
    surprisal = -F.log(
        F.coalesce("probability", "unseen", F.lit(model_table.metrics["uniform"]))
    )
    return (
        lookup_join(with_probability, fallbacks, ["previous"], "left")
        .groupBy(*_USER_DAY_KEY)
        .agg(
            F.sum("count").alias("transitions"),
            (F.sum(surprisal * F.col("count")) / F.sum("count")).alias("mean_surprise"),
            F.max(surprisal).alias("max_surprise"),
        )
    )
