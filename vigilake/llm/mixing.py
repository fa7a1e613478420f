"""Mix sources to target weights using hash-based sampling.

Every document has a deterministic sample hash (`draw`). A source is repeated for as many full
epochs as its target allows, and the remainder is filled with documents whose hash is below a
threshold. Thresholds come from word-count histograms by source and hash prefix; only the bucket in
which a budget runs out is subdivided. Documents are never sorted, and the mix for a smaller budget
is a subset of the mix for any larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.corpus import (
    SAMPLE_HASH_BITS,
    PassthroughColumns,
    draw,
    text_or_empty,
)
from vigilake.operators.joins import lookup_join
from vigilake.operators.ordering import with_row_number
from vigilake.workspace import Checkpoint, checkpoint, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BITS_PER_LEVEL = 12
_BUDGET_KEY = ["source_key", "budget"]
_PLAN_COLUMNS = [*_BUDGET_KEY, "source_size", "target", "epochs"]


def count_words(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `source` and word count `size` per row, materialized to read texts once."""
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    return materialize(docs.select("doc_id", "source", word_count.alias("size")))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = F.lit([float(value) for value in cycle])[(F.col("place") - 1) % len(cycle)]
    return sources.select("source", weight.alias("weight"))


def plan_mix(
    word_counts: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> Checkpoint:
    """Compute the word `target`, full `epochs` and remainder `threshold` per source and budget.

    `word_counts` is the output of `count_words`, and a budget is a fraction of its total words. A
    target is capped at `max_epochs` times the size of its source, and the excess is redistributed
    by weight. The words sampled from a source differ from its target by at most half a document.

    Null is treated as a regular source. A source with no words or no positive weight is not
    sampled, and multiple weights for a source are summed. Rows of a source with the same id,
    including null, have the same sample hash and are selected together.
    """
    hashed_docs = word_counts.select(
        _source_key(), draw("doc_id").alias("draw"), "size"
    ).where("size > 0")
    sources = materialize(
        word_counts.select(_source_key(), "size", F.lit(0.0).alias("weight"))
        .union(
            weights.select(_source_key(), F.lit(0), F.greatest("weight", F.lit(0.0)))
        )
        .groupBy("source_key")
        .agg(
            F.zeroifnull(F.sum("size")).alias("source_size"),
            F.sum("weight").alias("weight"),
        )
    )
    targets = [
        F.struct(
            F.lit(budget).alias("budget"),
            _target_words(sources, budget, max_epochs).alias("target"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    plan = sources.select("*", F.inline(F.array(*targets))).withColumn("epochs", epochs)
    return _find_thresholds(plan.select(*_PLAN_COLUMNS), hashed_docs)


def apply_mix(docs: DataFrame, plan: Checkpoint) -> DataFrame:
    """Return every row of `docs` once per `budget`, with its number of `copies` in the mix.

    Also adds `source_size` and `target`. All four overwrite existing columns of the same names.
    """
    passthrough = PassthroughColumns(
        docs, ["budget", "source_size", "target", "copies"]
    )
    hashed_docs = passthrough.select(_source_key(), draw("doc_id").alias("draw"))
    copies = F.col("epochs") + (F.col("draw") < F.col("threshold")).cast("long")
    return passthrough.restore(
        lookup_join(hashed_docs, plan, ["source_key"]).withColumn("copies", copies)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode each row from `apply_mix` into one row per copy, numbered by `epoch`."""
    sampled = mixed.where(F.col("copies") > 0)
    return sampled.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def _source_key() -> Column:
    """Return a null-safe join key for `source`."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")


def _target_words(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the sources below their cap fill the budget.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining = F.sum("source_size") * budget - F.zeroifnull(
            F.sum(F.when(is_capped, cap))
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            return F.least(weight * level, cap)
        level = next_level


def _find_thresholds(plan: DataFrame, hashed_docs: DataFrame) -> Checkpoint:
    """Resolve more leading bits of each threshold per pass, until no words remain to allocate."""
    remaining = F.col("target") - F.col("epochs") * F.col("source_size")
    is_unresolved = F.col("owed") > 0
    state = checkpoint(
        plan.withColumns({"threshold": F.lit(0).cast("long"), "owed": remaining}),
        unsettled=F.count_if(is_unresolved),
    )
    free_bits = SAMPLE_HASH_BITS
    while state.metrics["unsettled"]:
        bucketed = hashed_docs.withColumn("threshold", _bucket_start(free_bits))
        boundary_docs = lookup_join(
            bucketed, state.where(is_unresolved), ["source_key", "threshold"]
        )
        free_bits -= _BITS_PER_LEVEL
        refined = state.frame.where(~is_unresolved).unionByName(
            _refine_thresholds(boundary_docs, free_bits)
        )
        state = checkpoint(refined, unsettled=F.count_if(is_unresolved))
    return state.select(*_PLAN_COLUMNS, "threshold")


def _refine_thresholds(boundary_docs: DataFrame, free_bits: int) -> DataFrame:
    """Narrow each threshold to the sub-bucket where the cumulative word count reaches the target.

    A bucket with a single distinct hash finalizes the threshold: its documents are included if
    that brings the total closer to the target.
    """
    histogram = boundary_docs.groupBy(
        *_PLAN_COLUMNS, "owed", _bucket_start(free_bits).alias("bucket")
    ).agg(
        F.sum("size").alias("words"), (F.min("draw") == F.max("draw")).alias("single")
    )
    words = F.col("words")
    bucket = F.col("bucket")
    has_single_hash = F.col("single")
    preceding_words = (
        F.sum(words).over(Window.partitionBy(*_BUDGET_KEY).orderBy(bucket)) - words
    )
    remaining = F.col("owed")
    include_bucket = has_single_hash & (2 * remaining >= words)
    return (
        histogram.withColumn("owed", remaining - preceding_words)
        .where((remaining > 0) & (remaining <= words))
        .select(
            *_PLAN_COLUMNS,
            F.when(include_bucket, bucket + (1 << free_bits))
            .otherwise(bucket)
            .alias("threshold"),
            F.when(has_single_hash, 0.0).otherwise(remaining).alias("owed"),
        )
    )


def _bucket_start(free_bits: int) -> Column:
    return F.shiftleft(F.shiftright("draw", free_bits), free_bits)
