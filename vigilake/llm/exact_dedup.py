"""Exact deduplication with deterministic block IDs, using only DataFrame functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer ID.
Adjacent IDs are then paired and each pair gets a new ID, until each text has a single ID (Karp,
Miller and Rosenberg, 1972). Hashes are used only for partitioning, so distinct texts cannot collide.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilake.llm.corpus import (
    ROW_KEY,
    join_results,
    select_by_row_keys,
    select_keyed_texts,
    get_shuffle_partitions,
)
from vigilake.llm.expressions import let
from vigilake.llm.scratch import Scratch, scratch_tables
from vigilake.operators.joins import salted_join

_SORT_BUCKETS = 1 << 22
_LEVEL_BITS = 5
_MIN_HOT_KEY_COUNT = 256
_HOT_VALUE_BYTES = 32 << 20


def mark_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Add `identity` (the content ID), `keep_id`, `group_size` and `kept` to every row of `docs`.

    Among rows with byte-identical text, the one with the largest `doc_id` is marked `kept`, and
    `keep_id` is its ID. Null text is treated as empty. A row with a null ID is kept only if all IDs
    in its group are null. Rows with the same ID and text each count towards `group_size` and get
    the same result. The four output columns replace any existing columns of the same name. Empty
    input produces no rows.
    """
    return join_results(docs, _resolve_duplicates(docs, block_bytes))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Return one row per distinct text: a single copy of the row `mark_exact_duplicates` keeps."""
    return select_by_row_keys(
        docs, _resolve_duplicates(docs, block_bytes).where("kept")
    )


def _resolve_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    with scratch_tables(docs, "exact-dedup") as scratch:
        content_ids = _assign_content_ids(
            scratch, select_keyed_texts(docs), block_bytes
        )
        groups = content_ids.groupBy("identity").agg(
            F.max("doc_id").alias("keep_id"), F.sum("repeats").alias("group_size")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        joined = salted_join(content_ids, groups, ["identity"])
        return scratch.keep(
            joined.select(*ROW_KEY, "identity", "keep_id", "group_size", is_kept)
        )


def _assign_content_ids(
    scratch: Scratch, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Return the `doc_id`, row count (`repeats`) and content ID (`identity`) for each row key.

    A text is complete once it is reduced to a single ID, so later levels process only long texts.
    """
    is_complete = F.col("pieces") == 1
    blocks = _split_into_blocks(texts, block_bytes)
    levels = []
    hot_threshold = _hot_key_threshold(texts, block_bytes)
    while True:
        block_ids = scratch.store(
            _assign_value_ids(blocks, hot_threshold),
            unfinished=F.count_if(~is_complete),
        )
        content_id = (F.shiftleft("name", _LEVEL_BITS) + len(levels)).alias("identity")
        levels.append(
            block_ids.frame.where(is_complete).select(
                *ROW_KEY, "doc_id", content_id, "repeats"
            )
        )
        if not block_ids.metrics["unfinished"]:
            break
        blocks = _adjacent_pairs(block_ids.frame.where(~is_complete))
    grouped = reduce(DataFrame.union, levels).groupBy(*ROW_KEY, "doc_id", "identity")
    return scratch.store(grouped.agg(F.sum("repeats").alias("repeats"))).frame


def _block_count(block_bytes: int) -> Column:
    return F.greatest(F.ceil(F.octet_length("text") / block_bytes), F.lit(1)).cast(
        "int"
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode texts into blocks with an index (`place`), count (`pieces`) and bytes (`value`)."""
    last_start = (F.col("pieces") - 1) * block_bytes + 1
    starts = F.sequence(F.lit(1), last_start, F.lit(block_bytes))
    blocks = let(
        F.col("text").cast("binary"),
        lambda content: F.transform(
            starts, lambda start: F.substring(content, start, block_bytes)
        ),
    )
    return (
        texts.withColumns({"pieces": _block_count(block_bytes), "repeats": F.lit(1)})
        .select("*", F.posexplode_outer(blocks).alias("place", "value"))
        .drop("text")
    )


def _adjacent_pairs(block_ids: DataFrame) -> DataFrame:
    """Pair each text's IDs at positions 2i and 2i + 1. An unpaired last ID gets a null `right`."""
    is_left = F.col("place") % 2 == 0
    pair = F.struct(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    return block_ids.groupBy(
        *ROW_KEY,
        "doc_id",
        F.shiftright(F.col("pieces") + 1, 1).alias("pieces"),
        F.shiftright("place", 1).alias("place"),
    ).agg(
        pair.alias("value"), F.sum(F.when(is_left, F.col("repeats"))).alias("repeats")
    )


def _hot_key_threshold(texts: DataFrame, block_bytes: int) -> float:
    """Return the count above which a value is a hot key, based on the mean blocks per partition.

    The threshold is raised as needed so that all hot values together fit in `_HOT_VALUE_BYTES`.
    """
    (n_blocks,) = texts.agg(F.zeroifnull(F.sum(_block_count(block_bytes)))).first()
    max_hot_keys = min(
        get_shuffle_partitions(texts.sparkSession), _HOT_VALUE_BYTES / block_bytes
    )
    return max(n_blocks / max_hot_keys, _MIN_HOT_KEY_COUNT)


def _assign_value_ids(blocks: DataFrame, hot_threshold: float) -> DataFrame:
    """Replace `value` with an ID (`name`) derived from its bucket and its rank in that bucket.

    To avoid skew, hot values are deduplicated before sorting and their IDs are attached with a
    broadcast join. These IDs are negated so they cannot collide with the others.
    """
    fingerprint = F.xxhash64("value")
    counts = blocks.groupBy(fingerprint).count()
    hot_keys = [
        key for key, _ in counts.where(F.col("count") > hot_threshold).collect()
    ]
    is_hot = fingerprint.isin(hot_keys)
    block_ids = _rank_within_buckets(blocks.where(~is_hot))
    if hot_keys:
        hot_blocks = blocks.where(is_hot)
        hot_ids = _rank_within_buckets(
            hot_blocks.select("value").distinct()
        ).withColumn("name", -F.col("name"))
        block_ids = block_ids.unionByName(
            hot_blocks.join(F.broadcast(hot_ids), "value")
        )
    return block_ids.drop("value")


def _rank_within_buckets(df: DataFrame) -> DataFrame:
    bucketed = df.withColumn(
        "bucket", F.pmod(F.xxhash64("value"), F.lit(_SORT_BUCKETS))
    )
    rank = (
        F.dense_rank().over(Window.partitionBy("bucket").orderBy("value")).cast("long")
    )
    return bucketed.withColumn("name", rank * _SORT_BUCKETS + F.col("bucket")).drop(
        "bucket"
    )
