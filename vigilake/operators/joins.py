"""Joins between a large, skewed DataFrame and a lookup table with one or a few rows per key."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from vigilake.workspace import SizedFrame, checkpoint

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Maximum Bloom filter size in 64-bit words. False positives stay rare up to eight keys per word.
_BLOOM_FILTER_WORDS = 1 << 21
FILTER_CAPACITY = 8 * _BLOOM_FILTER_WORDS

_BUCKETS_PER_PARTITION = 32
# Salted keys are hash partitioned, so using more salts balances the partitions better.
_SALTS_PER_SHARE = 4


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup`; `how` is `inner`, `left`, `semi` or `anti`.

    The lookup table is checkpointed to measure its size, unless that is already known. A small
    table is broadcast to avoid shuffling `rows`. Falls back to `salted_join` if the table is too
    large or broadcast joins are disabled for the session.
    """
    if isinstance(lookup, DataFrame):
        lookup = checkpoint(lookup)
    if _fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup.frame), list(on), how)
    return salted_join(rows, lookup.frame, on, how)


def semi_join(rows: DataFrame, keys: SizedFrame) -> DataFrame:
    """Semi-join `rows` to `keys` on all columns of `keys`, which may contain duplicates."""
    lookup = keys if _fits_broadcast(keys) else keys.frame.distinct()
    return lookup_join(rows, lookup, keys.frame.columns, "semi").select(*rows.columns)


def prefilter_by_keys(rows: DataFrame, keys: SizedFrame) -> DataFrame:
    """Prune `rows` before a join without shuffling them, returning a superset of `semi_join`.

    If `keys` is too large to broadcast, a size-bounded Bloom filter is broadcast instead.
    """
    if _fits_broadcast(keys):
        return semi_join(rows, keys)
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType) for key in keys.frame.columns)
    )
    num_words = min(keys.size // 64 + 1, _BLOOM_FILTER_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 24), F.lit(num_words)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in range(0, 24, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys.frame.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed = rows.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed.where(F.col("_bits").bitwiseAND(mask) == mask).select(*rows.columns)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `rows` in proportion to its row count.

    A first pass counts `rows` per hash bucket of the join key. A bucket is hot if it exceeds the
    average partition size, so there are fewer hot buckets than partitions, and they are inlined in
    the query plan. Only the `lookup` rows in those buckets are replicated.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [F.col(key).cast(rows.schema[key].dataType) for key in on]
    bucket = F.pmod(
        F.xxhash64(*join_keys), F.lit(num_partitions * _BUCKETS_PER_PARTITION)
    )
    observation = Observation()
    bucket_counts = (
        rows.groupBy(bucket).count().observe(observation, F.sum("count").alias("rows"))
    )
    largest_buckets = (
        bucket_counts.orderBy(F.desc("count")).limit(num_partitions).collect()
    )
    rows_per_partition = max((observation.get["rows"] or 0) / num_partitions, 1)
    hot_buckets = defaultdict(list)
    for bucket_id, count in largest_buckets:
        if count > rows_per_partition:
            hot_buckets[
                2 ** math.ceil(math.log2(count * _SALTS_PER_SHARE / rows_per_partition))
            ].append(bucket_id)
    num_salts = F.coalesce(
        *(F.when(bucket.isin(ids), n) for n, ids in hot_buckets.items()), F.lit(1)
    )
    atomic_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    # Hashing the partition ID spreads duplicate rows and keeps salts stable across task retries.
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_salts)
    salted = rows.withColumn("_salt", salt)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _fits_broadcast(table: SizedFrame) -> bool:
    threshold = table.frame.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    )
    return table.size <= BROADCAST_LIMIT_BYTES and not threshold.startswith("-")
