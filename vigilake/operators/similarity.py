"""Jaccard similarity self-join using MinHash LSH, with exact verification of every candidate.

Two sets become candidates if all their MinHash values match in any band (Broder, 1997). Sets that
merely sample from a common pool of items rarely collide, so frequent items need not be dropped.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.operators.joins import lookup_join
from vigilake.workspace import Checkpoint, checkpoint, materialize

# Use the longest band for which a pair at the threshold collides with at least this probability.
_BAND_COLLISION_PROBABILITY = 1 / 16
_MAX_ROWS_PER_BAND = 16
_OWNERS_PER_SALT = 1024
_ITEMS_PER_SHARD = 2048


def find_similar_sets(
    members: DataFrame,
    min_similarity: float,
    least_size: int = 1,
    recall: float = 0.999,
) -> DataFrame:
    """Return owner pairs whose item sets have a Jaccard similarity of at least `min_similarity`.

    `members` must have non-null `owner` and `item` columns. The result has `owner_a` < `owner_b`,
    the exact intersection size `shared` and the exact `similarity`. A pair at the threshold is
    found with probability `recall`, and more similar pairs with a higher probability.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The least similarity must be above 0 and at most 1.")
    sets = _sharded_sets(members, least_size)
    bands = materialize(_lsh_band_keys(sets.frame, min_similarity, recall))
    pairs = _with_intersection_size(_candidate_pairs(bands, min_similarity), sets)
    similarity = F.col("shared") / (
        F.col("small_size") + F.col("large_size") - F.col("shared")
    )
    return pairs.select(
        F.least("small", "large").alias("owner_a"),
        F.greatest("small", "large").alias("owner_b"),
        "shared",
        similarity.alias("similarity"),
    ).where(F.col("similarity") >= min_similarity)


def _shard_count(size: str) -> Column:
    """Return a power-of-two shard count, so a larger set's shard maps to one in a smaller set."""
    exponent = F.greatest(F.ceil(F.log2(F.col(size) / _ITEMS_PER_SHARD)), F.lit(0))
    return F.pow(2, exponent).cast("long")


def _sharded_sets(members: DataFrame, least_size: int) -> Checkpoint:
    """Split each `owner`'s `items` into bounded hash shards, each with the full set `size`."""
    members = materialize(members.select("owner", "item").distinct())
    sizes = members.groupBy("owner").agg(F.count("*").alias("size"))
    members_with_size = lookup_join(
        members, sizes.where(F.col("size") >= least_size), ["owner"]
    )
    shard = F.pmod(F.xxhash64("item"), _shard_count("size")).alias("shard")
    items = F.collect_list("item").alias("items")
    return checkpoint(members_with_size.groupBy("owner", "size", shard).agg(items))


def _lsh_band_keys(sets: DataFrame, least: float, recall: float) -> DataFrame:
    """Compute an LSH bucket `key` for each band of each owner's MinHash signature."""
    rows_per_band = max(
        (
            n
            for n in range(1, _MAX_ROWS_PER_BAND + 1)
            if least**n >= _BAND_COLLISION_PROBABILITY
        ),
        default=1,
    )
    num_bands = (
        math.ceil(math.log(1 - recall) / math.log(1 - least**rows_per_band))
        if least < 1
        else 1
    )
    minhashes = [
        F.min(F.xxhash64("band", F.lit(row), "item")) for row in range(rows_per_band)
    ]
    return (
        sets.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .withColumn("item", F.explode("items"))
        .groupBy("owner", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("key"))
        .drop("band")
    )


def _candidate_pairs(bands: DataFrame, least: float) -> DataFrame:
    """Return pairs that share a band key and have a size ratio >= `least`. Hot keys are salted."""
    bucket_sizes = bands.groupBy("key").count().where(F.col("count") > 1)
    collisions = materialize(lookup_join(bands, bucket_sizes, ["key"]))
    num_salts = F.ceil(F.col("count") / _OWNERS_PER_SALT)

    def build_join_side(side: str, salt: Column) -> DataFrame:
        return collisions.select("key", salt, "owner", "size").toDF(
            "key", "salt", side, f"{side}_size"
        )

    smaller = build_join_side("small", F.pmod(F.xxhash64("owner"), num_salts))
    larger = build_join_side("large", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return (
        smaller.join(larger, ["key", "salt"])
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(F.col("small_size") / F.col("large_size") >= least)
        .select("small", "large", "small_size", "large_size")
        .distinct()
    )


def _with_intersection_size(pairs: DataFrame, sets: Checkpoint) -> DataFrame:
    """Add each pair's intersection size as `shared`, computed shard by shard."""
    shard_pairs = materialize(
        pairs.withColumn(
            "large_shard",
            F.explode(F.sequence(F.lit(0), _shard_count("large_size") - 1)),
        )
    ).withColumn("small_shard", F.col("large_shard") % _shard_count("small_size"))
    for side in ("small", "large"):
        shards = sets.select(
            **{side: "owner", f"{side}_shard": "shard", f"{side}_items": "items"}
        )
        shard_pairs = lookup_join(shard_pairs, shards, [side, f"{side}_shard"])
    intersection_size = F.sum(F.size(F.array_intersect("small_items", "large_items")))
    return shard_pairs.groupBy(*pairs.columns).agg(intersection_size.alias("shared"))
