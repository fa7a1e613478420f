"""Peer group analysis: cluster users by behaviour and find users with similar resource access."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.functions.calls import all_not_null, has_specific_resource, succeeded
from vigilake.operators.joins import lookup_join
from vigilake.operators.ordering import with_row_number
from vigilake.operators.similarity import find_similar_sets
from vigilake.sources.tables import write_table
from vigilake.workspace import checkpoint, materialize

_SEED = 7


def find_similar_users(
    log: DataFrame, min_similarity: float = 0.5, min_resources: int = 5
) -> DataFrame:
    """Return user pairs whose successfully accessed resources meet the Jaccard threshold."""
    accesses = log.where(
        succeeded() & all_not_null("user_name") & has_specific_resource()
    )
    members = accesses.select(
        F.col("user_name").alias("owner"), F.col("resource_id").alias("item")
    )
    pairs = find_similar_sets(members, min_similarity, min_resources)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})


def cluster_users(
    log: DataFrame, output_dir: str, num_clusters: int = 5, least_calls: int = 20
) -> DataFrame:
    """Assign each active user to a `cluster` based on each action's share of their calls.

    Cluster centroids are written to `output_dir`/mean_profiles. `distance` is the Euclidean
    distance from the user to their cluster's centroid, computed over all actions.
    """
    shares = materialize(_action_shares(log, least_calls))
    assignments = checkpoint(_assign_clusters(shares, num_clusters))
    clustered_shares = lookup_join(shares, assignments, ["user_name"])

    cluster_sizes = assignments.frame.groupBy("cluster").agg(
        F.count("*").alias("users")
    )
    centroids = write_table(
        clustered_shares.groupBy("cluster", "action")
        .agg(F.sum("share").alias("total"))
        .join(F.broadcast(cluster_sizes), "cluster")
        .selectExpr("cluster", "users", "action", "total / users AS mean_share"),
        f"{output_dir}/mean_profiles",
    )

    # An action that a user never performed contributes its squared mean share, so start from
    # the centroid's squared norm and correct it for the actions the user did perform.
    mean_share = F.col("mean_share")
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(mean_share**2).alias("length")
    )
    distance = F.sqrt(F.greatest(F.col("length") + F.col("correction"), F.lit(0.0)))
    return (
        lookup_join(clustered_shares, centroids, ["cluster", "action"])
        .groupBy("user_name", "calls", "cluster")
        .agg(
            F.sum((F.col("share") - mean_share) ** 2 - mean_share**2).alias(
                "correction"
            )
        )
        .join(F.broadcast(squared_norms), "cluster")
        .select("user_name", "calls", "cluster", distance.alias("distance"))
    )


def _action_shares(log: DataFrame, least_calls: int) -> DataFrame:
    counts = (
        log.where(all_not_null("user_name", "action"))
        .groupBy("user_name", "action")
        .count()
    )
    totals = counts.groupBy("user_name").agg(F.sum("count").alias("calls"))
    return counts.join(totals.where(F.col("calls") >= least_calls), "user_name").select(
        "user_name", "calls", "action", (F.col("count") / F.col("calls")).alias("share")
    )


def _assign_clusters(shares: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means and return each `user_name` with its assigned `cluster`."""
    actions = with_row_number(shares.select("action").distinct(), ["action"], "number")
    action_index = checkpoint(actions, dimensions=F.count("*"))
    if not action_index.metrics["dimensions"]:
        return shares.select("user_name", F.lit(0).alias("cluster"))
    entries = F.sort_array(
        F.collect_list(F.struct((F.col("number") - 1).alias("index"), "share"))
    )
    profiles = materialize(
        lookup_join(shares, action_index, ["action"])
        .groupBy("user_name")
        .agg(
            _sparse_vector(action_index.metrics["dimensions"], entries).alias(
                "features"
            )
        )
    )
    # The block solver fails if there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters, seed=_SEED, maxIter=100, solver="row", predictionCol="cluster"
    )
    return kmeans.fit(profiles).transform(profiles).select("user_name", "cluster")


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no SQL function to construct one."""
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["index"],
        "values": entries["share"],
    }
    vector = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
