"""Community detection and PageRank on the reply graph.

Each iteration is materialized, so an executor failure requires recomputing at most one iteration.
Joins are salted to handle skew, since one account may interact with a large share of all users.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.numbers import zero_if_null
from chatlake.operators.conversations import replies
from chatlake.operators.skew import find_hot_keys, repeated_join, salted_join
from chatlake.sources.scratch import materialize


def _distinct_authors(messages: DataFrame) -> DataFrame:
    return messages.select("user_id").dropna().distinct()


def reply_counts(bucketed: DataFrame) -> DataFrame:
    """Return the reply ``count`` for each (``user_id``, ``replied_to``) pair."""
    return replies(bucketed).groupBy("user_id", "replied_to").count()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and ``component``, the lowest-hash node among it and its neighbors."""
    node_key, neighbor_key = (
        F.struct(
            F.xxhash64(endpoint, F.lit(seed)).alias("draw"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("node", "other")
    )
    target = F.min(F.least(node_key, neighbor_key))["name"]
    return edges.groupBy("node").agg(
        target.alias("component"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the edges between merged nodes. Each pass relabels one endpoint and reverses the edge."""
    for _ in range(2):
        joined = salted_join(edges, targets, ["node"], fact_count="degree")
        edges = joined.selectExpr("other AS node", "component AS other")
    return edges.filter("node != other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``component``, given (``node``, ``other``) edges listed in both directions.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): merge neighbors until no edges
    remain, then propagate labels back through the merges. The graph shrinks by a constant factor per
    iteration, so even a long path needs only a logarithmic number of iterations.
    """
    merges: list[DataFrame] = []
    while not edges.isEmpty():
        targets = materialize(_find_merge_targets(edges, seed=len(merges)))
        edges = materialize(_contract_edges(edges, targets))
        merges.append(targets.drop("degree"))

    components = merges.pop() if merges else edges.toDF("node", "component")
    for prev_merge in reversed(merges):
        joined = salted_join(
            prev_merge, components.toDF("component", "later"), ["component"], "left"
        )
        components = materialize(
            joined.selectExpr("node", "coalesce(later, component) AS component")
        )
    return components


def find_communities(bucketed: DataFrame, min_replies: int = 2) -> DataFrame:
    """Group users connected by mutual replies into communities, each identified by its minimum user ID."""
    min_user = F.least("user_id", "replied_to")
    max_user = F.greatest("user_id", "replied_to")
    mutual_pairs = (
        reply_counts(bucketed)
        .filter(F.col("count") >= min_replies)
        .groupBy(min_user.alias("low"), max_user.alias("high"))
        .count()
        .filter(F.col("count") == 2)
    )
    edges = materialize(
        mutual_pairs.selectExpr("stack(2, low, high, high, low) AS (node, other)")
    )
    components = connected_components(edges)
    communities = components.groupBy("component").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    connected_users = (
        salted_join(components, communities, ["component"])
        .join(edges.groupBy("node").agg(F.count("*").alias("partners")), "node")
        .withColumnRenamed("node", "user_id")
    )
    return (
        _distinct_authors(bucketed)
        .join(connected_users, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("community_id", "user_id").alias("community_id"),
            F.coalesce("community_size", F.lit(1)).alias("community_size"),
            zero_if_null("partners").alias("partners"),
        )
    )


def influence(
    bucketed: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over replies. Dangling nodes (users who never reply) spread their rank uniformly."""
    edges = materialize(reply_counts(bucketed))
    sent = edges.groupBy("user_id").agg(
        F.sum("count").alias("replies_sent"), F.count("*").alias("links")
    )
    received = edges.groupBy(F.col("replied_to").alias("user_id")).agg(
        F.sum("count").alias("replies_received")
    )
    users = materialize(
        _distinct_authors(bucketed)
        .join(sent, "user_id", "left")
        .join(received, "user_id", "left")
        .fillna(0)
    )
    user_count = max(users.count(), 1)

    # Each rank is a uniform base rank plus contributions from incoming edges. Ranks sum to 1,
    # so the base rank is the mass not propagated along edges, divided evenly among users.
    initial_state = users.select("user_id", "replies_sent", F.lit(0.0).alias("arrived"))
    reply_weight = F.try_divide(F.lit(damping), "replies_sent")
    contribution_cols = ["replied_to", F.lit(0), F.col("share") * F.col("count")]
    sum_exprs = [F.sum(name).alias(name) for name in ("replies_sent", "arrived")]
    state, base_rank = initial_state, 1 / user_count
    with repeated_join(
        edges, ["user_id"], find_hot_keys(users, ["user_id"], "links")
    ) as join_edges:
        for _ in range(iterations):
            shares = state.select(
                "user_id",
                ((base_rank + F.col("arrived")) * reply_weight).alias("share"),
            )
            contributions = initial_state.union(
                join_edges(shares).select(*contribution_cols)
            )
            state = materialize(contributions.groupBy("user_id").agg(*sum_exprs))
            base_rank = (
                1 - (state.agg(F.sum("arrived")).first()[0] or 0.0)
            ) / user_count

    ranks = state.select("user_id", (base_rank + F.col("arrived")).alias("influence"))
    return users.drop("links").join(ranks, "user_id")
