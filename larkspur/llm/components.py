"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import shared_root

#: Links in one partition of a contracted table, which shrinks from round to round.
PARTITION_LINKS = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that occurs in ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component``; two nodes share a component if a chain of links
    joins them.  Each round merges every node into the neighbour (or itself) that comes first
    by a hash of the ids, and keeps only the links between different merged nodes.  A star
    takes two rounds, and as hashes rise and fall at random along a chain, a long chain loses
    a constant share of its nodes each round.  The links of a node are reduced by an
    aggregate, never gathered.

    A round is one job, whose links are checkpointed, so a lost executor does not repeat
    earlier rounds.  The rounds' merges are put together once, at the end.

    An empty table gives an empty result; repeated links and links of a node with itself
    change nothing.
    """
    shared_root(links.sparkSession)
    order = lambda node: F.struct(F.xxhash64(node), F.col(node).alias("node"))
    links = links.select("a", "b").distinct().checkpoint()
    rounds = []
    while n := links.count():
        link = lambda a, b: F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        merged = (
            links.select(F.inline(F.array(link("a", "b"), link("b", "a")))).groupBy("node").agg(F.min(order("other")).alias("first"))
            .select("node", F.least(order("node"), "first")["node"].alias("component"))
        )
        rounds.append(merged)
        side = lambda c: merged.select(F.col("node").alias(c), F.col("component").alias(f"{c}_to"))
        parts = max(links.sparkSession.sparkContext.defaultParallelism, n // PARTITION_LINKS)
        links = (
            links.join(side("a"), "a").join(side("b"), "b")
            .select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
            .filter("a <> b").distinct().coalesce(parts).checkpoint()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[0]
    for merged in rounds[1:]:
        moved = merged.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = labels.join(moved, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
    return labels.checkpoint()
