"""Communities of a graph by modularity, with the moves of the Louvain method made side by side.

Modularity is the share of links inside communities less what chance would put
there. Every node starts alone. In each round, nodes compare the communities of
their neighbours, and a random half of them move to where that adds most: if all
moved at once, neighbours would keep trading places. When few still move, each
community becomes one node of a smaller graph and the rounds start again, until
nothing merges.

Rounds work on the edge table and on sums per node and community, so that no
node's links are gathered. Adaptive execution may split the links of a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import star_forest
from linkrank.session import kept_table

#: A level ends when fewer than this share of its nodes move in a round.
SETTLED = 0.005


def _moved(labels: DataFrame, links: DataFrame, total: float, turn: int) -> DataFrame:
    """One round: ``node, community, weight`` of each node, and whether it has ``moved``."""
    there = labels.select(F.col("node").alias("v"), "community")
    near = links.join(there, "v").select(F.col("u").alias("node"), "community", "w")
    near = near.unionByName(labels.select("node", "community", F.lit(0).cast("long").alias("w")))  # staying is possible too
    near = near.groupBy("node", "community").agg(F.sum("w").alias("shared"))
    sizes = labels.groupBy("community").agg(F.sum("weight").alias("size"))
    near = near.join(sizes, "community").join(labels.select("node", F.col("community").alias("own"), "weight"), "node")
    stays = F.col("community") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("weight")).otherwise(0)
    gain = F.col("shared") - F.col("weight") * others / F.lit(total)
    best = F.max(F.struct(F.round(gain, 9).alias("gain"), stays.alias("stays"), F.col("community").alias("to")))["to"]
    chosen = near.groupBy("node", "own", "weight").agg(best.alias("best"))
    to = F.when(F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0, F.col("best")).otherwise(F.col("own"))
    chosen = chosen.select("node", to.alias("community"), "weight", (F.col("best") != F.col("own")).alias("moved"))
    # A written table has its true size, by which the next round picks its joins.
    return kept_table(chosen, "community-moves")


def _groups(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, community``: the nodes of one level (``node, weight``) after moves along its links (``u, v, w``)."""
    total = float(nodes.agg(F.sum("weight")).first()[0])
    labels, turn = nodes.select("node", F.col("node").alias("community"), "weight"), 0
    while True:
        turn += 1
        labels = _moved(labels, links, total, turn)
        share = labels.agg(F.avg(F.col("moved").cast("int"))).first()[0]
        labels = labels.drop("moved")
        if share <= SETTLED or turn >= 5 and share >= least:
            return labels.select("node", "community")
        least = share if turn == 1 else min(least, share)


def communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node_id, community, community_size`` for each node; the community is its smallest name.

    ``edges`` (``src, dst``) count without direction, and once. Every community is
    connected: one that falls apart is split, which never lowers its modularity.
    """
    pairs = edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).where("u <> v").distinct()
    pairs = kept_table(pairs, "pairs")
    links = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))).withColumn("w", F.lit(1).cast("long"))
    level = kept_table(links.groupBy(F.col("u").alias("node")).agg(F.sum("w").alias("weight")), "community-level")
    found = level.select("node", F.col("node").alias("community"))
    size = level.count()
    while size:
        moved = _groups(links, level)
        name = lambda column: moved.select(F.col("node").alias(column), F.col("community").alias(f"{column}_to"))
        found = found.withColumnRenamed("community", "at").join(name("at"), "at").select("node", F.col("at_to").alias("community"))
        found = kept_table(found, "communities")
        level = level.join(moved, "node").groupBy(F.col("community").alias("node")).agg(F.sum("weight").alias("weight"))
        level = kept_table(level, "community-level")
        links = links.join(name("u"), "u").join(name("v"), "v").where("u_to <> v_to")
        links = kept_table(links.groupBy(F.col("u_to").alias("u"), F.col("v_to").alias("v")).agg(F.sum("w").alias("w")), "community-links")
        before, size = size, level.count()
        if size == before:
            break
    side = lambda column: found.select(F.col("node").alias(column), F.col("community").alias(f"of_{column}"))
    inside = pairs.join(side("u"), "u").join(side("v"), "v").where("of_u = of_v").select("u", "v")
    smallest = star_forest(inside).select(F.col("v").alias("node_id"), F.col("u").alias("community"))
    named = nodes.select("node_id").join(smallest, "node_id", "left").withColumn("community", F.coalesce("community", "node_id"))
    named = kept_table(named, "named-communities")
    return named.join(named.groupBy("community").agg(F.count(F.lit(1)).alias("community_size")), "community").select(
        "node_id", "community", "community_size"
    )
