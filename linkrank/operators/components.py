"""Graph traversals as iterated joins: connected components, strongly
connected components and breadth-first hop counts.

Every round is a DataFrame plan (join + partial aggregation) whose result is
checkpointed, so the lineage stays short and a lost executor costs one round.
Rounds repeat until nothing changes; there is no cap on the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import Graph
from linkrank.operators.rank import loop_partitions, shuffle_width
from linkrank.session import checkpoint_dir, kept_table


def _undirected_pairs(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, as ``(u, v)`` with ``u < v``."""
    return edges.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour (itself included)."""
    both = pairs.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        pairs.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (
        both.join(low, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.least("b", "m").alias("u"), F.greatest("b", "m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    low = pairs.groupBy("v").agg(F.min("u").alias("m"))
    joined = pairs.join(low, "v")
    to_min = joined.select(F.least("u", "m").alias("u"), F.greatest("u", "m").alias("v"))
    self_to_min = low.select(F.col("m").alias("u"), F.col("v"))
    return to_min.unionByName(self_to_min).where(F.col("u") != F.col("v")).distinct()


def star_forest(pairs: DataFrame) -> DataFrame:
    """``u, v``: every node ``v`` of a component linked to its smallest node ``u``, itself left out.

    ``pairs`` holds undirected links as ``u < v`` of any ordered type. Alternating
    large-star and small-star rounds (Kiveris et al., 2014) turn every component
    into a star around its smallest node in O(log^2 n) rounds.
    """
    checkpoint_dir(pairs.sparkSession)
    pairs = pairs.distinct().checkpoint()
    while True:
        # Disjoint stars: a leaf (v) has one centre and is no centre (u) itself.
        ends = pairs.select(F.col("v").alias("node"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
            pairs.select(F.col("u").alias("node"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
        )
        crossed = ends.groupBy("node").agg((F.sum("leaf") + F.max("centre")).alias("roles")).where(F.col("roles") > 1)
        if crossed.isEmpty():
            return pairs
        pairs = _small_star(_large_star(pairs)).checkpoint()


def weakly_connected_components(graph: Graph) -> DataFrame:
    """``node_id, component, component_size``: component is the smallest name in it.

    Component sizes are counted with an aggregation and joined back, which
    adaptive execution splits when one component holds most nodes.
    """
    stars = star_forest(_undirected_pairs(graph.edges))
    nodes = graph.nodes.select("node_id")
    labelled = nodes.join(stars, nodes.node_id == stars.v, "left").select(
        "node_id", F.coalesce(F.col("u"), F.col("node_id")).alias("component")
    )
    labelled = labelled.checkpoint()
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("node_id", "component", "component_size")


def _step(df: DataFrame) -> DataFrame:
    """One step of a traversal as a table of its own.

    Joins between such tables are planned while they run: a small side is
    broadcast, and the links of a hot node are split over several tasks.
    """
    return kept_table(df, "traversal")


def _propagate_min(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Forward min-label propagation to a fixed point; ``labels``: ``node_id, label``."""
    while True:
        sent = edges.join(labels.select(F.col("node_id").alias("src"), F.col("label").alias("l")), "src")
        best = sent.groupBy("dst").agg(F.min("l").alias("l"))
        nxt = labels.join(best, labels.node_id == best.dst, "left").select(
            "node_id", F.least("label", F.coalesce("l", "label")).alias("label"),
            (F.col("l") < F.col("label")).alias("changed"),
        )
        nxt = _step(nxt)
        if nxt.where(F.col("changed")).limit(1).count() == 0:
            return nxt.select("node_id", "label")
        labels = nxt.select("node_id", "label")


def strongly_connected_components(graph: Graph) -> DataFrame:
    """``node_id, component, component_size``: component is the smallest name in the SCC.

    Forward-backward colouring (Orzan, 2004): every remaining node takes the
    smallest name that reaches it (its colour); the node named by a colour
    then collects, walking links backwards inside its colour, exactly its
    strongly connected component, whose smallest name is that colour. Found
    components leave the graph and the next phase starts; each phase removes
    at least one component per colour. Before each colouring, nodes without a
    remaining in-link or out-link are split off as single-node components.
    """
    spark = graph.nodes.sparkSession
    with shuffle_width(spark, loop_partitions(spark, graph.edges.count())):
        return _strongly_connected_components(graph)


def _strongly_connected_components(graph: Graph) -> DataFrame:
    spark = graph.nodes.sparkSession
    nodes = _step(graph.nodes.select("node_id"))
    edges = _step(graph.edges.select("src", "dst"))
    found = None
    while nodes.limit(1).count():
        # Trim: a node with no remaining in-link or no remaining out-link is a
        # component of its own; dead ends and pure sources leave in one pass.
        has_out = edges.select(F.col("src").alias("node_id"))
        has_in = edges.select(F.col("dst").alias("node_id"))
        kept = nodes.join(has_out, "node_id", "left_semi").join(has_in, "node_id", "left_semi")
        trivial = _step(nodes.join(kept, "node_id", "left_anti").select("node_id", F.col("node_id").alias("colour")))
        if trivial.limit(1).count():
            found = trivial if found is None else _step(found.unionByName(trivial))
            nodes = _step(nodes.join(trivial, "node_id", "left_anti"))
            edges = _step(
                edges.join(trivial.select(F.col("node_id").alias("src")), "src", "left_anti").join(
                    trivial.select(F.col("node_id").alias("dst")), "dst", "left_anti"
                )
            )
            if nodes.limit(1).count() == 0:
                break
        colour = _propagate_min(nodes.select("node_id", F.col("node_id").alias("label")), edges)
        coloured = edges.join(colour.select(F.col("node_id").alias("src"), F.col("label").alias("cs")), "src").join(
            colour.select(F.col("node_id").alias("dst"), F.col("label").alias("cd")), "dst"
        )
        inside = _step(coloured.where(F.col("cs") == F.col("cd")).select(
            F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("cs").alias("colour")
        ))
        # Backward closure from each colour's root, staying inside the colour.
        reached = _step(colour.where(F.col("node_id") == F.col("label")).select("node_id", F.col("label").alias("colour")))
        while True:
            step = inside.join(reached.select(F.col("node_id").alias("src"), "colour"), ["src", "colour"]).select(
                F.col("dst").alias("node_id"), "colour"
            )
            new = step.join(reached, "node_id", "left_anti").distinct()
            new = _step(new)
            if new.limit(1).count() == 0:
                break
            reached = _step(reached.unionByName(new))
        found = reached if found is None else _step(found.unionByName(reached))
        nodes = _step(nodes.join(reached, "node_id", "left_anti"))
        edges = _step(
            edges.join(reached.select(F.col("node_id").alias("src")), "src", "left_anti").join(
                reached.select(F.col("node_id").alias("dst")), "dst", "left_anti"
            )
        )
    if found is None:
        return spark.createDataFrame([], "node_id STRING, component STRING, component_size BIGINT")
    sizes = found.groupBy("colour").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "colour").select("node_id", F.col("colour").alias("component"), "component_size")


def hops_from(graph: Graph, source: str) -> DataFrame:
    """``node_id, hops``: shortest directed path length from ``source`` (0 for itself).

    Breadth-first: each round joins the newest frontier with the edge table
    and keeps the targets not seen before. Unreachable nodes are absent; an
    unknown source gives no rows.
    """
    spark = graph.nodes.sparkSession
    with shuffle_width(spark, loop_partitions(spark, graph.edges.count())):
        return _hops_from(graph, source)


def _hops_from(graph: Graph, source: str) -> DataFrame:
    edges = _step(graph.edges.select("src", "dst"))
    seen = _step(graph.nodes.where(F.col("node_id") == F.lit(source)).select("node_id", F.lit(0).alias("hops")))
    frontier = seen
    hops = 0
    while frontier.limit(1).count():
        hops += 1
        nxt = (
            frontier.select(F.col("node_id").alias("src"))
            .join(edges, "src")
            .select(F.col("dst").alias("node_id"))
            .distinct()
            .join(seen, "node_id", "left_anti")
            .select("node_id", F.lit(hops).alias("hops"))
        )
        frontier = _step(nxt)
        seen = _step(seen.unionByName(frontier))
    return seen
