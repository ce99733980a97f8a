"""Measures of a whole link graph: hubs and authorities, and how many clicks pages are apart."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import kept_table

#: Registers per sketch, as a power of two: 2 KB a node, with a standard error of 2.3 %.
SKETCH_BITS = 11


def hubs_and_authorities(nodes: DataFrame, edges: DataFrame, iterations: int = 10) -> DataFrame:
    """``node_id, authority, hub`` after ``iterations`` of Kleinberg's method, all hubs starting at 1.

    A node's authority is the sum of the hub scores that link to it, its hub score
    the sum of the authorities that it links to; both are scaled to length 1. Each
    half of a step is one join and one sum with partial sums on every task, and only
    the lengths reach the driver.
    """
    edges = kept_table(edges.select("src", "dst"), "edges")
    hubs = edges.select("src").distinct().withColumn("hub", F.lit(1.0))
    authorities = edges.select("dst").distinct().withColumn("authority", F.lit(0.0))
    length = lambda scores, name: math.sqrt(scores.agg(F.sum(F.col(name) * F.col(name))).first()[0] or 0.0) or 1.0
    for _ in range(iterations):
        authorities = kept_table(edges.join(hubs, "src").groupBy("dst").agg(F.sum("hub").alias("authority")), "authorities")
        hubs = kept_table(edges.join(authorities, "dst").groupBy("src").agg(F.sum("authority").alias("hub")), "hubs")
        hubs = hubs.withColumn("hub", F.col("hub") / length(hubs, "hub"))
    authorities = authorities.select(F.col("dst").alias("node_id"), (F.col("authority") / length(authorities, "authority")).alias("authority"))
    found = nodes.select("node_id").join(authorities, "node_id", "left").join(hubs.withColumnRenamed("src", "node_id"), "node_id", "left")
    return found.select("node_id", *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("authority", "hub")))


def pairs_within_clicks(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``clicks, n_pairs``: about how many ordered pairs of different nodes are at most so many links apart.

    Every node has a sketch of the nodes it can reach, at first itself. In each round it
    adds the sketches of the nodes it links to, so after ``n`` rounds it covers all
    within ``n`` clicks (Palmer, Gibbons and Faloutsos, 2002). Rounds end when no sketch
    changes. Sketches have a fixed size and are merged on each task before they move.
    Joins are sort-merge joins: a broadcast in every round would send its table through the driver.
    """
    spark = nodes.sparkSession
    edges = kept_table(edges.select("src", "dst"), "edges")
    first = nodes.groupBy("node_id").agg(F.hll_sketch_agg("node_id", SKETCH_BITS).alias("sketch"))
    reached = kept_table(first.withColumn("n", F.lit(1.0)), "reached")
    rows, total, n_nodes = [], 0, nodes.count()
    while True:
        theirs = edges.join(reached.select(F.col("node_id").alias("dst"), "sketch").hint("merge"), "dst").select(F.col("src").alias("node_id"), "sketch")
        merged = reached.select("node_id", "sketch").unionByName(theirs).groupBy("node_id").agg(F.hll_union_agg("sketch").alias("sketch"))
        merged = merged.join(reached.select("node_id", F.col("n").alias("before")).hint("merge"), "node_id")
        merged = merged.withColumn("n", F.hll_sketch_estimate("sketch").cast("double"))
        reached = kept_table(merged.select("node_id", "sketch", "n", (F.col("n") > F.col("before")).alias("grown")), "reached")
        found = reached.agg(F.sum("n").alias("n"), F.bool_or("grown").alias("grown")).first()
        if not found.grown:
            return spark.createDataFrame(rows, "clicks INT, n_pairs BIGINT")
        total = max(total, round(found.n) - n_nodes)
        rows.append((len(rows) + 1, total))
