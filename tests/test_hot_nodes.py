"""A node with very many links doesn't leave them all to one task."""

from pyspark.sql import functions as F

from linkrank.operators.components import _step


def test_links_of_a_hot_node_are_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        ids = spark.range(0, 60_000, numPartitions=6)
        edges = _step(ids.select(F.xxhash64("id").alias("src"), F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("dst")))
        labels = _step(ids.select(F.col("id").alias("dst"), F.xxhash64("id").alias("label")))
        joined = edges.join(labels, "dst")
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
