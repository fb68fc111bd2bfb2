"""Connected components of links between documents, as DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.tables import new_workspace


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to:
    one row (node, component) per node.

    In every round a node takes the smallest label among its neighbours and
    then the label of that label, so long chains shrink quickly.  Labels are
    written to the shared checkpoint folder after each round; the number of
    changes is all that reaches the driver.
    """
    spark = links.sparkSession
    folder = new_workspace(spark, "components")
    links.select("a", "b").union(links.select("b", "a")).distinct().write.parquet(f"{folder}/links")
    both = spark.read.parquet(f"{folder}/links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    step = 0
    while True:
        step += 1
        labels.write.parquet(f"{folder}/{step}")
        now = spark.read.parquet(f"{folder}/{step}")
        near = (both.join(now, F.col("b") == F.col("node")).groupBy(F.col("a").alias("of"))
                .agg(F.min("component").alias("near")))
        lower = now.join(near, F.col("node") == F.col("of")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        of_label = now.select(F.col("node").alias("label"), F.col("component").alias("label_component"))
        labels = lower.join(of_label, F.col("component") == F.col("label")).select(
            "node", "before", F.least("component", "label_component").alias("component"))
        labels.write.parquet(f"{folder}/{step}-next")
        labels = spark.read.parquet(f"{folder}/{step}-next")
        if labels.where("component != before").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
