"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path


def save(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a, b``, longs); the component is its smallest id.

    Each round merges every vertex into its smallest neighbour and rewrites the
    edges between what is left. At least half of the vertices that still have
    edges go away each time. All steps are aggregates and joins by vertex, so a
    vertex with very many edges is combined before the shuffle.
    """
    spark: SparkSession = edges.sparkSession
    edges = save(edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                              F.greatest("a", "b").alias("b")).distinct(), "edges")
    label = None
    while not edges.isEmpty():
        lower = edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("parent"))
        # A vertex moves to its parent's parent where the parent moves as well.
        up = lower.select(F.col("id").alias("parent"), F.col("parent").alias("higher"))
        moved = save(lower.join(up, "parent", "left")
                     .select("id", F.coalesce("higher", "parent").alias("parent")), "moves")
        if label is None:
            label = moved.union(edges.select("a", "a")).groupBy("id").agg(
                F.min("parent").alias("component"))
        else:
            label = (label.join(moved.select(F.col("id").alias("component"), "parent"),
                                "component", "left")
                     .select("id", F.coalesce("parent", "component").alias("component")))
        label = save(label, "labels")
        for end in ("a", "b"):
            edges = (edges.join(moved.withColumnRenamed("id", end), end, "left")
                     .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        edges = save(edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                                  F.greatest("a", "b").alias("b")).distinct(), "edges")
    if label is None:
        return spark.createDataFrame([], "id long, component long")
    return label
