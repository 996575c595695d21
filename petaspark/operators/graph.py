"""Connected components by alternating star contraction, as DataFrame joins.

Edges point from the larger to the smaller id.  In each round a node first hands the smallest id
around it to its larger neighbours, then links its smaller neighbours to the smallest of them.  Both
steps keep what is connected and never add edges, so a few rounds turn every component into a star
around its smallest id.  Steps are checkpointed to the shared checkpoint folder, so lineage stays
short and a lost executor costs one step at most.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petaspark.session import ensure_checkpoint_dir

#: Edges that a task of a contraction step handles, about, and the least number of tasks.
TASK_EDGES, LEAST_TASKS = 10_000, 8


def star_forest(edges: DataFrame) -> DataFrame:
    """Undirected ``edges(src, dst)`` to ``(id, root)``: the smallest id connected to each larger one."""
    ensure_checkpoint_dir(edges.sparkSession)
    stars = (edges.where("src != dst").select(F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("root"))
             .distinct().checkpoint())
    # The edges never grow in number.  A step writes a file or two a task, so few edges get few tasks.
    tasks = max(LEAST_TASKS, ceil(stars.count() / TASK_EDGES))
    stars = stars.coalesce(tasks)
    while True:
        # An id that stands twice has two roots, or is a root with a smaller neighbour.
        ends = stars.select("id", F.lit(1).alias("ids"), F.lit(0).alias("roots")).unionAll(stars.select("root", F.lit(0), F.lit(1)))
        if ends.groupBy("id").agg(F.sum("ids").alias("ids"), F.max("roots").alias("roots")).where("ids > 0 and ids + roots > 1").isEmpty():
            return stars
        around = stars.unionAll(stars.select(F.col("root").alias("id"), F.col("id").alias("root")))
        lowest = around.groupBy(F.col("id").alias("root")).agg(F.min("root").alias("low"))
        stars = (stars.join(lowest, "root").select("id", F.least("root", "low").alias("root"))
                 .coalesce(tasks).distinct().coalesce(tasks).checkpoint())
        lowest = stars.groupBy("id").agg(F.min("root").alias("low"))
        moved = stars.join(lowest, "id").where("root != low").select(F.col("root").alias("id"), F.col("low").alias("root"))
        stars = (moved.unionAll(lowest.withColumnRenamed("low", "root"))
                 .coalesce(tasks).distinct().coalesce(tasks).checkpoint())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``, the smallest id.

    Edges with an end that is not among the nodes connect nothing.
    """
    nodes = nodes.select("id").distinct()
    for end in ("src", "dst"):
        edges = edges.join(nodes.withColumnRenamed("id", end), end, "left_semi")
    return nodes.join(star_forest(edges), "id", "left").select("id", F.coalesce("root", "id").alias("component"))
