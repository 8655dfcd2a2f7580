"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of `edges (a long, b long)`: node, component (its smallest node).

    Contraction: every round maps each node to the least of itself and its neighbours and keeps the
    edges between different images. "Least" is by the id under a new random bit mask per round, so
    long chains shrink by a constant factor too. Minima are pre-aggregated and the joins read
    stored tables on both sides, so a node with very many edges can be split over tasks. Null
    ends and loops are ignored; an empty table has no components."""
    rng = random.Random(7)
    edges = stored(_undirected(edges.where("a != b").select("a", "b")), "edges")
    steps = []
    while not edges.isEmpty():
        mask = F.lit(rng.getrandbits(62))
        least = (edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
                 .union(edges.select("b", "a"))
                 .groupBy("node").agg(F.min(F.col("other").bitwiseXOR(mask)).alias("m")))
        step = stored(least.select("node", F.least(F.col("m"), F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask)
                                   .alias("image")), "contraction")
        steps.append(step)
        a, b = (step.select(F.col("node").alias(c), F.col("image").alias(f"{c}_image")) for c in "ab")
        moved = edges.join(a, "a").join(b, "b").select(F.col("a_image").alias("a"), F.col("b_image").alias("b"))
        edges = stored(_undirected(moved.where("a != b")), "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps[0].select("node", F.col("image").alias("root"))
    for step in steps[1:]:
        roots = (roots.join(step.select(F.col("node").alias("root"), "image"), "root", "left")
                 .select("node", F.coalesce("image", "root").alias("root")))
    roots = stored(roots, "roots")
    smallest = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "root").select("node", "component")


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
