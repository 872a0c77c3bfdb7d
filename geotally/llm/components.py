"""Connected components of a graph given as a table of edges.

Each round, every vertex picks the smallest of itself and its neighbours and
the graph is contracted onto the picks; vertices of one component end up in
one representative.  Even rounds compare ids, which finishes star-shaped
graphs at once; odd rounds compare hashes of ids, which keeps long chains
from needing as many rounds as they have links.  Neighbours are reduced by
partial aggregation, so a vertex with very many links burdens no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.shared import stored


def _ranked(vertex: Column, round_no: int) -> Column:
    order = vertex if round_no % 2 == 0 else F.xxhash64(vertex, F.lit(round_no))
    return F.struct(order.alias("order"), vertex.alias("vertex"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex in ``edges`` (columns a, b; no nulls).

    ``component`` is the smallest vertex that can be reached.
    """
    both = edges.select("a", "b").union(edges.select("b", "a"))
    links = stored(both.where("a != b").distinct(), "components")
    picks = []
    while not links.isEmpty():
        n = len(picks)
        best = links.groupBy("a").agg(F.min(_ranked(F.col("b"), n)).alias("best"))
        pick = stored(best.select(
            "a", F.least("best", _ranked(F.col("a"), n))["vertex"].alias("pick")), "components")
        picks.append(pick)
        of_b = pick.select(F.col("a").alias("b"), F.col("pick").alias("pick_b"))
        links = stored(links.join(pick, "a").join(of_b, "b")
                       .select(F.col("pick").alias("a"), F.col("pick_b").alias("b"))
                       .where("a != b").distinct(), "components")
    if not picks:
        return links.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    final = picks[-1]
    for pick in reversed(picks[:-1]):
        later = final.select(F.col("a").alias("pick"), F.col("pick").alias("last"))
        final = pick.join(later, "pick", "left").select(
            "a", F.coalesce("last", "pick").alias("pick"))
    # A pick is a member of its component, so its own row takes part in the minimum.
    smallest = final.groupBy("pick").agg(
        F.least(F.min("a"), F.col("pick")).alias("component"))
    return final.join(smallest, "pick").select(F.col("a").alias("vertex"), "component")
