"""Connected groups: of any graph given as edges, and of customer ids that
share an identifier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlake.sinks.scratch import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of a graph with the smallest node it reaches.

    ``edges`` holds one row per undirected link; nulls and self-links are
    ignored. Returns ``node, component`` for every node that has a link to
    another one. Both columns must have one orderable type.

    Two steps alternate until nothing changes. In the first, every node hangs
    its larger neighbours onto its smallest neighbour; in the second, it hangs
    its smaller neighbours there. Paths halve in length, so a chain of n nodes
    settles in about log n rounds whatever its order. A step is one
    pre-aggregated minimum per node and one join, and the edges never grow
    beyond their first number. Edges are checkpointed after every round, so a
    lost executor costs one round at most.
    """
    links = (edges.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("lo") != F.col("hi"))))
    links = cut_lineage(links.distinct())
    before = None
    while True:
        links = cut_lineage(_hang_small(_hang_large(links)))
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("lo", "hi"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _hang_large(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and
    its neighbours."""
    smallest = links.groupBy(F.col("hi").alias("at")).agg(F.min("lo").alias("low"))
    larger = links.select(F.col("lo").alias("at"), "hi")
    return (larger.join(smallest, "at", "left")
            .select(F.coalesce("low", "at").alias("lo"), "hi").distinct())


def _hang_small(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = (links.join(smallest, "hi").where(F.col("lo") != F.col("low"))
             .select(F.col("low").alias("lo"), F.col("lo").alias("hi")))
    return (smallest.select(F.col("low").alias("lo"), "hi")
            .unionByName(moved).distinct())


def identity_clusters(clientes: DataFrame, id_col: str = "IDCLIENTE",
                      link_cols: Sequence[str] = ("CPF", "CNH", "TELEFONE")) -> DataFrame:
    """Label every id with the smallest id reachable through shared values.

    Ids sharing a value are linked to the smallest of them, never to each
    other, so a value shared by millions of ids costs millions of edges, not
    their square. Links are followed to any length.
    """
    ids = clientes.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull()).distinct()
    members = None
    for c in link_cols:
        m = clientes.where(F.col(c).isNotNull() & F.col(id_col).isNotNull()).select(
            F.col(id_col).alias("id"), F.concat(F.lit(c + ":"), F.col(c)).alias("g"))
        members = m if members is None else members.unionByName(m)
    members = cut_lineage(members.distinct())
    first = members.groupBy("g").agg(F.min("id").alias("first"))
    found = connected_components(members.join(first, "g"), "first", "id")
    labels = cut_lineage(ids.join(found, ids["id"] == found["node"], "left")
                         .select("id", F.coalesce("component", "id").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias(id_col), F.col("label").alias("cluster_id"),
                    "cluster_size"))
