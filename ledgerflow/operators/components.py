"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing.  The first ties every
node's larger neighbours to its smallest neighbour, the second ties a node and
its smaller neighbours to the smallest of them.  Both keep components intact
and shrink paths geometrically, so the number of rounds grows with the
logarithm of the longest path.  All state lives in tables of two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import store


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def connected_components(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component``: the smallest id reachable from each node that has an edge.

    Edges may repeat, point either way or join a node to itself; edges with a
    NULL end are ignored.  Nodes are whole numbers.  No edges give no rows.
    """
    ends = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    pairs = store(ends.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "components")
    alone = pairs.where("node = low").select("node", F.col("low").alias("component"))
    links = pairs.where("node > low")
    before, now = None, _fingerprint(links)
    while now != before:
        both = links.union(links.select("low", "node")).toDF("node", "low")
        nearest = store(both.groupBy("node").agg(F.min("low").alias("nearest"))
                        .where("nearest < node").withColumnRenamed("node", "low"), "components")
        raised = store(links.join(nearest, "low", "left")
                       .select("node", F.coalesce("nearest", "low").alias("low")).distinct(), "components")
        lowest = store(raised.groupBy("node").agg(F.min("low").alias("lowest")), "components")
        links = store(raised.join(lowest, "node").where("low > lowest").select("low", "lowest")
                      .union(lowest).toDF("node", "low").distinct(), "components")
        before, now = now, _fingerprint(links)
    labels = links.withColumnRenamed("low", "component")
    roots = labels.select(F.col("component").alias("node"), "component")
    return labels.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
