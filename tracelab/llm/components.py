"""Connected components of a link table, found by rounds of joins and minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelab.llm.storage import stored


def _with_minimum(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest node among a and all of a's partners."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(least, "a").select("a", "b", F.least("a", "low").alias("low"))


def _pairs(edges: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """Several edges (a, b) made of each row, named by its columns."""
    made = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs])
    return edges.select(F.explode(made).alias("e")).select("e.*")


def _settled(edges: DataFrame) -> bool:
    """Whether every larger node has one partner, which has no smaller partner itself."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    nodes = ends.groupBy("e.node").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down"))
    return nodes.where("up + down > 1 and up > 0").agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node that has a link.

    ``links`` has long columns ``a`` and ``b``.  Every round first ties the larger
    partners of each node to its smallest partner, then the smaller ones, which halves
    the distances to the smallest node of the component; it ends when every node is tied
    to the smallest one alone.
    Nodes with any number of links are handled by joins alone.  Returns ``node`` and
    ``component``; null or self links are ignored.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, "links")
    while not _settled(edges):
        large = _pairs(_with_minimum(_pairs(edges, ("a", "b"), ("b", "a"))).where("b > a"), ("b", "low")).distinct()
        small = _with_minimum(large)
        edges = stored(_pairs(small, ("b", "low"), ("a", "low")).where("a != b").distinct(), "links")
    return _pairs(edges, ("a", "b"), ("b", "b")).toDF("node", "component").distinct()
