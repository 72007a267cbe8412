"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns ``node`` and ``component``, the smallest node that it is connected with, for edges ``a``, ``b``.

    Alternates the large-star and small-star steps: each node hands the smallest node it knows to its
    larger neighbours, then to its smaller ones, until nothing changes.  Every round is a join and
    an aggregate over the edges, written to the checkpoint folder; nodes without edges don't appear.
    """
    edges = materialize(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (now := tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != seen:
        seen = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").union(least)
        edges = materialize(small.distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
