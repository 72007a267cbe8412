"""Exact percentiles of groups of any size, by ranks over sorted partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrahex.session import materialize


def exact_percentiles(df: DataFrame, group: str, value: str, shares: list[float]) -> DataFrame:
    """``group`` and ``percentiles``, an array with the interpolated percentile of ``value`` for each of ``shares``.

    The percentile of share p lies at position p * (n - 1) of the n sorted values, between its closest ranks.
    Equal values are counted first.  The counts are sorted over all partitions, whose totals tell which ones hold the
    wanted ranks; only these are counted through, each by itself.  So no task ever holds a whole group.
    NULL values don't count, and a group that has no other isn't returned.  A NULL ``group`` is a group like others.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("g"), F.col(value).alias("v")).agg(F.count("*").alias("n"))
    runs = materialize(counts.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()))
    of_group = Window.partitionBy("g")
    parts = runs.groupBy("g", "part").agg(F.sum("n").alias("within")).select(
        "g", "part", "within", (F.sum("within").over(of_group.orderBy("part")) - F.col("within")).alias("before"), F.sum("within").over(of_group).alias("total"))
    position = F.transform(F.lit(shares), lambda p, i: F.struct(i.alias("i"), (p * (F.col("total") - 1)).alias("at")))
    ranks = F.flatten(F.transform(position, lambda p: F.array(*[
        F.struct(p["i"].alias("i"), p["at"].alias("at"), edge(p["at"]).cast("long").alias("rank")) for edge in (F.floor, F.ceil)])))
    here = F.filter(ranks, lambda r: (r["rank"] >= F.col("before")) & (r["rank"] < F.col("before") + F.col("within")))
    wanted = parts.select(F.col("g").alias("wg"), F.col("part").alias("wpart"), "before", here.alias("ranks")).where(F.size("ranks") > 0)
    near = runs.join(wanted, F.col("g").eqNullSafe(F.col("wg")) & (F.col("part") == F.col("wpart")))
    end = F.col("before") + F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
    found = near.withColumn("end", end).select("g", "v", F.explode(
        F.filter("ranks", lambda r: (r["rank"] >= F.col("end") - F.col("n")) & (r["rank"] < F.col("end")))).alias("r"))
    low, high, part = F.min("v"), F.max("v"), F.first("r.at") - F.floor(F.first("r.at"))
    each = found.groupBy("g", "r.i").agg((low * (1 - part) + high * part).alias("q"))
    return each.groupBy(F.col("g").alias(group)).agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "q"))), lambda s: s["q"]).alias("percentiles"))
