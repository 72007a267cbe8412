"""Deals documents into shards of bounded size with extendible hashing.

A shard is a prefix of the hash's bits.  Only a shard over the limit is split on another bit, so
the directory is deep where the data is dense and shallow elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrahex.session import materialize

#: Bits beyond the directory's expected depth that are counted in one pass.
SPARE_BITS = 4


def assign_shards(docs: DataFrame, limit_bytes: int = 64 << 20, key: str = "doc_id") -> DataFrame:
    """Returns ``key``, ``n_bytes``, ``shard`` (the bits of its prefix) and ``depth`` for every row.

    ``n_bytes`` is the length of ``text`` in UTF-8, 0 for NULL.  No shard is larger than
    ``limit_bytes``, unless it is one row.  Rows with the same key stay together while they fit; beyond that
    bits of the text's hash, then of the row's place in the input, part them.  An empty table has no shards.
    """
    bits = lambda c: F.lpad(F.bin(c), 64, "0")
    rows = materialize(docs.select(
        F.col(key), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(F.col(key)).alias("a"), F.xxhash64("text").alias("b"), F.monotonically_increasing_id().alias("c")))
    rows = rows.withColumn("bits", F.concat(bits("a"), bits("b"), bits(F.xxhash64("c"))))
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    low, high = 0, max(0, math.ceil(math.log2(max(total, 1) / limit_bytes))) + SPARE_BITS
    done, left = [], rows
    while True:
        cells = materialize(left.groupBy(F.substring("bits", 1, high).alias("cell")).agg(F.sum("n_bytes").alias("size"), F.count("*").alias("n")))
        prefixes = cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth")).withColumn(
            "shard", F.expr("substring(cell, 1, depth)"))
        fits = prefixes.groupBy("shard", "depth").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).where(
            (F.col("size") <= limit_bytes) | (F.col("n") == 1))
        directory = materialize(prefixes.select("cell", "shard", "depth").join(fits, ["shard", "depth"]).groupBy("cell").agg(
            F.min_by("shard", "depth").alias("shard"), F.min("depth").alias("depth")))
        placed = left.withColumn("cell", F.substring("bits", 1, high))
        done.append(placed.join(directory, "cell").select(key, "n_bytes", "shard", "depth"))
        if high >= 192 or directory.count() == cells.count():
            break
        left = placed.join(directory, "cell", "left_anti").drop("cell")
        low, high = high + 1, min(192, high + 2 * SPARE_BITS)
    out = done[0]
    for more in done[1:]:
        out = out.union(more)
    return out
