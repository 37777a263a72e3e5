"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node``, ``root`` for every node of the links ``a``, ``b``; the root is the smallest node reached.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is
    checkpointed, and rounds grow with the logarithm of the number of nodes. Nodes are
    compared as they sort, none may be null, and repeated links count once. A node
    that links a large share of all others is aggregated before it is shuffled, and
    the joins on it are left to adaptive splitting. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        least = least.select("a", F.least("a", "low").alias("low"))
        links = (both.where(F.col("b") > F.col("a")).join(least, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        links = (links.join(least, "a").select(F.explode(F.array(
                     F.struct("a", F.col("low").alias("b")),
                     F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").where(F.col("a") != F.col("b")).distinct().checkpoint())
        after = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
