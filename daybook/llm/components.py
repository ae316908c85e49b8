"""Connected components of a graph whose links never meet in one place.

Every round points each node at the smallest label among its neighbours and
then follows pointers, so the number of rounds grows with the logarithm of the
longest chain. Links between labels are rewritten and deduplicated each round;
grouped minima combine before the shuffle, so a node with very many links
costs one row per task, and joins deal its rows over many tasks. Each round is
written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved

SPREAD = 256  # tasks that the rows of one key are dealt over


def looked_up(rows: DataFrame, key: str, table: DataFrame, by: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key``.

    The rows of a key are dealt over ``SPREAD`` parts by a hash of their column
    ``by``, and ``table`` is copied to the parts in use only. So a key that fills
    most rows makes no large task, and a rare one costs no needless copies.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
    return dealt.join(dealt.select(key, "_part").distinct().join(table, key), [key, "_part"], how).drop("_part")


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) → one row (node, root) per linked node; root is its component's smallest.

    The links are contracted round by round: each node hooks onto its smallest
    neighbour, the hooks are followed to their ends, and the links are
    rewritten between those ends until none is left.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a"))
    edges = saved(both.distinct(), "links")
    labels = saved(edges.select(F.col("a").alias("node")).distinct()
                   .withColumn("root", F.col("node")), "labels")
    while not edges.isEmpty():
        hooks = edges.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("up"))
        hooks = _followed(saved(hooks, "hooks"))
        ends = hooks.select("node", "up")
        labels = saved(looked_up(labels, "root", ends.toDF("root", "up"), "node", "left")
                       .select("node", F.coalesce("up", "root").alias("root")), "labels")
        moved = looked_up(looked_up(edges, "a", ends.toDF("a", "x"), "b"), "b", ends.toDF("b", "y"), "a")
        edges = saved(moved.where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    return labels


def _followed(hooks: DataFrame) -> DataFrame:
    """Point every node at the end of its chain of hooks (hooks only lead to smaller nodes)."""
    while True:
        above = hooks.toDF("up", "top")
        joined = saved(looked_up(hooks, "up", above, "node").select("node", "up", "top"), "hooks")
        moved = not joined.where("up <> top").isEmpty()
        hooks = joined.select("node", F.col("top").alias("up"))
        if not moved:
            return hooks
