"""Following steps from record to record, however long the chain, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.session import stored


def follow_chains(steps: DataFrame) -> DataFrame:
    """``(sub, lead, hops)``: where the steps from each ``sub`` end, and after how many.

    ``steps`` has one row ``(sub, lead)`` per sub.  A chain ends at a record without a
    step.  A loop has no end, so it is cut at its lowest id, which keeps no row.

    Every round joins the table with itself and doubles the steps taken, so a chain of
    a million records needs twenty rounds.  ``low`` is the lowest id passed so far.
    """
    now = steps.select("sub", "lead", F.lit(1).cast("bigint").alias("hops"), F.col("sub").alias("low"))
    taken, before = 1, None
    while True:
        now = stored(now, "steps")
        ahead = now.select(
            F.col("sub").alias("lead"), F.col("lead").alias("next_lead"), F.col("hops").alias("more"), F.col("low").alias("next_low")
        )
        seen = stored(now.join(ahead, "lead", "left"), "steps-ahead")
        moving = seen.filter("next_lead IS NOT NULL")
        n_moving = moving.count()
        if n_moving == 0:
            return now.select("sub", "lead", "hops")
        if n_moving == before and taken >= n_moving:
            # No chain ended in the last round, so none is left, and every loop was passed whole.
            cut = moving.select(F.col("next_low").alias("sub")).distinct()
            return follow_chains(steps.join(cut, "sub", "left_anti"))
        now = seen.select(
            "sub",
            F.coalesce("next_lead", "lead").alias("lead"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"),
            F.least("low", "next_low").alias("low"),
        )
        taken, before = 2 * taken, n_moving


def linked_clusters(links: DataFrame) -> DataFrame:
    """``(node, cluster)``: the lowest id that each node of ``links`` (a, b) reaches over any number of links.

    Each round, every node steps to its lowest neighbour if that is lower than itself.
    These steps hold no loop; their ends replace the nodes in the remaining links.
    """
    left = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    nodes = left.select(F.col("a").alias("node")).union(left.select("b")).distinct()
    found = stored(nodes.withColumn("cluster", F.col("node")), "clusters")
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        steps = both.groupBy(F.col("a").alias("sub")).agg(F.min("b").alias("lead")).filter("lead < sub")
        ends = follow_chains(steps).select("sub", "lead")

        def moved(df: DataFrame, column: str) -> DataFrame:
            end = ends.select(F.col("sub").alias(column), F.col("lead").alias("_end"))
            return df.join(end, column, "left").withColumn(column, F.coalesce("_end", column)).drop("_end")

        found = stored(moved(found, "cluster"), "clusters")
        left = stored(moved(moved(left, "a"), "b").select("a", "b").filter("a <> b").distinct(), "links")
    return found.select("node", "cluster")
