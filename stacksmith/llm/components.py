"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import BROADCAST_BYTES, stored


FEW_LINKS = 200_000  # so many are handled faster by one task than by a shuffle


def _gather(links: DataFrame, count: int) -> DataFrame:
    """``links`` in one partition if they are few, so that no aggregate on them needs a shuffle."""
    return links.coalesce(1) if count <= FEW_LINKS else links


def _star(links: DataFrame, larger: bool, count: int) -> DataFrame:
    """Link neighbours to the least one nearby instead of to each other.

    ``larger``: every node links its larger neighbours to the least node around it.
    Otherwise every node links its smaller neighbours, and itself, to the least of
    them.  Least nodes are aggregated before the shuffle, so a node may have any
    number of links.  They are sent to all tasks if the number of links, ``count``, is
    small.  Otherwise they are stored first, as adaptive execution splits a hub's links
    only in a join that does not follow from an aggregate on the same key.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    both = _gather(both, count)
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    least = F.broadcast(least) if 2 * count * 16 <= BROADCAST_BYTES else stored(least, "least-nodes")
    near = both.join(least, "a")
    moved = near.filter("b > a") if larger else near
    made = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        made = made.unionByName(least.select("a", F.col("m").alias("b")))
    return _gather(made.filter("a <> b"), count).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (a, b); a component is its least node.

    Alternates the two star steps until every node is linked to its component's
    least node alone.  That takes about as many rounds as the logarithm of the
    number of nodes, and each round is a stored table.
    """
    now = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    state = None
    while True:
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if found == state:
            break
        if state is None and found[0] <= FEW_LINKS:
            now = stored(_gather(now, found[0]), "few-links")  # one file instead of one per partition
        state = found
        near = _star(now, larger=True, count=found[0])
        now = stored(_star(near, larger=False, count=2 * found[0]), "links")
    named = now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
    return _gather(named, found[0])
