"""Sharding that keeps linked documents together in shards of equal row counts.

Balanced label propagation: documents start in hashed shards, and the members of a
group (here: equal texts) vote with them.  A group moves as a whole to the shard that
most of its members are in and that has room for it.  Large groups choose first, one
by one.  Small ones choose in rounds: where more want a shard than fit, some are
refused and take their next-best shard in the following round.  Unlinked documents
are the ballast: they fill the shards up, so that row counts differ by one at most.

A group that fits into no shard is spread over the room that is left, in one stretch.
At most one group is thus cut at each border between two shards.

Votes are aggregated before the shuffle.  A group of any size costs a row per member
and never its pairs.

Defined cases: a NULL text has no group; repeated ids are separate rows; empty
tables give an empty result.  Only the named columns are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import small, stored
from stacksmith.operators.keys import assign_ids

DRAWS = 1024  # small groups are accepted or refused in so many hashed lots per shard


def quotas(n_rows: int, n_shards: int) -> list[int]:
    """Rows per shard; they differ by one at most."""
    return [n_rows // n_shards + (k < n_rows % n_shards) for k in range(n_shards)]


def _pick(values: list[int], at: Column) -> Column:
    return F.element_at(F.array(*(F.lit(v).cast("bigint") for v in values)), (at + 1).cast("int"))


def _place_large(groups: DataFrame, room: list[int]) -> list[tuple[int, int]]:
    """(link, shard) of groups that fit, the largest first; takes their rows from ``room``."""
    placed = []
    for g in sorted(groups.collect(), key=lambda g: (-g["members"], g["link"])):
        votes = {v["shard"]: v["n"] for v in g["votes"]}
        fitting = [k for k, free in enumerate(room) if free >= g["members"]]
        if fitting:
            shard = max(fitting, key=lambda k: (votes.get(k, 0), room[k], -k))
            room[shard] -= g["members"]
            placed.append((g["link"], shard))
    return placed


def _place_small(groups: DataFrame, room: list[int], rounds: int) -> list[DataFrame]:
    """(link, shard) of groups that found room, a table per round; takes their rows from ``room``."""
    spark, placed = groups.sparkSession, []
    open_shards = [k for k, free in enumerate(room) if free]
    for turn in range(rounds):
        if not open_shards:
            break
        wanted = F.filter("votes", lambda v: v["shard"].isin(open_shards))
        other = _pick(open_shards, F.pmod(F.xxhash64("link", F.lit(turn), F.lit("other")), F.lit(len(open_shards))))
        choosing = groups.withColumn("goal", F.coalesce(F.get(wanted, F.lit(0))["shard"], other).cast("int")).withColumn(
            "lot", F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(DRAWS)).cast("int")
        )
        lots = choosing.groupBy("goal", "lot").agg(F.sum("members").alias("rows")).orderBy("goal", "lot").collect()
        accepted, full = [], set()
        for r in lots:
            if r["rows"] <= room[r["goal"]]:
                room[r["goal"]] -= r["rows"]
                accepted.append((r["goal"], r["lot"]))
            else:
                full.add(r["goal"])
        chosen = F.broadcast(spark.createDataFrame(accepted, "goal int, lot int"))
        placed.append(choosing.join(chosen, ["goal", "lot"]).select("link", F.col("goal").alias("label")))
        if not full:
            break
        groups = stored(choosing.join(chosen, ["goal", "lot"], "left_anti").select("link", "members", "votes"), "shard-round")
        open_shards = [k for k in open_shards if k not in full]
    return placed


def shard_documents(
    documents: DataFrame,
    n_shards: int = 8,
    rounds: int | None = None,
    doc: str = "doc_id",
    text: str = "text",
    most_large: int = 10_000,
) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, link, shard, slot``.

    ``size`` is the text's UTF-8 length plus one; ``slot`` counts from 0 without
    gaps inside a shard.  Groups choose for at most ``rounds`` rounds, by default until
    all are placed or no shard has room.  At most ``most_large`` groups count as large.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = stored(
        documents.select(
            F.col(doc).alias("doc_id"),
            (F.octet_length(content) + 1).cast("bigint").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            F.when(F.col(text).isNotNull(), F.xxhash64(F.crc32(content.cast("binary")), content)).alias("link"),
        ).withColumn("row", F.xxhash64("doc_id")),
        "shard-rows",
    )
    n_rows = rows.count()
    quota = quotas(n_rows, n_shards)
    room = list(quota)
    first = F.pmod(F.xxhash64("row", F.lit("start")), F.lit(n_shards)).cast("int")
    votes = rows.filter("link IS NOT NULL").groupBy("link", first.alias("shard")).agg(F.count(F.lit(1)).alias("n"))
    ranked = F.sort_array(F.collect_list(F.struct("n", (-F.col("shard")).alias("order"), "shard")), asc=False)
    groups = stored(
        votes.groupBy("link").agg(F.sum("n").alias("members"), ranked.alias("votes")).filter("members > 1"), "shard-groups"
    )
    is_large = F.col("members") * most_large >= n_rows
    large = rows.sparkSession.createDataFrame(_place_large(groups.filter(is_large), room), "link bigint, label int")
    labels = stored(reduce(DataFrame.unionByName, _place_small(groups.filter(~is_large), room, rounds or n_shards), large), "shard-labels")

    # Placed groups come first, shard by shard; all other rows follow and fill the room that is left.
    labelled = rows.join(small(labels, row_bytes=16), "link", "left").withColumn("label", F.coalesce("label", F.lit(n_shards)))
    placed = assign_ids(labelled, ["label", "link", "doc_id"], 0, out="place")
    taken = [q - free for q, free in zip(quota, room)]
    starts = [sum(taken[:k]) for k in range(n_shards + 1)]
    fills = [sum(room[:k]) for k in range(n_shards)]
    rest = F.col("place") - starts[n_shards]
    fill = reduce(lambda low, k: F.when(rest >= fills[k], k).otherwise(low), range(1, n_shards), F.lit(0))
    is_placed = F.col("label") < n_shards
    shard = F.when(is_placed, F.col("label")).otherwise(fill).cast("int")
    slot = F.when(is_placed, F.col("place") - _pick(starts, F.col("label"))).otherwise(
        rest - _pick(fills, F.col("shard")) + _pick(taken, F.col("shard"))
    )
    return placed.withColumn("shard", shard).select("doc_id", "size", "text_crc32", "link", "shard", slot.alias("slot"))


def cut_groups(sharded: DataFrame) -> DataFrame:
    """Groups of linked documents that lie in more than one shard, with their shard counts."""
    return (
        sharded.filter("link IS NOT NULL").groupBy("link").agg(F.count_distinct("shard").alias("n_shards"))
        .filter("n_shards > 1")
    )
