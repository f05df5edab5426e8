"""Incremental grouping of catalogue records that share a fingerprint.

A group ("metarecord") collects the bibs of one work; its master is the
best bib.  A run only looks at live bibs that are not yet a member of any
group, so existing groups, masters and memberships never change and a
second run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.operators.keys import assign_ids, next_id
from stacksmith.operators.ranking import best_per_group, desc_nulls_first_key
from stacksmith.session import stored


def live_unmapped_bibs(bibs: DataFrame, members: DataFrame) -> DataFrame:
    """Live bibs whose id is the source of no member row."""
    mapped = members.select(F.col("source").alias("id"))
    return bibs.filter(~F.col("deleted")).join(mapped, "id", "left_anti")


def grouping_candidates(bibs: DataFrame, members: DataFrame) -> DataFrame:
    """Live, unmapped bibs that carry a fingerprint."""
    return live_unmapped_bibs(bibs, members).filter(F.col("fingerprint").isNotNull())


def unmapped_bibs(bibs: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Live bibs in no group, with why: no fingerprint, a new one, or a group exists."""
    known = groups.select("fingerprint").distinct().withColumn("_known", F.lit(True))
    rows = live_unmapped_bibs(bibs, members).join(known, "fingerprint", "left")
    reason = (
        F.when(F.col("fingerprint").isNull(), "no_fingerprint")
        .when(F.col("_known").isNull(), "new_fingerprint")
        .otherwise("group_exists")
    )
    return rows.select("id", "fingerprint", "quality", reason.alias("reason"))


def ungrouped_fingerprints(bibs: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Fingerprints of live, unmapped bibs that no group carries yet."""
    fresh = grouping_candidates(bibs, members).join(
        groups.select("fingerprint"), "fingerprint", "left_anti"
    )
    return fresh.groupBy("fingerprint").agg(
        F.count(F.lit(1)).alias("n_bibs"),
        F.count(F.when(F.col("quality").isNull(), 1)).alias("n_null_quality"),
    )


def best_bib_per_fingerprint(bibs: DataFrame) -> DataFrame:
    """The would-be master of every fingerprint among live bibs.

    Best = highest quality with a missing quality ranking first, then the
    lowest id.  ``tied`` tells whether another bib has the best quality.
    Two aggregation rounds, both pre-aggregated per task: first per
    (fingerprint, quality), then per fingerprint.
    """
    live = bibs.filter(~F.col("deleted") & F.col("fingerprint").isNotNull())
    per_quality = live.groupBy("fingerprint", "quality").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id")
    )
    key = desc_nulls_first_key("quality")
    best = per_quality.groupBy("fingerprint").agg(
        F.sum("n").alias("n_bibs"),
        F.min(F.struct(key[0], key[1], F.col("min_id"), F.col("n"), F.col("quality"))).alias("b"),
    )
    return best.select(
        "fingerprint",
        F.col("b.min_id").alias("best_id"),
        F.col("b.quality").alias("best_quality"),
        F.col("n_bibs").cast("bigint").alias("n_bibs"),
        (F.col("b.n") > 1).alias("tied"),
    )


def refresh_groups(bibs: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """New groups: one per new fingerprint among live, unmapped bibs.

    The master is the best candidate of that fingerprint; ids continue after
    the highest existing group id in fingerprint order.  Returns the new
    rows only; ``append`` them to get the next groups table.
    """
    fresh = grouping_candidates(bibs, members).join(
        groups.select("fingerprint"), "fingerprint", "left_anti"
    )
    masters = best_per_group(
        fresh,
        ["fingerprint"],
        desc_nulls_first_key("quality") + [F.col("id")],
        ["id"],
    ).withColumnRenamed("id", "master_record")
    start = next_id(groups, "id")
    return assign_ids(masters, ["fingerprint"], start).select(
        "id", "fingerprint", "master_record"
    )


def refresh_group_members(
    bibs: DataFrame, groups: DataFrame, members: DataFrame, new_groups: DataFrame | None = None
) -> DataFrame:
    """New member rows mapping each live, unmapped bib to its groups.

    Groups include those ``refresh_groups`` adds.  A bib whose fingerprint
    two groups share joins both.  Ids continue after the highest member id,
    ordered by source, then group.
    """
    if new_groups is None:
        new_groups = refresh_groups(bibs, groups, members)
    all_groups = groups.select("id", "fingerprint").unionByName(new_groups.select("id", "fingerprint"))
    pairs = grouping_candidates(bibs, members).select(
        F.col("id").alias("source"), "fingerprint"
    ).join(all_groups.withColumnRenamed("id", "metarecord"), "fingerprint")
    start = next_id(members, "id")
    return assign_ids(pairs.select("metarecord", "source"), ["source", "metarecord"], start).select(
        "id", "metarecord", "source"
    )


def group_loaded_bibs(bibs: DataFrame, loaded: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """The groups that newly loaded bibs join, with each group's master and whether it is new.

    ``loaded`` holds ``id, fingerprint, quality``.  Loaded and older bibs are grouped
    together; existing groups keep their masters.
    """
    columns = ["id", "deleted", "fingerprint", "quality"]
    every = bibs.select(*columns).unionByName(loaded.withColumn("deleted", F.lit(False)).select(*columns))
    new_groups = refresh_groups(every, groups, members)
    new_members = refresh_group_members(every, groups, members, new_groups)
    known = groups.select("id", "fingerprint", "master_record", F.lit(False).alias("new_group")).unionByName(
        new_groups.withColumn("new_group", F.lit(True))
    )
    return (
        new_members.select("source", "metarecord")
        .join(loaded.select(F.col("id").alias("source")), "source", "left_semi")
        .join(known.withColumnRenamed("id", "metarecord"), "metarecord")
        .select("source", "metarecord", "fingerprint", "master_record", "new_group")
    )


def group_master_summary(
    bibs: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    new_groups: DataFrame | None = None,
    new_members: DataFrame | None = None,
) -> DataFrame:
    """Every group after the run: its master, member count and liveness."""
    if new_groups is None:
        new_groups = refresh_groups(bibs, groups, members)
    if new_members is None:
        new_members = refresh_group_members(bibs, groups, members, new_groups)
    cols = ["id", "fingerprint", "master_record"]
    all_groups = groups.select(*cols).unionByName(new_groups.select(*cols))
    all_members = members.select("metarecord", "source").unionByName(
        new_members.select("metarecord", "source")
    )
    live = bibs.filter(~F.col("deleted")).select(F.col("id").alias("source"), F.lit(1).alias("_live"))
    counts = (
        all_members.join(live, "source", "left")
        .groupBy("metarecord")
        .agg(F.count(F.lit(1)).alias("n_members"), F.count("_live").alias("n_live"))
        .withColumnRenamed("metarecord", "id")
    )
    live_master = live.select(F.col("source").alias("master_record"), F.lit(True).alias("master_live"))
    return (
        all_groups.join(counts, "id", "left")
        .join(live_master, "master_record", "left")
        .select(
            "id",
            "fingerprint",
            "master_record",
            F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
            F.coalesce("n_live", F.lit(0)).cast("bigint").alias("n_live"),
            F.coalesce("master_live", F.lit(False)).alias("master_live"),
        )
    )


def fingerprint_drift(bibs: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """Groups that share a fingerprint with another group but for case and white space.

    Looks at the groups and members as they are after the grouping run, and at live
    bibs with a fingerprint.  Such groups are candidates for a merge.
    """
    new_members = refresh_group_members(bibs, groups, members)
    pairs = members.select("metarecord", "source").unionByName(new_members.select("metarecord", "source")).distinct()
    live = bibs.filter(~F.col("deleted") & F.col("fingerprint").isNotNull()).select(
        F.col("id").alias("source"),
        "fingerprint",
        F.regexp_replace(F.lower("fingerprint"), r"(?U)\s+", "").alias("folded"),
    )
    per_group = pairs.join(live, "source").groupBy("folded", "metarecord").agg(
        F.sort_array(F.collect_set("fingerprint")).alias("fingerprints"), F.count(F.lit(1)).alias("n_bibs")
    )
    drifting = per_group.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.element_at("fingerprints", 1)).alias("lo"),
        F.max(F.element_at("fingerprints", -1)).alias("hi"),
    ).filter("n > 1 AND lo <> hi")
    return per_group.join(drifting.select("folded"), "folded", "left_semi").select(
        "folded", "metarecord", "fingerprints", "n_bibs"
    )


class GroupRepair:
    """Existing groups after some of their bibs were deleted.

    ``repairs`` has a row per group: a live master stays ('kept'), a dead or missing one is
    replaced by the group's best live member ('new_master'), and a group without any is
    removed ('removed').  ``groups`` and ``members`` are the next versions of both tables.
    A second repair changes nothing.
    """

    def __init__(self, bibs: DataFrame, groups: DataFrame, members: DataFrame):
        live = bibs.filter(~F.col("deleted")).select(F.col("id").alias("source"), "quality", F.lit(True).alias("alive"))
        judged = stored(members.join(live, "source", "left"), "judged-members")
        alive = F.col("alive").isNotNull()
        best = F.min(F.when(alive, F.struct(*desc_nulls_first_key("quality"), F.col("source"))))
        counted = judged.groupBy(F.col("metarecord").alias("id")).agg(
            F.count_if(alive).alias("n_live"), F.count_if(~alive).alias("n_dead"), best["source"].alias("best")
        )
        masters = live.select(F.col("source").alias("master_record"), "alive")
        found = groups.join(counted, "id", "left").join(masters, "master_record", "left")
        action = F.when(alive, "kept").when(F.col("best").isNotNull(), "new_master").otherwise("removed")
        rows = stored(found.select(
            "id",
            "fingerprint",
            F.col("master_record").alias("old_master"),
            F.when(alive, F.col("master_record")).otherwise(F.col("best")).alias("master_record"),
            F.coalesce("n_live", F.lit(0)).alias("n_members"),
            F.coalesce("n_dead", F.lit(0)).alias("n_dropped"),
            action.alias("action"),
        ), "repaired-groups")
        self.repairs = rows.drop("fingerprint")
        self.groups = rows.filter("action <> 'removed'").select("id", "fingerprint", "master_record")
        self.members = judged.filter(alive).select("id", "metarecord", "source")
