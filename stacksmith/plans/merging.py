"""Merge files: made from shared ISBNs and match keys, and cleared of chains and loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.operators.chains import follow_chains, linked_clusters
from stacksmith.operators.link import distinct_merges
from stacksmith.operators.ranking import best_per_group
from stacksmith.plans.catalogue import lead_order
from stacksmith.session import stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources.copy_text import write_copy_text

DEFAULT = MigrationSettings()


def resolve_merge_chains(merges: DataFrame) -> DataFrame:
    """``(sub, lead, hops, conflict)``: for every merged-away record, the one that stays in the end.

    Repeated pairs count once and pairs of a record with itself not at all.  Of several
    leads the lowest is followed, and ``conflict`` is set.  In a loop the lowest id stays.
    """
    pairs = distinct_merges(merges).filter("lead <> sub")
    steps = stored(pairs.groupBy("sub").agg(F.min("lead").alias("lead"), (F.count("lead") > 1).alias("conflict")), "merges")
    ends = follow_chains(steps.select("sub", "lead"))
    return ends.join(steps.select("sub", "conflict"), "sub").select("sub", "lead", F.col("hops").cast("int"), "conflict")


def match_by_isbn(rows: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """``(lead, sub, n_records)``: incoming records merged into the best record of their cluster.

    ``rows`` are fingerprint rows ``(id, key, quality, isbns)``.  Records with an equal
    key or ISBN belong to one cluster, also over several such matches.  A value that many
    records share links each of them to the lowest id among them, not to each other.
    """
    marks = F.concat(F.array(F.concat(F.lit("key "), "key")), "isbns")
    held = stored(rows.select("id", F.explode(marks).alias("mark")), "match-marks")
    lowest = stored(held.groupBy("mark").agg(F.min("id").alias("b"), F.count("id").alias("n")).filter("n > 1"), "shared-marks")
    clusters = linked_clusters(held.join(lowest, "mark").select(F.col("id").alias("a"), "b"))
    members = stored(rows.join(clusters, rows.id == clusters.node).select("id", "quality", "cluster"), "cluster-members")
    leads = best_per_group(members, ["cluster"], lead_order(s), ["id"]).withColumnRenamed("id", "lead")
    sizes = members.groupBy("cluster").agg(F.count("id").alias("n_records"))
    subs = members.filter(F.col("id") >= s.first_new_bib_id).select("cluster", F.col("id").alias("sub"))
    return subs.join(stored(leads.join(sizes, "cluster"), "leads"), "cluster").filter("sub <> lead").select("lead", "sub", "n_records")


def write_merge_file(pairs: DataFrame, path: str) -> None:
    """Write ``lead`` and ``sub`` as tab-separated text, by sub."""
    write_copy_text(pairs, path, ["lead", "sub"], ["sub"])
