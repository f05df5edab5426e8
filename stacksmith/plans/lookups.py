"""Audits of lookup tables and of the merge file, run before jobs join through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.operators.dedupe import repeated_keys
from stacksmith.operators.link import distinct_merges, fold_key


def lookup_uniqueness_audit(
    location_map: DataFrame, profile_map: DataFrame, profiles: DataFrame, circ_modifiers: DataFrame
) -> DataFrame:
    """(lookup, key, n) for every folded key that matches two or more rows."""
    checks = [
        ("location_map", location_map, fold_key("l_location")),
        ("profile_map", profile_map, F.col("old")),
        ("profiles", profiles, F.col("name")),
        ("circ_modifiers", circ_modifiers, fold_key("code")),
    ]
    out = None
    for name, df, key in checks:
        part = repeated_keys(df, key).select(F.lit(name).alias("lookup"), "key", "n")
        out = part if out is None else out.unionByName(part)
    return out


def merge_chain_audit(merges: DataFrame) -> DataFrame:
    """Merge pairs that a one-hop remap handles badly.

    kind 'chain': a pair whose lead is itself a sub of another pair (one
    row per such other pair); 'conflict': a pair whose sub has two or more
    leads; 'self': lead equals sub.
    """
    pairs = distinct_merges(merges)
    other = pairs.select(F.col("lead").alias("other"), F.col("sub").alias("_as_sub"))
    chains = pairs.join(other, F.col("lead") == F.col("_as_sub")).select(
        F.lit("chain").alias("kind"), "lead", "sub", "other"
    )
    leads = pairs.groupBy("sub").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("sub")
    conflicts = pairs.join(leads, "sub", "left_semi").select(
        F.lit("conflict").alias("kind"), "lead", "sub", F.lit(None).cast("bigint").alias("other")
    )
    selfs = pairs.filter(F.col("lead") == F.col("sub")).select(
        F.lit("self").alias("kind"), "lead", "sub", F.lit(None).cast("bigint").alias("other")
    )
    return chains.unionByName(conflicts).unionByName(selfs)
