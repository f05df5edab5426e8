"""Lookups and links between tables.

Lookup maps are joined with a left join after a uniqueness check, so a
lookup can never add rows.  Maps that may grow with the data (merges, bib
ids) are joined without a broadcast hint: adaptive execution broadcasts
them when their runtime size is small and splits skewed partitions when
they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.session import materialize


class ConflictingMergeError(ValueError):
    """One merged-away record is given two different leads."""


def distinct_merges(merges: DataFrame) -> DataFrame:
    """Merge pairs with repeated lines removed."""
    return merges.select("lead", "sub").distinct()


def check_merge_conflicts(merges: DataFrame) -> None:
    """Raise when a sub has two different leads, since a one-hop remap would be ambiguous."""
    bad = (
        distinct_merges(merges).groupBy("sub").agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1").limit(5).collect()
    )
    if bad:
        raise ConflictingMergeError(f"subs with several leads: {[r['sub'] for r in bad]}")


def remap_merged(df: DataFrame, col: str, merges: DataFrame, out: str | None = None,
                 flag: str | None = None) -> DataFrame:
    """Replace ``col`` by the lead of the merge pair whose sub equals it; one hop only.

    Raises if a sub has two leads, which would give its rows two results.
    """
    check_merge_conflicts(merges)
    out = out or col
    pairs = distinct_merges(merges).select(F.col("sub").alias("_sub"), F.col("lead").alias("_lead"))
    joined = df.join(pairs, F.col(col) == F.col("_sub"), "left")
    if flag:
        joined = joined.withColumn(flag, F.col("_sub").isNotNull())
    return joined.withColumn(out, F.coalesce(F.col("_lead"), F.col(col))).drop("_sub", "_lead")


def flag_existing(
    df: DataFrame, col: str, parent: DataFrame, parent_key: str, out: str, unique: bool = False
) -> DataFrame:
    """Add boolean ``out``: ``col`` equals some ``parent_key``.

    Adaptive execution can split a hot key of ``df`` only if the other side is no
    aggregate on that key.  ``unique`` parent keys are therefore joined as they
    are, and others are stored once their repeats are removed.
    """
    keys = parent.select(F.col(parent_key).alias("_k"))
    keys = (keys if unique else materialize(keys.distinct())).withColumn("_hit", F.lit(True))
    return (
        df.join(keys, F.col(col) == F.col("_k"), "left")
        .withColumn(out, F.coalesce(F.col("_hit"), F.lit(False)))
        .drop("_k", "_hit")
    )


def canonical_codes(codes: DataFrame, code_col: str = "code") -> DataFrame:
    """(folded key, code) pairs of a code table, for case-insensitive respelling."""
    return codes.select(F.upper(F.col(code_col)).alias("_fold"), F.col(code_col).alias("_code"))


def canonicalize_code(df: DataFrame, col: str, codes: DataFrame, out: str | None = None,
                      matched: str | None = None) -> DataFrame:
    """Respell ``col`` as the code equal to it ignoring case; a miss stays unchanged."""
    out = out or col
    joined = df.join(bounded_broadcast(canonical_codes(codes)), F.upper(F.col(col)) == F.col("_fold"), "left")
    if matched:
        joined = joined.withColumn(matched, F.col("_code").isNotNull())
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.col(col))).drop("_fold", "_code")


def fold_key(c: Column | str) -> Column:
    """Upper-case a lookup key by Unicode rules; nothing is trimmed."""
    return F.upper(F.col(c) if isinstance(c, str) else c)


class LookupTooLargeError(ValueError):
    """A table meant to be broadcast is larger than its bound."""


def bounded_broadcast(df: DataFrame, max_bytes: int = 32_000_000) -> DataFrame:
    """Broadcast a lookup table after checking that its rows take at most ``max_bytes`` as text.

    Beyond the bound the table is returned as is, and the join falls back
    to a shuffle join that adaptive execution may still turn into a
    broadcast from runtime sizes.
    """
    size = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    taken = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if taken <= max_bytes else df
