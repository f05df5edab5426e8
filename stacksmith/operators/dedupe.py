"""Duplicate keys: counting, auditing, removal and uniqueness checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A lookup table maps one key to several rows."""


def duplicate_counts(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Keys occurring on two or more rows, with their counts; NULL keys never qualify.

    A hash aggregate with a partial (map-side) step, so a hot key costs one
    row per task before the shuffle.
    """
    present = df
    for k in keys:
        present = present.filter(F.col(k).isNotNull())
    return (
        present.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(out))
        .filter(F.col(out) > 1)
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Every row whose key another row shares, with the key's count."""
    return df.join(duplicate_counts(df, keys, out), list(keys), "inner")


def drop_duplicate_keys(
    df: DataFrame, keys: Sequence[str], keep: str = "none", order: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, removed) by repeated keys; NULL keys are always kept.

    ``keep='none'`` removes every row of a repeated key.  ``keep='first'``
    keeps the first row of each repeated key under ``order`` (a total
    order), chosen by a partial aggregate rather than a window.
    """
    dups = duplicate_counts(df, keys).select(*keys)
    if keep == "none":
        return df.join(dups, list(keys), "left_anti"), df.join(dups, list(keys), "left_semi")
    if keep != "first" or not order:
        raise ValueError("keep must be 'none', or 'first' with an order")
    rows = df.join(dups, list(keys), "left_semi")
    firsts = rows.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_first"))
    marked = rows.join(firsts, list(keys)).withColumn(
        "_is_first", F.struct(*order) == F.col("_first")
    )
    first_rows = marked.filter("_is_first").drop("_first", "_is_first")
    others = marked.filter(~F.col("_is_first")).drop("_first", "_is_first")
    return df.join(dups, list(keys), "left_anti").unionByName(first_rows), others


def repeated_keys(df: DataFrame, key: Column, spellings: Column | None = None) -> DataFrame:
    """Non-NULL folded keys on two or more rows: ``key``, ``n`` and optionally ``spellings``.

    ``spellings`` lists the distinct original values, sorted by code point.
    """
    cols = [key.alias("key")] + ([spellings.alias("_s")] if spellings is not None else [])
    aggs = [F.count(F.lit(1)).alias("n")]
    if spellings is not None:
        aggs.append(F.array_sort(F.collect_set("_s")).alias("spellings"))
    return (
        df.select(*cols)
        .filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(*aggs)
        .filter(F.col("n") > 1)
    )


def assert_unique(df: DataFrame, key: Column, what: str) -> None:
    """Raise ``DuplicateKeyError`` when a non-NULL folded key repeats."""
    bad = repeated_keys(df, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['key']!r} x{r['n']}" for r in bad)
        raise DuplicateKeyError(f"{what} repeats keys: {shown}")
