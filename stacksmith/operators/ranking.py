"""Best row per group, computed with partial aggregation.

``best_per_group`` keeps the first row of each group under an ordering.  It
is an aggregate of ``min(struct(order..., payload))`` rather than a window,
so every task pre-aggregates its rows before the shuffle and a hot group
(many editions sharing one fingerprint) costs one small row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_first_key(col: str) -> list[Column]:
    """Ascending sort key equivalent to ``col DESC NULLS FIRST``."""
    c = F.col(col)
    return [c.isNotNull(), F.coalesce(-c.cast("bigint"), F.lit(0).cast("bigint"))]


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
    out: str = "_best",
) -> DataFrame:
    """One row per ``keys`` with the payload columns of the first row.

    ``order`` is a list of ascending sort expressions; the last one should
    make the order total (for example an id).
    """
    parts = [o.alias(f"_k{i}") for i, o in enumerate(order)]
    parts += [F.col(p).alias(p) for p in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias(out))
    return best.select(*keys, *[F.col(f"{out}.{p}").alias(p) for p in payload])
