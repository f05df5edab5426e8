"""Column helpers and table helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stacksmith.session import checkpoint_dir, scratch_path

BROADCAST_BYTES = 32_000_000
BATCH_BYTES = 4_000_000
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An array expression used inside the lambda of another array function would
    otherwise be computed anew for every element.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column, separators: str = SPACE) -> Column:
    """Non-empty pieces of ``text`` between matches of ``separators``; NULL text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def runs(items: Column, size: int) -> Column:
    """64-bit hashes of all runs of ``size`` neighbouring items, in order."""
    return F.when(
        F.size(items) >= size,
        F.transform(F.sequence(F.lit(1), F.size(items) - (size - 1)), lambda i: F.xxhash64(F.slice(items, i, size))),
    ).otherwise(F.array().cast("array<bigint>"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage like a checkpoint, in compressed columns, so that a lost
    executor costs no recomputation and later steps read only what they use.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(texts: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``texts.mapInArrow`` in batches of at most ``BATCH_BYTES``, as 10,000 long texts would fill a task's memory."""
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return texts.mapInArrow(function, schema)


def small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast if its rows, of ``row_bytes`` each, stay below ``limit``.

    For rows of fixed width only; ``bounded_broadcast`` measures those with texts or arrays.
    A larger table is returned as it is and joined by a shuffle, with equal results.
    """
    most = limit // row_bytes
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


__all__ = ["BROADCAST_BYTES", "SPACE", "checkpoint_dir", "let", "map_texts", "runs", "small", "stored", "words"]
