"""Surrogate keys: dense, repeatable ids in a total order.

A window with no partition would number every row in one task.  Instead
rows are range partitioned on the order, sorted inside each partition and
tagged with their partition and position; after a checkpoint (range bounds
are sampled, so a recomputation could move rows between partitions) each
partition's running offset is added to the local position.  The offsets
table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacksmith.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_ids(
    df: DataFrame,
    order: Sequence[Column | str],
    start: int,
    out: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = start, start+1, ... following ``order``.

    ``order`` must be a total order (ties get an arbitrary but fixed
    order).  The result is the same for any input partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _as_columns(order)
    positioned = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    positioned = materialize(positioned)
    bucket = F.shiftright(F.col("_pos"), _LOCAL_BITS)
    counts = positioned.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    local = F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    return (
        positioned.withColumn("_bucket", bucket)
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(out, (F.lit(start) + F.col("_offset") + local).cast("bigint"))
        .drop("_pos", "_bucket", "_offset")
    )


def next_id(df: DataFrame, col: str, default_start: int = 1) -> int:
    """One past the highest value of ``col``, or ``default_start`` if empty."""
    top = df.agg(F.max(col)).first()[0]
    return default_start if top is None else int(top) + 1


def assign_ids_by_position(
    df: DataFrame, file_col: str, pos_col: str, start: int, out: str = "id"
) -> DataFrame:
    """Ids ``start, start+1, ...`` in order of (file, position), without sorting or storing the rows.

    Positions are counted in blocks of 32,768.  A block gives the first id of its
    rows; a row adds the number of positions before it in the block, which is
    arithmetic where none is missing and else read from a bitmap of the block's
    positions.  ``(file, position)`` must be unique and positions not negative.
    """
    from stacksmith.operators.link import bounded_broadcast

    pos = F.col(pos_col).cast("bigint")
    block, bit = F.bitmap_bucket_number(pos), F.bitmap_bit_position(pos)
    blocks = df.select(file_col, block.alias("_block"), pos.alias("_p"), bit.alias("_bit")).groupBy(file_col, "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_p").alias("_lo"), F.max("_p").alias("_hi"),
        F.bitmap_construct_agg("_bit").alias("_bits"),
    )
    gaps = F.col("_n") < F.col("_hi") - F.col("_lo") + 1
    blocks = materialize(blocks.select(file_col, "_block", "_n", "_lo", F.when(gaps, F.col("_bits")).alias("_bits")))
    earlier_files = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    earlier_blocks = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    files = blocks.groupBy(file_col).agg(F.sum("_n").alias("_in_file")).select(
        file_col, F.coalesce(F.sum("_in_file").over(earlier_files), F.lit(0)).alias("_file_offset")
    )
    offset = F.col("_file_offset") + F.coalesce(F.sum("_n").over(earlier_blocks), F.lit(0))
    blocks = blocks.join(files, file_col).select(file_col, "_block", "_lo", "_bits", offset.alias("_offset"))

    whole = F.floor(bit / 8).cast("int")
    byte = F.conv(F.hex(F.substring("_bits", whole + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int")) - 1
    present = F.bitmap_count(F.substring("_bits", F.lit(1), whole)) + F.bit_count(byte.bitwiseAND(below))
    before = F.when(F.col("_bits").isNull(), pos - F.col("_lo")).otherwise(present)
    return (
        df.withColumn("_block", block)
        .join(bounded_broadcast(blocks), [file_col, "_block"])
        .withColumn(out, (F.lit(start) + F.col("_offset") + before).cast("bigint"))
        .select(*df.columns, out)
    )
