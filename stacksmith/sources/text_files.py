"""Text files as numbered lines: ``(file_name, line_no, line)``.

Legacy exports arrive as files; the jobs take their lines as rows with a
1-based line number per file.  Spark's text reader splits a large file
into many tasks and reports no line numbers, so each line is tagged with
the start offset of the split it was read from and its position inside
the split; a small per-split count then gives every split's first line
number.  A file is never read by one task as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stacksmith.session import materialize


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Every line of the text files under ``path`` with its file and 1-based line number.

    ``line_sep`` sets another record separator (line feeds and carriage
    returns by default).
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    # Positions depend on how splits were packed into tasks; store them once.
    raw = materialize(raw)
    in_split = Window.partitionBy("file_name", "_split").orderBy("_pos")
    raw = raw.withColumn("_i", F.row_number().over(in_split))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_name", "_split", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first")
    )
    return raw.join(splits, ["file_name", "_split"]).select(
        "file_name", (F.col("_first") + F.col("_i")).cast("bigint").alias("line_no"), "line"
    )


RECORD_END = "\x1d"  # ISO 2709 record terminator


def read_marc_files(spark: SparkSession, path: str) -> DataFrame:
    """Binary MARC files as ``(file_name, record_no, raw)``, one row per record.

    Files are cut at the record terminator by the text reader, which passes
    bytes through without decoding; the terminator is put back so each
    ``raw`` is a whole record.
    """
    records = read_lines(spark, path, line_sep=RECORD_END)
    return records.filter(F.length("line") > 0).select(
        "file_name",
        F.col("line_no").alias("record_no"),
        F.concat(F.col("line").cast("binary"), F.lit(bytearray(RECORD_END.encode()))).alias("raw"),
    )
