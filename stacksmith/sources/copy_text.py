"""Tab-separated bulk-copy text: reading and writing.

Lines arrive as rows ``(file_name, line_no, line)``, so the reader is a
projection: split at raw tabs, decode each field, type the integer fields
and flag lines that do not fit the layout.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import escape_copy_text, parse_integer, unescape_copy_text
from stacksmith.sources.text_files import read_lines


def read_copy_lines(spark: SparkSession, path: str) -> DataFrame:
    """Numbered lines of bulk-copy text files.  Only a line feed ends a line; a carriage return is text."""
    return read_lines(spark, path, line_sep="\n")


def parse_copy_lines(
    lines: DataFrame,
    fields: Sequence[str],
    integer_fields: Sequence[str],
    preamble_lines: int = 0,
    keep: Sequence[str] = ("file_name", "line_no"),
) -> DataFrame:
    """Typed rows of bulk-copy text lines.

    Lines numbered ``preamble_lines`` or less are dropped.  A line must have
    exactly ``len(fields)`` tab-separated fields, and each integer field must
    be an optionally signed decimal integer; otherwise ``malformed`` is true,
    every field is NULL and ``raw`` holds the line.
    """
    data = lines.filter(F.col("line_no") > preamble_lines)
    parts = F.split(F.col("line"), "\t", -1)
    ok = F.size(parts) == len(fields)
    for name in integer_fields:
        i = list(fields).index(name)
        ok = ok & parse_integer(F.try_element_at(parts, F.lit(i + 1))).isNotNull()
    data = data.withColumn("_parts", parts).withColumn("malformed", ~ok)
    out = [F.col(k) for k in keep]
    for i, name in enumerate(fields):
        raw_field = F.try_element_at(F.col("_parts"), F.lit(i + 1))
        value = parse_integer(raw_field) if name in integer_fields else unescape_copy_text(raw_field)
        out.append(F.when(~F.col("malformed"), value).alias(name))
    out += [F.col("malformed"), F.when(F.col("malformed"), F.col("line")).alias("raw")]
    return data.select(*out)


def copy_text_line(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``line``: the fields joined by tabs, NULL as ``\\N``, text escaped."""
    return df.withColumn("line", F.concat_ws("\t", *[escape_copy_text(f) for f in fields]))


def write_copy_text(
    df: DataFrame,
    path: str,
    fields: Sequence[str],
    order: Sequence[str],
    preamble: Sequence[str] = (),
    descending: bool = False,
) -> None:
    """Write bulk-copy text: the preamble lines, then one line per row in ``order``.

    Rows are range partitioned and sorted, so the part files, read in name
    order, hold the lines in ``order`` (reversed with ``descending``); the
    preamble goes in the first part.
    """
    spark: SparkSession = df.sparkSession
    body = copy_text_line(df, fields).select(F.lit(len(preamble)).alias("_section"), *order, "line")
    head = spark.createDataFrame(
        [(i, text) for i, text in enumerate(preamble)], "_section int, line string"
    )
    head = head.select("_section", *[F.lit(None).cast(body.schema[c].dataType).alias(c) for c in order], "line")
    sort_cols = [F.col("_section").asc()] + [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        head.unionByName(body)
        .repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("line")
        .write.mode("errorifexists")
        .text(path)
    )
