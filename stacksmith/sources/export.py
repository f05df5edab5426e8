"""CSV export of set-aside rows for people to review.

NULL is written as an empty unquoted field and '' as two double quotes, so
the two stay apart; booleans are written ``t``/``f``; values are never
trimmed.  Reading the file back with ``read_export`` gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header line."""
    cols = [
        F.when(F.col(f.name), "t").when(~F.col(f.name), "f").alias(f.name)
        if isinstance(f.dataType, BooleanType) else F.col(f.name)
        for f in df.schema.fields
    ]
    (
        df.select(*cols)
        .write.mode("errorifexists")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_export`` with its original schema."""
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        # An unused token as the NULL marker keeps a quoted "" apart from an empty field.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(as_text)
        .csv(path)
    )
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            cols.append(F.when(c == "t", True).when(c == "f", False).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)
