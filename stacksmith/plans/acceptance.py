"""Checks across the published tables, after all jobs of a migration have run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.operators.dedupe import duplicate_rows


def _fault(name: str, rows: DataFrame, value: Column | str) -> DataFrame:
    value = F.col(value) if isinstance(value, str) else value
    return rows.select(F.lit(name).alias("fault"), "id", value.cast("string").alias("value"))


def faults(items: DataFrame, loans: DataFrame, kept_loans: DataFrame, users: DataFrame, bibs: DataFrame) -> DataFrame:
    """``fault, id, value``: every published row that does not fit the other tables.

    * ``loan_no_item``, ``loan_deleted_item``: the item lent does not exist, or is deleted.
    * ``lent_twice``: an open loan of an item that another open loan has too.
    * ``barcode_shared``, ``control_number_shared``: live items or bibs with one value in common.
    * ``user_id_taken``: a new user whose id an earlier loan uses for someone else.

    ``kept_loans`` are the loans from before the migration.  NULLs are never shared.
    """
    lent = F.col("target_copy")
    deleted = items.filter("deleted").select(F.col("id").alias("target_copy"))
    open_loans = loans.filter(F.col("checkin_time").isNull() & lent.isNotNull())
    live = items.filter(~F.col("deleted") & F.col("barcode").isNotNull())
    numbered = bibs.filter(~F.col("deleted")).select("id", F.regexp_replace("tcn_value", r"^\s+", "").alias("tcn"))
    earlier = kept_loans.select(F.col("usr").alias("id")).distinct()
    parts = [
        _fault("loan_no_item", loans.join(items.select(F.col("id").alias("target_copy")), "target_copy", "left_anti"), lent),
        _fault("loan_deleted_item", loans.join(deleted, "target_copy", "left_semi"), lent),
        _fault("lent_twice", duplicate_rows(open_loans, ["target_copy"]), lent),
        _fault("barcode_shared", duplicate_rows(live, ["barcode"]), "barcode"),
        _fault("control_number_shared", duplicate_rows(numbered.filter(F.col("tcn").isNotNull()), ["tcn"]), "tcn"),
        _fault("user_id_taken", users.join(earlier, "id", "left_semi"), "usrname"),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
