"""What reloading a library's items does to items and loans, and the loans that follow.

A reload deletes the library's earlier items together with the loans that point to
them.  Checkout requests built from the open-loans report bring loans back for the
items that return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import parse_legacy_date
from stacksmith.operators.keys import assign_ids, next_id
from stacksmith.operators.prefilter import possible_matches
from stacksmith.settings import MigrationSettings
from stacksmith.sources.export import write_export

DEFAULT = MigrationSettings()


def cascade_delete(children: DataFrame, key: str, removed: DataFrame, removed_key: str = "id") -> DataFrame:
    """Rows of ``children`` that point to none of the removed rows; a NULL pointer stays."""
    gone = removed.select(F.col(removed_key).alias("_gone"))
    return children.join(gone, F.col(key) == F.col("_gone"), "left_anti")


def library_items(copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """The library's earlier items, deleted ones included."""
    return copies.filter(F.col("circ_lib") == s.library)


def report_time(text: Column | str) -> Column:
    """A time or date of the loan report; a date alone is its midnight, other text NULL."""
    text = F.col(text) if isinstance(text, str) else text
    full = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    day = text.rlike(r"^([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/[0-9]{4})\z")
    return F.when(full, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))).when(
        day, parse_legacy_date(text).cast("timestamp")
    )


def kept_loans(circulations: DataFrame, copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Loans that stay when the library's earlier items are removed."""
    return cascade_delete(circulations, "target_copy", library_items(copies, s)).select(
        "id", "target_copy", "circ_lib", "usr", "xact_start", "due_date", "checkin_time"
    )


def lendable_items(items: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """``(barcode, target_copy)``: the live item that a barcode means, the library's own before others."""
    elsewhere = F.coalesce(F.col("circ_lib") != s.library, F.lit(True))
    return items.filter(~F.col("deleted") & F.col("barcode").isNotNull()).groupBy("barcode").agg(
        F.min(F.struct(elsewhere.alias("elsewhere"), "id"))["id"].alias("target_copy")
    )


def publish_loans(
    circulations: DataFrame, copies: DataFrame, requests: DataFrame, items: DataFrame, users: DataFrame,
    s: MigrationSettings = DEFAULT,
) -> DataFrame:
    """The next loans table: without loans of removed items, with a loan per successful request."""
    kept = kept_loans(circulations, copies, s)
    borrowers = users.groupBy(F.col("usrname").alias("patron_barcode")).agg(F.min("id").alias("usr"))
    numbered = assign_ids(requests.filter("status = 'ok'"), ["file_name", "line_no"], next_id(kept, "id"))
    by_barcode = lendable_items(possible_matches(items, "barcode", numbered), s)
    added = numbered.join(by_barcode, "barcode", "left").join(borrowers, "patron_barcode", "left").select(
        "id",
        "target_copy",
        F.lit(s.library).alias("circ_lib"),
        "usr",
        report_time("checkout_time").alias("xact_start"),
        report_time("due_date").alias("due_date"),
        F.lit(None).cast("timestamp").alias("checkin_time"),
    )
    return kept.unionByName(added)


def checkout_pull_list(requests: DataFrame, migrated: DataFrame, loans: DataFrame) -> DataFrame:
    """Successful requests per shelf, in the order in which staff walk it.

    Places come from one dense numbering of all rows by shelf, so a long shelf is
    not sorted in one task.
    """
    shelved = migrated.filter(F.col("barcode").isNotNull()).select("barcode", "shelf", "call_label", "hseq")
    titles = loans.select("file_name", "line_no", F.col("Title").alias("title"))
    rows = (
        requests.filter("status = 'ok'")
        .join(shelved, "barcode", "left")
        .join(titles, ["file_name", "line_no"], "left")
        .select("file_name", "line_no", "shelf", "call_label", "barcode", "title", "patron_barcode", "due_date", "hseq")
    )
    order = ["shelf", F.col("call_label").asc_nulls_last(), "barcode", "file_name", "line_no"]
    numbered = assign_ids(rows, order, 1, out="row")
    firsts = numbered.groupBy(F.col("shelf").alias("_shelf")).agg(F.min("row").alias("_first"))
    placed = numbered.join(firsts, F.col("shelf").eqNullSafe(F.col("_shelf")))
    return placed.select(
        "file_name", "line_no", "shelf", (F.col("row") - F.col("_first") + 1).alias("place"), "call_label", "barcode",
        "title", "patron_barcode", "due_date", "hseq",
    )


def write_pull_list(pulls: DataFrame, path: str) -> None:
    """Write the pull list for staff, by shelf and place over all part files in name order."""
    order = [F.col("shelf").asc_nulls_last(), F.col("place")]
    write_export(pulls.repartitionByRange(*order).sortWithinPartitions(*order), path)


def reload_preview(copies: DataFrame, migrated: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Live earlier items against those that replace them, paired by exact barcode."""
    old = library_items(copies, s).filter(~F.col("deleted")).select(
        F.col("barcode").alias("_old"), F.col("id").alias("copy_id"), F.col("price").alias("old_price"),
        F.col("circ_modifier").alias("old_circ_modifier"),
    )
    new = migrated.select(
        F.col("barcode").alias("_new"), "hseq", F.col("price").alias("new_price"),
        F.col("circ_modifier").alias("new_circ_modifier"), F.lit(True).alias("_is_new"),
    )
    equal = F.col("old_price").eqNullSafe(F.col("new_price")) & F.col("old_circ_modifier").eqNullSafe(
        F.col("new_circ_modifier")
    )
    change = (
        F.when(F.col("_is_new").isNull(), "removed").when(F.col("copy_id").isNull(), "added")
        .when(equal, "same").otherwise("changed")
    )
    return old.join(new, F.col("_old") == F.col("_new"), "full").select(
        change.alias("change"), F.coalesce("_old", "_new").alias("barcode"), "copy_id", "hseq", "old_price", "new_price",
        "old_circ_modifier", "new_circ_modifier",
    )


def lost_loans(
    circulations: DataFrame, copies: DataFrame, requests: DataFrame, items: DataFrame, s: MigrationSettings = DEFAULT
) -> DataFrame:
    """Open loans that go with the earlier items and that no successful request brings back."""
    earlier = library_items(copies, s).select(F.col("id").alias("target_copy"), "barcode")
    open_loans = circulations.filter(F.col("checkin_time").isNull()).join(earlier, "target_copy")
    asked = requests.groupBy("barcode").agg(F.max(F.col("status") == "ok").alias("replayed"))
    live = items.filter(~F.col("deleted")).select("barcode").distinct().withColumn("stays", F.lit(True))
    judged = open_loans.join(asked, "barcode", "left").join(live, "barcode", "left")
    reason = F.when(F.col("stays").isNull(), "item_gone").when(F.col("replayed").isNotNull(), "request_failed").otherwise(
        "not_in_report"
    )
    return judged.filter(~F.coalesce("replayed", F.lit(False))).select(
        "id", "target_copy", "barcode", "usr", "due_date", reason.alias("reason")
    )
