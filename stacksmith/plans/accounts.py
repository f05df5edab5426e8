"""Patrons' accounts on opening day: outstanding fines as bills, and what each patron has on loan and owes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import parse_legacy_date, trim_spaces
from stacksmith.operators.prefilter import possible_matches
from stacksmith.plans.reload import lendable_items, report_time
from stacksmith.plans.reports import fine_barcode, fine_note
from stacksmith.session import stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources.export import write_export

DEFAULT = MigrationSettings()


def amount_owed(text: Column | str) -> Column:
    """An amount such as ``$1,204.50``; NULL for signs, other text and what exceeds decimal(8,2)."""
    plain = F.replace(F.regexp_replace(trim_spaces(text), r"^\$", ""), F.lit(","), F.lit(""))
    digits = F.regexp_replace(plain, r"^0+(?=[0-9])", "")
    return F.when(digits.rlike(r"^[0-9]{1,6}(\.[0-9]{1,2})?\z"), digits.try_cast("decimal(8,2)"))


def bill_day(text: Column | str) -> Column:
    """A day written as yyyy-MM-dd or M/d/yyyy, else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(r"[-/]"), parse_legacy_date(text))


def migrate_fines(fines: DataFrame, users: DataFrame, items: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """One bill per outstanding fine, with ``status`` 'ok' or why it cannot be billed.

    ``users`` are the migrated patrons and ``items`` the published items.  A fine stays
    billable without its item, since patrons owe for lost items too.
    """
    read = fines.select(
        "file_name", "line_no", F.col("PatronId").alias("usrname"), fine_barcode(F.col("CopyID"), s).alias("barcode"),
        amount_owed("OutstandingFine").alias("amount"), bill_day("BillDate").alias("billed_on"), fine_note().alias("note"),
    )
    fined = possible_matches(items, "barcode", read)
    known = stored(lendable_items(fined, s).filter("barcode NOT IN ('', '0')"), "items-by-barcode")
    status = F.when(F.col("usr").isNull(), "unknown_patron").when(F.col("amount").isNull(), "bad_amount").otherwise("ok")
    return (
        read.join(users.select("usrname", F.col("id").alias("usr")), "usrname", "left")
        .join(known, "barcode", "left")
        .select("file_name", "line_no", "usr", "target_copy", "barcode", "amount", "billed_on", "note", status.alias("status"))
    )


def write_bills(bills: DataFrame, path: str) -> None:
    """Write the bills that can be charged as a table, and the others as a CSV file for staff."""
    bills.filter("status = 'ok'").drop("status").write.mode("errorifexists").parquet(f"{path}/bills")
    write_export(bills.filter("status <> 'ok'"), f"{path}/failed_bills")


def patron_accounts(users: DataFrame, requests: DataFrame, bills: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Loans, overdue loans and money owed per migrated patron, with the number of entries left for staff.

    Loans and fines are summed up per patron before they meet the users, so a patron
    with very many of them costs one row per task.
    """
    ok, due = F.col("status") == "ok", report_time("due_date")
    midnight = F.lit(s.as_of).cast("timestamp")
    loans = requests.groupBy(F.col("patron_barcode").alias("usrname")).agg(
        F.count_if(ok).alias("n_loans"),
        F.count_if(ok & (due < midnight)).alias("n_overdue"),
        F.min(F.when(ok, due)).alias("first_due"),
        F.count_if(~ok).alias("failed_loans"),
    )
    fines = bills.filter("usr IS NOT NULL").groupBy(F.col("usr").alias("id")).agg(
        F.sum(F.when(ok, F.col("amount"))).alias("owed"), F.count_if(~ok).alias("failed_fines")
    )

    def known(column: str) -> Column:
        return F.coalesce(column, F.lit(0))

    return users.select("id", "usrname").join(loans, "usrname", "left").join(fines, "id", "left").select(
        F.col("id").alias("usr"), "usrname", known("n_loans").alias("n_loans"), known("n_overdue").alias("n_overdue"), "first_due",
        known("owed").cast("decimal(18,2)").alias("owed"), (known("failed_loans") + known("failed_fines")).alias("n_failed"),
    )
