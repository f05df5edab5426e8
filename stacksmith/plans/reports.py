"""Circulation reports: open loans into checkout requests, and the fines report.

Both reports are CSV files with a banner line, a header naming the
columns and loosely quoted records.  Records whose field count differs
from the header are set aside and reading goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import compose_note, normalize_barcode, parse_legacy_date, parse_price
from stacksmith.operators.link import flag_existing
from stacksmith.operators.prefilter import possible_matches
from stacksmith.settings import MigrationSettings
from stacksmith.sources.csv_records import bind_by_header, read_csv_records

LOAN_COLUMNS = ["PatronId", "CopyID", "TransDate", "DateDue", "Title", "Branch"]
FINE_COLUMNS = [
    "PatronId", "CopyID", "FineNote", "Title", "Author", "CallNumber", "Isbn", "OutstandingFine", "BillDate",
]
LOAN_PREFIX = "reports/open_loans_"
FINE_PREFIX = "reports/fines_"

DEFAULT = MigrationSettings()


def report_records(export_lines: DataFrame, prefix: str, columns: list[str]) -> DataFrame:
    """Data records of the report files under ``prefix``, bound by header name."""
    files = export_lines.filter(F.col("file_name").startswith(prefix))
    records = read_csv_records(files, first_line=2, empty_is_null=False)
    return bind_by_header(records, columns)


def read_report(export_lines: DataFrame, prefix: str, columns: list[str],
                records: DataFrame | None = None) -> DataFrame:
    """Records whose field count equals their header's, bound by name."""
    if records is None:
        records = report_records(export_lines, prefix, columns)
    return records.filter(F.col("n_fields") == F.col("header_fields")).select("file_name", "line_no", *columns)


def parse_rejects(records: DataFrame, report: str) -> DataFrame:
    """Records of one report whose field count differs from their header."""
    bad = records.filter(F.col("n_fields") != F.col("header_fields"))
    return bad.select(F.lit(report).alias("report"), "file_name", "line_no", "n_fields", F.col("text").alias("raw"))


class ReportReading:
    """The loan and fine reports read once and shared by every consumer."""

    def __init__(self, export_lines: DataFrame):
        self.loan_records = report_records(export_lines, LOAN_PREFIX, LOAN_COLUMNS)
        self.fine_records = report_records(export_lines, FINE_PREFIX, FINE_COLUMNS)

    @property
    def loans(self) -> DataFrame:
        return read_report(None, LOAN_PREFIX, LOAN_COLUMNS, self.loan_records)

    @property
    def fines(self) -> DataFrame:
        return read_report(None, FINE_PREFIX, FINE_COLUMNS, self.fine_records)

    @property
    def rejects(self) -> DataFrame:
        return parse_rejects(self.loan_records, "loans").unionByName(parse_rejects(self.fine_records, "fines"))


def read_loan_report(export_lines: DataFrame) -> DataFrame:
    return read_report(export_lines, LOAN_PREFIX, LOAN_COLUMNS)


def read_fine_report(export_lines: DataFrame) -> DataFrame:
    return read_report(export_lines, FINE_PREFIX, FINE_COLUMNS)


def report_parse_rejects(export_lines: DataFrame) -> DataFrame:
    """Loan and fine records whose field count differs from their header."""
    return ReportReading(export_lines).rejects


def loan_barcode(c, s: MigrationSettings = DEFAULT):
    return normalize_barcode(c, s.barcode_prefix, s.barcode_digits)


def fine_barcode(c, s: MigrationSettings = DEFAULT):
    return normalize_barcode(c, s.barcode_prefix, s.barcode_digits, strip_spaces=True, keep_blank_and_zero=True)


def normalize_loan_barcodes(loans: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    return loans.select("file_name", "line_no", F.col("CopyID").alias("copy_id"),
                        loan_barcode(F.col("CopyID"), s).alias("barcode"))


def normalize_fine_barcodes(fines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    return fines.select("file_name", "line_no", F.col("CopyID").alias("copy_id"),
                        fine_barcode(F.col("CopyID"), s).alias("barcode"))


def fine_note():
    return compose_note("FineNote", "Title", "Author", "CallNumber", "Isbn")


def compose_fine_notes(fines: DataFrame) -> DataFrame:
    return fines.select("file_name", "line_no", fine_note().alias("note"))


def fines_report(fines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Per fine: barcode, line feed, note, amount owed, two line feeds."""
    text = F.concat(
        fine_barcode(F.col("CopyID"), s), F.lit("\n"), fine_note(),
        F.coalesce(F.col("OutstandingFine"), F.lit("")), F.lit("\n\n"),
    )
    return fines.select("file_name", "line_no", text.alias("text"))


def checkout_requests(loans: DataFrame, cards: DataFrame, items: DataFrame,
                      s: MigrationSettings = DEFAULT) -> DataFrame:
    """One checkout request per loan, with ``status`` 'ok' or why it cannot succeed."""
    req = loans.select(
        "file_name",
        "line_no",
        F.col("PatronId").alias("patron_barcode"),
        loan_barcode(F.col("CopyID"), s).alias("barcode"),
        F.col("TransDate").alias("checkout_time"),
        F.col("DateDue").alias("due_date"),
        F.lit(1).alias("permit_override"),
    )
    # Most items are on nobody's loan; those are left out before barcodes are compared.
    live_items = possible_matches(items.filter(~F.col("deleted")), "barcode", req)
    req = flag_existing(req, "patron_barcode", cards, "barcode", "_patron", unique=True)
    req = flag_existing(req, "barcode", live_items, "barcode", "_item")
    status = F.when(~F.col("_patron"), "unknown_patron").when(~F.col("_item"), "unknown_item").otherwise("ok")
    return req.withColumn("status", status).drop("_patron", "_item")


def write_fines_report(report: DataFrame, path: str) -> None:
    """Write the report texts, concatenated in file and line order, as ordered text parts.

    Every text ends with a line feed; the writer adds one after each row, so
    the last line feed of each text is left for it to write.
    """
    n = int(report.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        report.repartitionByRange(n, "file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select(F.expr("substring(text, 1, length(text) - 1)").alias("text"))
        .write.mode("errorifexists")
        .text(path)
    )


def loan_date_audit(loans: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Each loan's dates read and checked before the loans are replayed.

    ``checkout_time`` is TransDate read as ``yyyy-MM-dd HH:mm:ss``;
    ``due_date`` is DateDue read in the legacy date layouts.  Flags: either
    date unreadable, due before the checkout day, and overdue on the as-of
    day.
    """
    checkout = F.try_to_timestamp(F.col("TransDate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    due = parse_legacy_date("DateDue")
    return loans.select(
        "file_name",
        "line_no",
        checkout.alias("checkout_time"),
        due.alias("due_date"),
        checkout.isNull().alias("bad_checkout"),
        due.isNull().alias("bad_due"),
        F.coalesce(due < F.to_date(checkout), F.lit(False)).alias("due_before_checkout"),
        F.coalesce(due < F.lit(s.as_of), F.lit(False)).alias("overdue"),
    )


def fine_amounts(fines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Each fine's amount owed read as decimal(8,2), with its item barcode.

    The amount text is trimmed of spaces and stripped of ``$`` and commas;
    text that is then not a decimal number (or blank) is flagged ``bad_amount``.
    """
    amount = parse_price("OutstandingFine", strip=(",", "$"))
    return fines.select(
        "file_name",
        "line_no",
        F.col("PatronId").alias("patron_id"),
        fine_barcode(F.col("CopyID"), s).alias("barcode"),
        F.col("OutstandingFine").alias("raw"),
        amount.alias("amount"),
        amount.isNull().alias("bad_amount"),
    )
