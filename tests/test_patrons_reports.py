"""Patron export and circulation reports on small made-up files."""

from stacksmith.plans import patrons, reports


def export_lines(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n")):
            rows.append((name, i + 1, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


# Made-up patron export: a header with other names, a record with a quoted line
# break, an id with leading zeros that repeats id 7, a short row and a bad id.
PATRONS = "\n".join([
    "No,Type,Last,First,Mail,Kind,A1,A2,Town,Reg,Nation,Post,Tel,Pin",
    '7,Adult,Doe,Jo,,HOME,"1 Main St","c/o X',
    'Route 5",Town,KS,,66000,(660) 555-0100 x12,1234',
    '007,Teen,Roe,Al,a@b.c,HOME,2 Elm,,Town,KS,US,66001,,99',
    "8,Teen,short",
    'x9,Adult,Poe,Ed,,HOME,3 Oak,,Town,KS,US,66002,,1',
])


def test_patron_reading(spark):
    lines = export_lines(spark, {"patrons/p.csv": PATRONS})
    read = {r.line_no: r for r in patrons.read_patron_csv(lines).collect()}
    assert sorted(read) == [2, 4]
    assert read[2].street2 == "c/o X\nRoute 5" and read[2].country is None and read[2].street1 == "1 Main St"
    assert read[4].patron_id == 7 and read[4].home_ou == 105 and read[4].profile == 14
    rejects = {r.line_no: r.reason for r in patrons.patron_rejects(lines).collect()}
    assert rejects == {4: "duplicate_id", 5: "field_count", 6: "bad_id"}
    dup = patrons.duplicate_patron_ids(patrons.read_patron_csv(lines)).collect()
    assert [(r.patron_id, r.n, r.identical) for r in dup] == [(7, 2, False)]


def test_patron_migration_links(spark):
    lines = export_lines(spark, {"patrons/p.csv": PATRONS})
    pmap = spark.createDataFrame([("Adult", "Patron"), ("Teen", None)], "old string, new string")
    profiles = spark.createDataFrame([(2, "Patron")], "id int, name string")
    migrated = patrons.migrated_patrons(lines, pmap, profiles)
    user = patrons.users(migrated).first()
    assert (user.id, user.usrname, user.passwd, user.profile, user.day_phone) == (1, "7", "7", 2, "660555-010012")
    assert (user.card, user.mailing_address, user.billing_address) == (1, 1, 1)
    assert patrons.cards(migrated).first().barcode == "7"


# Made-up fines report: banner, header, a fine with blank and zero parts, and a short row.
FINES = "\n".join([
    "Outstanding fines report",
    "PatronId,CopyID,FineNote,Title,Author,CallNumber,Isbn,OutstandingFine,BillDate",
    '1," 1 2",late, T,"  ",0,,$4.10 ,2011-01-01',
    "2,0,short",
])


def test_fines_report(spark):
    lines = export_lines(spark, {"reports/fines_1.csv": FINES})
    fines = reports.read_fine_report(lines)
    text = [r.text for r in reports.fines_report(fines).collect()]
    assert text == ["33577000000012\nlate\n T\n$4.10 \n\n"]
    rejects = reports.report_parse_rejects(lines).collect()
    assert [(r.report, r.line_no, r.n_fields) for r in rejects] == [("fines", 4, 3)]


def test_checkout_status(spark):
    loans_text = "\n".join([
        "Open loans",
        "PatronId,CopyID,TransDate,DateDue,Title,Branch",
        "7,12,2012-07-01 10:00:00,2012-07-15,T,HPL",
        "0123,12,2012-07-01 10:00:00,2012-07-15,T,HPL",
        "7,99,2012-07-01 10:00:00,7/15/2012,T,HPL",
    ])
    lines = export_lines(spark, {"reports/open_loans_1.csv": loans_text})
    cards = spark.createDataFrame([(1, 1, "7"), (2, 2, "123")], "id bigint, usr bigint, barcode string")
    items = spark.createDataFrame([("33577000000012", False), ("33577000000099", True)],
                                  "barcode string, deleted boolean")
    got = {r.line_no: r.status for r in reports.checkout_requests(reports.read_loan_report(lines), cards, items).collect()}
    assert got == {3: "ok", 4: "unknown_patron", 5: "unknown_item"}


def test_loan_date_audit(spark):
    import datetime as dt

    # Made-up loans: a normal one, a due date before checkout, an unreadable due date.
    text = "\n".join([
        "Open loans",
        "PatronId,CopyID,TransDate,DateDue,Title,Branch",
        "1,5,2012-07-01 10:00:00,7/15/2012,T,HPL",
        "2,6,2012-07-01 10:00:00,2012-06-30,T,HPL",
        "3,7,2012-13-01 10:00:00,soon,T,HPL",
    ])
    loans = reports.read_loan_report(export_lines(spark, {"reports/open_loans_1.csv": text}))
    got = {r.line_no: r for r in reports.loan_date_audit(loans).collect()}
    assert got[3].due_date == dt.date(2012, 7, 15) and got[3].overdue and not got[3].due_before_checkout
    assert got[4].due_before_checkout
    assert got[5].bad_checkout and got[5].bad_due and not got[5].overdue


def test_fine_amounts(spark):
    lines = export_lines(spark, {"reports/fines_1.csv": FINES.replace("$4.10 ", "\"$1,204.10 \"")})
    rows = reports.fine_amounts(reports.read_fine_report(lines)).collect()
    from decimal import Decimal

    assert [(r.barcode, r.amount, r.bad_amount) for r in rows] == [("33577000000012", Decimal("1204.10"), False)]
