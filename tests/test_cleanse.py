"""Cleansing expressions on small hand-made rows, odd values included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stacksmith.functions import cleanse as c


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_unescape_copy_text(spark):
    got = one_col(spark, ["", "\\N", "a\\tb", "a\\\\tb", "x\\\\\\ty", "l1\\nl2", None], c.unescape_copy_text)
    assert got == ["", None, "a\tb", "a\\tb", "x\\\ty", "l1\nl2", None]


def test_escape_round_trip(spark):
    values = ["", "plain", "a\tb", "back\\slash", "two\nlines", "cr\rhere", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    back = df.select(c.unescape_copy_text(c.escape_copy_text("v")).alias("b")).collect()
    assert [r.b for r in back][:5] + [back[6].b] == values[:5] + [None]


def test_parse_price(spark):
    got = one_col(spark, ["p$1,234.50", "", "1.005", "$5.00", "1000000", " 7.5 ", "free", "-2.345", None],
                  c.parse_price)
    assert got == [Decimal("1234.50"), None, Decimal("1.01"), None, None, Decimal("7.50"), None,
                   Decimal("-2.35"), None]
    bad = one_col(spark, ["p$1,234.50", "", "$5.00", "1000000", None, "999999.995"], c.price_is_bad)
    assert bad == [False, False, True, True, False, True]


def test_parse_legacy_date(spark):
    got = one_col(spark, ["2012-07-17", "20120717", "7/17/2012", "", "2011-02-30", "12/31/2011", "2012", None],
                  c.parse_legacy_date)
    d = dt.date(2012, 7, 17)
    assert got == [d, d, d, None, None, dt.date(2011, 12, 31), None, None]


def test_age_protect_is_strict(spark):
    df = spark.createDataFrame([(dt.date(2012, 2, 29),), (dt.date(2012, 3, 1),)], "d date")
    got = [r[0] for r in df.select(c.age_protect("d", dt.date(2012, 8, 31), 6, 2)).collect()]
    assert got == [None, 2]


def test_clean_phone(spark):
    assert one_col(spark, ["(660) 555-0100 x12", "", "abc", None], c.clean_phone) == ["660555-010012", "", "", None]


def test_loan_barcodes(spark):
    got = one_col(spark, ["12", "12A", "", "0", "335771", "1234567890", " 33577000000001"],
                  lambda v: c.normalize_barcode(v, "33577"))
    assert got == ["33577000000012", "33577000000012", "33577000000000", "33577000000000", "335771",
                   "335771234567890", "3357733577000000001"]


def test_fine_barcodes(spark):
    got = one_col(spark, [" 1 2", "  ", "0", "33577000000005"],
                  lambda v: c.normalize_barcode(v, "33577", strip_spaces=True, keep_blank_and_zero=True))
    assert got == ["33577000000012", "", "0", "33577000000005"]


def test_compose_note(spark):
    df = spark.createDataFrame([("late", " T", "  ", "0", ""), ("", None, "A", None, "9")],
                               "n string, t string, a string, c string, i string")
    got = [r[0] for r in df.select(c.compose_note("n", "t", "a", "c", "i")).collect()]
    assert got == ["late\n T\n", "\nA\n9\n"]


def test_fold_labels(spark):
    pairs = [("LOCAL HISTORY (JUVENILE)", "LOCAL HISTORY"), ("FILMS (CHILDREN)", "FILMS (DISC)")]
    got = one_col(spark, ["LOCAL HISTORY (JUVENILE)", "FILMS (CHILDREN)", "Films (Children)", None],
                  lambda v: c.fold_labels(v, pairs))
    assert got == ["LOCAL HISTORY", "FILMS (DISC)", "Films (Children)", None]
