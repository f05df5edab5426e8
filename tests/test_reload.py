"""Reload jobs, MARCXML collections of any layout, and strict legacy values, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from stacksmith.functions.cleanse import parse_integer, parse_legacy_date, parse_price
from stacksmith.operators.link import ConflictingMergeError, remap_merged
from stacksmith.plans import grouping, reload
from stacksmith.sources.marcxml import read_marcxml

RECORD = '<{p}record{a}><{p}leader>{n}</{p}leader><{p}controlfield tag="001"> </{p}controlfield></{p}record>'


def collection(records, prefix="", between="\n"):
    space = f' xmlns{":" + prefix[:-1] if prefix else ""}="http://www.loc.gov/MARC21/slim"'
    return f"<?xml version='1.0'?>{between}<{prefix}collection{space}>{between}{between.join(records)}{between}</{prefix}collection>"


def test_read_marcxml_layouts(spark, tmp_path):
    make = lambda n, p="", a="": RECORD.format(n=n, p=p, a=a)
    files = {
        "lines.xml": collection([make("a1"), make("a2", a=' type="B"')]),
        "indented.xml": collection([make("b1").replace("<", "\n   <").replace("\n   </lea", "</lea").replace("\n   </con", "</con")]),
        "one_line.xml": collection([make("c1"), make("c2"), make("c3")], between=""),
        "prefixed.xml": collection([make("d1", "marc:"), make("d2", "marc:")], "marc:"),
        "broken.xml": collection([make("e1"), "<record><leader>cut off", make("e2"), "<record><leader>x</lead></record>"]),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = read_marcxml(spark, str(tmp_path)).collect()
    good = [r for r in rows if not r.bad_xml]
    assert sorted(r.leader for r in good) == ["a1", "a2", "b1", "c1", "c2", "c3", "d1", "d2", "e1", "e2"]
    assert all([(c.tag, c.value) for c in r.controlfields] == [("001", " ")] for r in good)
    assert len(rows) == 12 and all(r.raw.startswith("<record>") for r in rows if r.bad_xml)


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n"])
def test_values_end_where_they_end(spark, end):
    row = spark.createDataFrame([("12.50" + end, "2012-07-17" + end, "7" + end)], "p string, d string, i string")
    assert tuple(row.select(parse_price("p"), parse_legacy_date("d"), parse_integer("i")).first()) == (None, None, None)


def test_remap_refuses_two_leads(spark):
    lines = spark.createDataFrame([(5,)], "egid bigint")
    with pytest.raises(ConflictingMergeError):
        remap_merged(lines, "egid", spark.createDataFrame([(1, 5), (2, 5)], "lead bigint, sub bigint"))


@pytest.fixture(scope="module")
def tables(spark):
    time = dt.datetime(2012, 5, 1)
    copies = spark.createDataFrame(
        [(1, 105, "b1", "BOOK", False), (2, 105, "b2", "BOOK", False), (3, 7, "b3", "BOOK", False), (4, 105, "b4", None, True)],
        "id bigint, circ_lib int, barcode string, circ_modifier string, deleted boolean",
    ).selectExpr("*", "cast(1.5 as decimal(8,2)) as price")
    loans = spark.createDataFrame(
        [(10, 1, 105, 1, time, time, None), (11, 3, 105, 1, time, time, None), (12, 99, 7, 1, time, None, time), (13, 2, 7, 2, time, time, None)],
        "id bigint, target_copy bigint, circ_lib int, usr bigint, xact_start timestamp, due_date timestamp, checkin_time timestamp",
    )
    items = spark.createDataFrame(
        [(50, 105, "b1", False), (3, 7, "b3", False), (2, 7, "b1", False)], "id bigint, circ_lib int, barcode string, deleted boolean"
    )
    requests = spark.createDataFrame(
        [("f", 9, "77", "b1", "2012-06-01 10:00:00", "7/5/2012", "ok"), ("f", 4, "77", "b3", "2012-06-01", "20120705", "ok"),
         ("f", 5, "78", "b2", "", "", "unknown_item")],
        "file_name string, line_no bigint, patron_barcode string, barcode string, checkout_time string, due_date string, status string",
    )
    return copies, loans, items, requests


def test_publish_loans(spark, tables):
    copies, loans, items, requests = tables
    users = spark.createDataFrame([(500, "77")], "id bigint, usrname string")
    rows = {r.id: r for r in reload.publish_loans(loans, copies, requests, items, users).collect()}
    assert sorted(rows) == [11, 12, 13, 14] and rows[12].target_copy == 99
    assert (rows[13].target_copy, rows[13].xact_start, rows[13].due_date) == (3, dt.datetime(2012, 6, 1), None)
    assert (rows[14].target_copy, rows[14].usr, rows[14].due_date) == (50, 500, dt.datetime(2012, 7, 5))


def test_lost_loans(tables):
    copies, loans, items, requests = tables
    assert [(r.id, r.reason) for r in reload.lost_loans(loans, copies, requests, items).collect()] == [(13, "item_gone")]


def test_reload_preview_and_pull_list(spark, tables):
    copies, _, _, requests = tables
    new = spark.createDataFrame(
        [("b1", 1, 1.5, "BOOK", "Fiction", "X"), ("b9", 2, None, None, None, None), (None, 3, None, None, None, None)],
        "barcode string, hseq bigint, price double, circ_modifier string, shelf string, call_label string",
    ).selectExpr("barcode", "hseq", "cast(price as decimal(8,2)) price", "circ_modifier", "shelf", "call_label")
    changes = {(r.barcode, r.hseq): r.change for r in reload.reload_preview(copies, new).collect()}
    assert changes == {("b1", 1): "same", ("b2", None): "removed", ("b9", 2): "added", (None, 3): "added"}
    titles = spark.createDataFrame([("f", 9, "T9"), ("f", 4, "T4")], "file_name string, line_no bigint, Title string")
    rows = reload.checkout_pull_list(requests, new, titles).collect()
    assert {(r.line_no, r.shelf, r.place, r.title) for r in rows} == {(9, "Fiction", 1, "T9"), (4, None, 1, "T4")}


def test_fingerprint_drift(spark):
    bibs = spark.createDataFrame(
        [(1, "A b", False), (2, "ab", False), (3, "c", False), (4, "C", True), (5, "c", False)], "id bigint, fingerprint string, deleted boolean"
    ).selectExpr("*", "1 as quality")
    groups = spark.createDataFrame([(1, "A b", 1), (2, "ab", 2), (3, "c", 3), (4, "C", 4)], "id bigint, fingerprint string, master_record bigint")
    members = spark.createDataFrame([(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 4, 4)], "id bigint, metarecord bigint, source bigint")
    rows = grouping.fingerprint_drift(bibs, groups, members).collect()
    assert {(r.folded, r.metarecord, tuple(r.fingerprints), r.n_bibs) for r in rows} == {("ab", 1, ("A b",), 1), ("ab", 2, ("ab",), 1)}
