"""Items of both loads in one table, the loans that follow them, and the checks across all tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from stacksmith import queries
from stacksmith.plans import acceptance
from stacksmith.sources.copy_text import copy_text_line, parse_copy_lines, read_copy_lines, write_copy_text
from stacksmith.sources.marcxml import read_marcxml
from stacksmith.sources.tables import read_table


@pytest.fixture(scope="module")
def published(spark, sf001):
    return queries.publish_all_items(spark, sf001).toPandas()


def test_no_two_items_share_an_id(spark, sf001, published):
    assert published["id"].is_unique
    kept = published[published.source == "kept"]
    lines = read_table(spark, sf001, "holdings_lines").filter("line_no > 3").count()
    load = {r.hseq: r for r in queries.items_from_catalogue_load(spark, sf001).collect()}
    first = int(kept["id"].max()) + lines
    barcodes = {r.barcode for r in queries.migrate_items(spark, sf001).select("barcode").collect()} - {None}
    added = {r.id: r.barcode for r in published[published.source == "catalogue"].itertuples()}
    assert added == {first + hseq: r.barcode for hseq, r in load.items() if r.barcode not in barcodes}


def test_holdings_items_are_those_published_alone(spark, sf001, published):
    alone = queries.publish_items(spark, sf001).select("id", "barcode", "price", "circ_lib").toPandas()
    both = published[published.source != "catalogue"]
    assert Counter(alone.itertuples(index=False, name=None)) == Counter(both[list(alone.columns)].itertuples(index=False, name=None))


def test_both_loads_share_call_numbers_and_shelves(spark, published, sf001):
    kept, new = published[published.source == "kept"], published[published.source != "kept"]
    assert not set(new.call_number) - {-1} & set(kept.call_number) and not set(new.location) - {1} & set(kept.location)
    shelves = defaultdict(set)
    rows = queries.items_from_catalogue_load(spark, sf001).select("barcode", "shelf").collect() + queries.migrate_items(
        spark, sf001).select("barcode", "shelf").collect()
    shelf = defaultdict(set)
    for r in rows:
        shelf[r.barcode].add(r.shelf)
    for r in new.itertuples():
        if len(shelf[r.barcode]) == 1 and r.barcode:
            shelves[r.location] |= shelf[r.barcode]
    assert all(len(names) == 1 for names in shelves.values()) and len({tuple(n) for n in shelves.values()}) == len(shelves)


def test_faults(spark):
    time = dt.datetime(2012, 5, 1)
    table = spark.createDataFrame(
        [(1, "a", False), (2, "a", False), (3, None, False), (4, None, False), (5, "b", True), (6, "b", False)],
        "id bigint, barcode string, deleted boolean",
    )
    loans = spark.createDataFrame(
        [(1, 1, None), (2, 1, None), (3, 1, time), (4, 9, time), (5, 5, None), (6, 6, None)],
        "id bigint, target_copy bigint, checkin_time timestamp",
    )
    earlier = spark.createDataFrame([(70,), (70,), (71,)], "usr bigint")
    users = spark.createDataFrame([(70, "x"), (72, "y")], "id bigint, usrname string")
    bibs = spark.createDataFrame([(1, " t", False), (2, "t", False), (3, "t", True), (4, "u", False)], "id bigint, tcn_value string, deleted boolean")
    assert sorted(map(tuple, acceptance.faults(table, loans, earlier, users, bibs).collect())) == [
        ("barcode_shared", 1, "a"), ("barcode_shared", 2, "a"), ("control_number_shared", 1, "t"), ("control_number_shared", 2, "t"),
        ("lent_twice", 1, "1"), ("lent_twice", 2, "1"), ("loan_deleted_item", 5, "5"), ("loan_no_item", 4, "9"), ("user_id_taken", 70, "x"),
    ]


def test_copy_text_keeps_carriage_returns(spark, tmp_path):
    values = [(1, "a\rb"), (2, "c\r"), (3, "d\ne\tf\\"), (4, None), (5, ""), (6, "\\r")]
    rows = spark.createDataFrame(values, "n bigint, v string")
    lines = {r.n: r.line for r in copy_text_line(rows, ["n", "v"]).collect()}
    assert lines[1] == "1\ta\rb" and lines[3] == "3\td\\ne\\tf\\\\"
    write_copy_text(rows, str(tmp_path / "out"), ["n", "v"], ["n"], ["-- head"])
    files = sorted((tmp_path / "out").glob("part-*"))
    (tmp_path / "one.pg").write_bytes(b"".join(f.read_bytes() for f in files))
    back = parse_copy_lines(read_copy_lines(spark, str(tmp_path / "one.pg")), ["n", "v"], ["n"], preamble_lines=1)
    assert sorted((r.n, r.v) for r in back.collect()) == values


@pytest.mark.parametrize("prefix", ["", "marc:"])
def test_cut_off_record_is_set_aside(spark, tmp_path, prefix):
    record = "<{p}record><{p}leader>{n}</{p}leader></{p}record>"
    text = f"<{prefix}collection>" + "".join(record.format(p=prefix, n=n) for n in "abc")
    for name, end in (("closed", len(text)), ("in_tag", -3), ("before_tag", text.rindex("</"))):
        (tmp_path / name).write_text(text[:end], encoding="utf-8")
        rows = read_marcxml(spark, str(tmp_path / name)).collect()
        good = [r.leader for r in rows if not r.bad_xml]
        assert good == (["a", "b", "c"] if name == "closed" else ["a", "b"]), name
        assert [r.raw.startswith("<record>") for r in rows if r.bad_xml] == [True] * (len(rows) - len(good)) and len(rows) == 3
