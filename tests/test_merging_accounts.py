"""Merge chains, ISBN matches, group repair, bills, accounts and versions, against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from stacksmith.functions.isbn import normal_isbn
from stacksmith.operators.chains import linked_clusters
from stacksmith.plans import accounts, grouping, merging
from stacksmith.sources.versions import VersionedTables

S = 1_000_000_000_000


def plain_leads(pairs):
    """Walk from every sub, one step at a time."""
    leads = {}
    for lead, sub in set(pairs):
        if lead != sub:
            leads.setdefault(sub, set()).add(lead)
    step = {sub: min(found) for sub, found in leads.items()}
    rows = set()
    for sub in step:
        path = [sub]
        while path[-1] in step and step[path[-1]] not in path:
            path.append(step[path[-1]])
        end = path[-1]
        if end in step:
            end = min(path[path.index(step[end]):])
        if end != sub:
            rows.add((sub, end, path.index(end), len(leads[sub]) > 1))
    return rows


@pytest.mark.parametrize("seed", range(3))
def test_merge_chains(spark, seed):
    rng = random.Random(seed)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(25)]
    pairs += [(i + 1, i) for i in range(100, 137)] + [(200, 210), (210, 200), (200, 211), (211, 212)] + pairs[:3]
    found = merging.resolve_merge_chains(spark.createDataFrame(pairs, "lead bigint, sub bigint")).collect()
    assert len(found) == len({r.sub for r in found}) and {tuple(r) for r in found} == plain_leads(pairs)
    again = merging.resolve_merge_chains(spark.createDataFrame([(r.lead, r.sub) for r in found], "lead bigint, sub bigint"))
    assert {(r.sub, r.lead) for r in again.collect()} == {(r.sub, r.lead) for r in found}


def plain_clusters(links):
    lowest = {n: n for link in links for n in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    return lowest


def test_linked_clusters(spark):
    rng = random.Random(5)
    links = [(rng.randrange(90), rng.randrange(90)) for _ in range(50)] + [(500, i) for i in range(300, 340)]
    links = [(a, b) for a, b in links if a != b]
    found = linked_clusters(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.cluster for r in found} == plain_clusters(links) and len(found) == len({r.node for r in found})
    assert linked_clusters(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_isbn(spark):
    values = {
        "0-306-40615-2 (pbk.)": "9780306406157", "  0306406152": "9780306406157", "978-0-306-40615-7(v.1)": "9780306406157",
        "0-8044-2957-x": "9780804429573", "080442957X :": "9780804429573", "0306406153": None, "9770306406157": None, "": None, "x": None,
        "9780306406158": None, "03064061521": None,
    }
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.isbn for r in rows.select("v", normal_isbn(rows.v).alias("isbn")).collect()} == values


def test_match_by_isbn(spark):
    rows = spark.createDataFrame(
        [(1, "a", 5, ["i1"]), (2, "b", 9, ["i2"]), (S, "a", 7, []), (S + 1, "c", None, ["i1", "i3"]), (S + 2, "d", 1, ["i3"]),
         (S + 3, "e", 1, ["i9"]), (S + 4, "f", 3, ["i8"]), (S + 5, "f", 4, []), (3, "g", 1, ["i2"])],
        "id bigint, key string, quality int, isbns array<string>",
    )
    found = {tuple(r) for r in merging.match_by_isbn(rows).collect()}
    assert found == {(1, S, 4), (1, S + 1, 4), (1, S + 2, 4), (S + 5, S + 4, 2)}


def test_group_repair(spark):
    bibs = spark.createDataFrame(
        [(1, True, 9), (2, False, 5), (3, False, None), (4, False, None), (5, False, 1), (6, True, 1)], "id bigint, deleted boolean, quality int"
    )
    groups = [(10, "a", 1), (11, "b", 5), (12, "c", 6), (13, "d", None), (14, "e", 99)]
    members = [(1, 10, 1), (2, 10, 2), (3, 10, 4), (4, 10, 3), (5, 11, 6), (6, 12, 6), (7, 12, 77), (8, 13, 2), (9, 13, 2)]
    make = lambda g, m: grouping.GroupRepair(
        bibs, spark.createDataFrame(g, "id bigint, fingerprint string, master_record bigint"),
        spark.createDataFrame(m, "id bigint, metarecord bigint, source bigint"),
    )
    repair = make(groups, members)
    assert {tuple(r) for r in repair.repairs.collect()} == {
        (10, 1, 3, 3, 1, "new_master"), (11, 5, 5, 0, 1, "kept"), (12, 6, None, 0, 2, "removed"), (13, None, 2, 2, 0, "new_master"),
        (14, 99, None, 0, 0, "removed"),
    }
    kept = [tuple(r) for r in repair.groups.collect()], [tuple(r) for r in repair.members.collect()]
    again = make(*kept)
    assert {r.action for r in again.repairs.collect()} == {"kept"}
    assert [sorted(map(tuple, t.collect())) for t in (again.groups, again.members)] == [sorted(k) for k in kept]


@pytest.fixture(scope="module")
def fines(spark):
    columns = "PatronId CopyID OutstandingFine BillDate FineNote Title Author CallNumber Isbn".split()
    rows = [
        ("7", "12", " $1,204.5 ", "2012-03-09"), ("7", "0", "$$3", "3/9/2012"), ("07", "12", "4", "20120309"), ("8", "", "-1", ""),
        ("8", "99", "0000123456.78", "2/30/2012"), ("8", "12", "1234567", None), ("8", "12", "3.", "x"), (None, "12", "1", ""),
    ]
    schema = "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([("f", i, *row, "note", "", "", "", "") for i, row in enumerate(rows)], schema)


def test_fines_and_accounts(spark, fines, tmp_path):
    users = spark.createDataFrame([(1, "7"), (2, "8"), (3, "9")], "id bigint, usrname string")
    items = spark.createDataFrame(
        [(4, 7, "33577000000012", False), (9, 105, "33577000000012", False), (8, 105, "33577000000012", True), (5, 105, "0", False), (6, 105, "", False)],
        "id bigint, circ_lib int, barcode string, deleted boolean",
    )
    bills = accounts.migrate_fines(fines, users, items)
    day = dt.date(2012, 3, 9)
    assert [tuple(r) for r in bills.orderBy("line_no").select("usr", "target_copy", "amount", "billed_on", "status").collect()] == [
        (1, 9, Decimal("1204.50"), day, "ok"), (1, None, None, day, "bad_amount"), (None, 9, Decimal(4), None, "unknown_patron"),
        (2, None, None, None, "bad_amount"), (2, None, Decimal("123456.78"), None, "ok"), (2, 9, None, None, "bad_amount"),
        (2, 9, None, None, "bad_amount"), (None, 9, Decimal(1), None, "unknown_patron"),
    ]
    accounts.write_bills(bills, str(tmp_path / "fines"))
    assert spark.read.parquet(str(tmp_path / "fines" / "bills")).count() == 2
    requests = spark.createDataFrame(
        [("7", "2012-08-30", "ok"), ("7", "2012-08-31 00:00:00", "ok"), ("7", "soon", "ok"), ("7", "2001-01-01", "unknown_item"), ("6", "", "ok")],
        "patron_barcode string, due_date string, status string",
    )
    rows = {r.usr: tuple(r)[1:] for r in accounts.patron_accounts(users, requests, bills).collect()}
    assert rows == {
        1: ("7", 3, 1, dt.datetime(2012, 8, 30), Decimal("1204.50"), 2), 2: ("8", 0, 0, None, Decimal("123456.78"), 3),
        3: ("9", 0, 0, None, Decimal(0), 0),
    }


def test_versions(spark, tmp_path):
    shared = VersionedTables(spark, str(tmp_path / "shared"))
    make = lambda rows: spark.createDataFrame(rows, "id bigint, library int, note string")
    shared.publish({"items": make([(1, 5, "a"), (2, 6, None), (3, 6, "")]), "loans": make([])}, split_by={"items": "library"})
    first = shared.folders("items")
    # Rows of a library that is not named as changed are left out.
    assert shared.publish({"items": make([(9, 5, "new"), (8, 6, "not meant")]), "loans": make([(1, 1, "l")])}, only={"items": [5]}) == 2
    assert sorted(map(tuple, shared.read("items").collect())) == [(2, 6, None), (3, 6, ""), (9, 5, "new")]
    assert len(set(first) & set(shared.folders("items"))) == 1 and shared.read("loans").count() == 1
    assert {r.id for r in shared.read("items", 1).collect()} == {1, 2, 3} and shared.read("loans", 1).isEmpty()

    stopped = make([(7, 6, "x")]).selectExpr("id", "library", "cast(raise_error('stopped') as string) as note")
    with pytest.raises(Exception, match="stopped"):
        shared.publish({"loans": make([]), "items": stopped}, only={"items": [6]})
    assert shared.read("items").count() == 3 and shared.read("loans").count() == 1
    shared.publish({"items": make([])}, only={"items": [6]})
    assert [r.id for r in shared.read("items").collect()] == [9]
    with pytest.raises(ValueError):
        shared.publish({"items": spark.range(1)}, only={"items": [5]})
