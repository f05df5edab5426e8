"""The catalogue load checked against a plain-Python version over the whole extract."""

import re
import unicodedata
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from stacksmith import queries
from stacksmith.sources.marc_binary import Fault, parse_record

S = 1_000_000_000_000
LOCAL_TAGS = {"852", "029", "049", "590", "949", "989", "999"}


def reduce(x):
    x = unicodedata.normalize("NFC", x or "").lower()
    return "".join(ch for ch in x if ch.isalnum())


def key_of(datafields):
    def first_a(tag):
        for t, subs in datafields:
            if t == tag:
                return next((v for c, v in subs if c == "a"), "")
        return ""
    title = reduce(first_a("245"))
    return title, f"{title}|{reduce(first_a('100'))}|{reduce(first_a('020'))}"


def loan_barcode(v):
    if v.startswith("33577"):
        return v
    m = re.match(r" *([0-9]+)", v)
    return "33577" + str(int(m.group(1)) if m else 0).zfill(9)


def python_load(folder):
    marc = sorted(pq.read_table(f"{folder}/marc_records.parquet").to_pylist(),
                  key=lambda r: (r["file_name"], r["record_no"]))
    records = []
    for row in marc:
        try:
            leader, controls, datas = parse_record(row["raw"])
        except Fault:
            continue
        datas = [(d["tag"], [(s["code"], s["value"]) for s in d["subfields"] if s["value"] != ""]) for d in datas]
        datas = [d for d in datas if d[1]]
        new_id = S + len(records)
        old = next((c["value"] for c in controls if c["tag"] == "001"), None)
        records.append({"new_id": new_id, "old_id": old, "datafields": datas, "row": row})
    incoming, exceptions = [], set()
    for r in records:
        title, key = key_of(r["datafields"])
        if title == "":
            exceptions.add(("incoming", r["new_id"], "no_title"))
        else:
            incoming.append((r["new_id"], key, len(r["datafields"])))
    incumbent = []
    for b in pq.read_table(f"{folder}/bibs.parquet").to_pylist():
        if b["deleted"]:
            continue
        try:
            root = ET.fromstring(b["marc"])
        except ET.ParseError:
            exceptions.add(("incumbent", b["id"], "bad_xml"))
            continue
        datas = [(e.get("tag"), [(s.get("code"), s.text or "") for s in e if s.tag.endswith("subfield")])
                 for e in root if e.tag.endswith("datafield")]
        title, key = key_of(datas)
        if title == "":
            exceptions.add(("incumbent", b["id"], "no_title"))
        else:
            incumbent.append((b["id"], key, len(datas)))
    by_key = defaultdict(list)
    for row in incumbent + incoming:
        by_key[row[1]].append(row)
    matches = set()
    for key, rows in by_key.items():
        lead = min(rows, key=lambda r: (r[0] >= S, r[2] is None, -(r[2] or 0), r[0]))
        for r in rows:
            if r[0] >= S and r[0] != lead[0]:
                matches.add((lead[0], r[0], key))
    holdings = []
    for r in records:
        for tag, subs in r["datafields"]:
            if tag != "852":
                continue
            first = {}
            for code, value in subs:
                first.setdefault(code, value)
            holdings.append((r["new_id"], first.get("9", ""), first.get("h", ""),
                             loan_barcode(first["p"]) if "p" in first else "", first.get("b", ""),
                             first.get("d", "")))
    holdings = [(h[0], i + 1, *h[1:]) for i, h in enumerate(holdings)]
    stripped = {r["new_id"]: [t for t, _ in r["datafields"] if t not in LOCAL_TAGS] + ["903"] for r in records}
    return records, incumbent, incoming, exceptions, matches, holdings, stripped


def test_catalogue_load_matches_python(spark, sf001):
    records, incumbent, incoming, exceptions, matches, holdings, stripped = python_load(sf001)
    renumbered = {(r.new_id, r.old_id, r.file_name, r.record_no)
                  for r in queries.renumber_records(spark, sf001).collect()}
    assert renumbered == {(r["new_id"], r["old_id"], r["row"]["file_name"], r["row"]["record_no"]) for r in records}
    assert Counter(tuple(r) for r in queries.incumbent_fingerprints(spark, sf001).collect()) == Counter(incumbent)
    assert Counter(tuple(r) for r in queries.incoming_fingerprints(spark, sf001).collect()) == Counter(incoming)
    assert {tuple(r) for r in queries.fingerprint_exceptions(spark, sf001).collect()} == exceptions
    assert {tuple(r) for r in queries.match_fingerprints(spark, sf001).collect()} == matches
    assert [tuple(r) for r in queries.extract_holdings(spark, sf001).orderBy("hseq").collect()] == holdings
    got = {r.new_id: list(r.tags) for r in queries.strip_local_fields(spark, sf001).collect()}
    assert got == stripped


def test_record_entries_match_python(spark, sf001):
    records = python_load(sf001)[0]
    used = {b["tcn_value"].lstrip() for b in pq.read_table(f"{sf001}/bibs.parquet").to_pylist() if not b["deleted"]}
    first_claim = {}
    for r in records:
        cand = (r["old_id"] or "").strip()
        if cand:
            first_claim.setdefault(cand, r["new_id"])
    want = {}
    for r in records:
        cand = (r["old_id"] or "").strip()
        if cand and cand not in used and first_claim[cand] == r["new_id"]:
            want[r["new_id"]] = ("legacy", cand)
        else:
            want[r["new_id"]] = ("generated", f"gc{r['new_id']}")
    got = {r.id: (r.tcn_source, r.tcn_value) for r in queries.build_record_entries(spark, sf001).collect()}
    assert got == want
    bibs = queries.migrate_bibs(spark, sf001)
    assert bibs.filter("is_new").count() == len(records)
    assert bibs.select("id").distinct().count() == bibs.count()


def test_loaded_bibs_join_groups(spark, sf001):
    records, _, _, _, matches, _, _ = python_load(sf001)
    rows = {n: pq.read_table(f"{sf001}/{n}.parquet").to_pylist() for n in ("bibs", "metarecords", "metarecord_sources")}

    def work(datafields):
        title, key = key_of(datafields)
        return key.rsplit("|", 1)[0] if title else None

    known, candidates = {}, []
    mapped = {m["source"] for m in rows["metarecord_sources"]}
    for b in sorted(rows["bibs"], key=lambda b: b["id"]):
        if b["deleted"] or b["fingerprint"] is None:
            continue
        if b["id"] not in mapped:
            candidates.append((b["id"], b["fingerprint"], b["quality"]))
        try:
            root = ET.fromstring(b["marc"])
        except ET.ParseError:
            continue
        datas = [(e.get("tag"), [(x.get("code"), x.text or "") for x in e]) for e in root if e.tag.endswith("datafield")]
        known.setdefault(work(datas), b["fingerprint"])
    subs, loaded = {m[1] for m in matches}, set()
    for r in records:
        key = work(r["datafields"])
        if r["new_id"] not in subs and key:
            loaded.add(r["new_id"])
            candidates.append((r["new_id"], known.get(key, key), len(r["datafields"])))
    groups, masters = defaultdict(list), {}
    for g in rows["metarecords"]:
        groups[g["fingerprint"]].append((g["master_record"], False))
    for i, f, q in candidates:
        if f not in groups:
            rank = (q is not None, -(q or 0), i)
            masters[f] = min(masters.get(f, rank), rank)
    for f, best in masters.items():
        groups[f] = [(best[2], True)]
    want = Counter((i, f, *g) for i, f, _ in candidates if i in loaded for g in groups[f])
    found = queries.group_loaded_bibs(spark, sf001).collect()
    assert Counter((r.source, r.fingerprint, r.master_record, r.new_group) for r in found) == want
    assert {r.new_group for r in found} == {True, False}
