"""CSV reading checked against a plain character scanner over the whole export."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stacksmith.plans import patrons, reports


def scan_records(lines, first_line, empty_is_null):
    """(line_no, fields, raw) per record, scanning the joined text one character at a time."""
    text = "\n".join(line for _, line in lines)
    records, i, n = [], 0, len(text)
    while True:
        start = i
        fields = []
        while True:
            if i < n and text[i] == '"':
                i += 1
                buf = []
                while i < n:
                    ch = text[i]
                    if ch == '"':
                        if i + 1 < n and text[i + 1] == '"':
                            buf.append('"')
                            i += 2
                            continue
                        if i + 1 >= n or text[i + 1] in ",\n":
                            i += 1
                            break
                    buf.append(ch)
                    i += 1
                fields.append("".join(buf))
            else:
                j = i
                while j < n and text[j] not in ",\n":
                    j += 1
                value = text[i:j]
                fields.append(None if empty_is_null and value == "" else value)
                i = j
            if i < n and text[i] == ",":
                i += 1
                continue
            break
        records.append((first_line + text.count("\n", 0, start), fields, text[start:i]))
        if i >= n:
            break
        i += 1
    return records


def files_of(folder, prefix):
    table = pq.read_table(f"{folder}/export_lines.parquet").to_pylist()
    files = defaultdict(list)
    for row in table:
        if row["file_name"].startswith(prefix):
            files[row["file_name"]].append((row["line_no"], row["line"]))
    return {name: sorted(rows) for name, rows in files.items()}


FOLDERS = ["sf0.01", "odd"]


def _folder(data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{name} is not present")
    return folder


@pytest.mark.parametrize("name", FOLDERS)
def test_loan_and_fine_reports(spark, data_root, name):
    sf001 = _folder(data_root, name)
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    for prefix, columns, read in (
        (reports.LOAN_PREFIX, reports.LOAN_COLUMNS, reports.read_loan_report),
        (reports.FINE_PREFIX, reports.FINE_COLUMNS, reports.read_fine_report),
    ):
        want_rows, want_rejects = Counter(), Counter()
        for name, rows in files_of(sf001, prefix).items():
            body = [r for r in rows if r[0] >= 2]
            recs = scan_records(body, 2, False)
            header = recs[0][1]
            for line_no, fields, raw in recs[1:]:
                if len(fields) != len(header):
                    want_rejects[(name, line_no, len(fields), raw)] += 1
                else:
                    bound = tuple(fields[header.index(c)] if c in header else None for c in columns)
                    want_rows[(name, line_no) + bound] += 1
        got_rows = Counter(tuple(r) for r in read(lines).collect())
        assert got_rows == want_rows
        report = "loans" if prefix == reports.LOAN_PREFIX else "fines"
        got_rejects = Counter(
            (r.file_name, r.line_no, r.n_fields, r.raw)
            for r in reports.report_parse_rejects(lines).filter(f"report = '{report}'").collect()
        )
        assert got_rejects == want_rejects


@pytest.mark.parametrize("name", FOLDERS)
def test_patron_export(spark, data_root, name):
    sf001 = _folder(data_root, name)
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet")
    want_rows, want_rejects = Counter(), Counter()
    seen = set()
    for name, rows in sorted(files_of(sf001, "patrons/").items()):
        for line_no, fields, raw in scan_records(rows, 1, True)[1:]:
            if len(fields) != len(patrons.PATRON_FIELDS):
                want_rejects[(name, line_no, "field_count", raw)] += 1
                continue
            first = fields[0] or ""
            digits = first.lstrip("+-")
            if not (digits.isdigit() and digits.isascii() and len(first) - len(digits) <= 1):
                want_rejects[(name, line_no, "bad_id", raw)] += 1
                continue
            pid = int(first)
            want_rows[(name, line_no, pid, *fields[1:])] += 1
            if pid in seen:
                want_rejects[(name, line_no, "duplicate_id", raw)] += 1
            seen.add(pid)
    cols = ["file_name", "line_no", *patrons.PATRON_FIELDS]
    got_rows = Counter(tuple(r) for r in patrons.read_patron_csv(lines).select(*cols).collect())
    assert got_rows == want_rows
    got_rejects = Counter(tuple(r) for r in patrons.patron_rejects(lines).collect())
    assert got_rejects == want_rejects


@pytest.mark.parametrize("block_lines", [1, 5, 64])
def test_records_with_small_blocks(spark, data_root, block_lines):
    from stacksmith.sources.csv_records import assemble_records

    folder = _folder(data_root, "sf0.01")
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    want = Counter()
    for prefix, first in (("patrons/", 1), ("reports/", 2)):
        for name, rows in files_of(folder, prefix).items():
            for line_no, _, raw in scan_records([r for r in rows if r[0] >= first], first, False):
                want[(name, line_no, raw)] += 1
    got = Counter()
    for prefix, first in (("patrons/", 1), ("reports/", 2)):
        part = lines.filter(lines.file_name.startswith(prefix))
        got.update(tuple(r) for r in assemble_records(part, first, block_lines).collect())
    assert got == want
