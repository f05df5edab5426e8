"""Readers and writers: bulk-copy text, CSV records, binary MARC, MARCXML, exports."""

import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stacksmith.sources.copy_text import parse_copy_lines
from stacksmith.sources.csv_records import read_csv_records
from stacksmith.sources.export import read_export, write_export
from stacksmith.sources.marc_binary import DECODED_AT_ONCE, _decode_batches, decode_marc
from stacksmith.sources.marcxml import parse_marcxml, record_xml


def lines_df(spark, name, lines):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


def test_copy_lines(spark):
    df = lines_df(spark, "h", ["pre", "1\t\\N\ta\\tb", "x\t2\tc", "3\t4"])
    rows = parse_copy_lines(df, ["a", "b", "c"], ["a", "b"], preamble_lines=1).orderBy("line_no").collect()
    assert [(r.a, r.b, r.c, r.malformed) for r in rows] == [
        (None, None, None, True), (None, None, None, True), (None, None, None, True)]
    df = lines_df(spark, "h", ["pre", "1\t2\ta\\tb", "-3\t+4\t", "5\t6\t\\N"])
    rows = parse_copy_lines(df, ["a", "b", "c"], ["a", "b"], preamble_lines=1).orderBy("line_no").collect()
    assert [(r.a, r.b, r.c, r.malformed) for r in rows] == [(1, 2, "a\tb", False), (-3, 4, "", False),
                                                            (5, 6, None, False)]


@pytest.mark.parametrize("block_lines", [1, 2, 3, 1 << 20])
def test_csv_records_loose_quotes(spark, block_lines):
    # Made-up report lines for the test: a banner, a header, a quoted line
    # break, doubled quotes, a stray quote and a short row.
    text = [
        "Banner, page 1",
        "A,B,C",
        '1,"two\nlines",x',
        '2,"say ""hi""",y',
        '3,ab"c,z',
        "4,short",
        '5,"",""',
    ]
    physical = "\n".join(text).split("\n")
    df = lines_df(spark, "r.csv", physical)
    recs = read_csv_records(df, first_line=2, block_lines=block_lines).orderBy("line_no").collect()
    got = [(r.line_no, r.fields, r.is_header) for r in recs]
    assert got == [
        (2, ["A", "B", "C"], True),
        (3, ["1", "two\nlines", "x"], False),
        (5, ["2", 'say "hi"', "y"], False),
        (6, ["3", 'ab"c', "z"], False),
        (7, ["4", "short"], False),
        (8, ["5", "", ""], False),
    ]


def test_csv_empty_is_null(spark):
    df = lines_df(spark, "p.csv", ["h1,h2,h3", 'a,,""'])
    rec = read_csv_records(df, first_line=1, empty_is_null=True).filter("not is_header").first()
    assert rec.fields == ["a", None, ""]


def test_csv_records_of_one_file_are_spread(spark):
    lines = spark.range(1, 40_001).select(
        F.lit("r.csv").alias("file_name"), F.col("id").alias("line_no"),
        F.concat_ws(",", "id", F.sha2(F.col("id").cast("string"), 512)).alias("line"),
    )
    records = read_csv_records(lines)
    assert len(records.inputFiles()) > 1
    assert records.filter("n_fields = 2 and fields[0] = line_no").count() == 40_000


def marc_record(fields, leader_9=b"a"):
    """An ISO 2709 record built from (tag, bytes) pairs."""
    directory, data, pos = b"", b"", 0
    for tag, body in fields:
        body = body + b"\x1e"
        directory += tag.encode() + b"%04d%05d" % (len(body), pos)
        data += body
        pos += len(body)
    base = 24 + len(directory) + 1
    total = base + len(data) + 1
    leader = b"%05dnam " % total + leader_9 + b"22%05d a 4500" % base
    return leader + directory + b"\x1e" + data + b"\x1d"


def test_decode_marc(spark):
    good = marc_record([("001", b"42"), ("245", b"10\x1faT\xc3\xa9st\x1fb \x1e"[:-1])])
    marc8 = marc_record([("001", b"7"), ("100", b"1 \x1faF\xe8olun \xa2")], leader_9=b" ")
    bad_len = b"99999" + good[5:]
    bad_utf8 = marc_record([("245", b"10\x1fa\xff")])
    escape = marc_record([("245", b"10\x1fa\x1b(B")], leader_9=b" ")
    df = spark.createDataFrame(
        [("f", i + 1, bytearray(r)) for i, r in enumerate([good, marc8, bad_len, bad_utf8, escape])],
        "file_name string, record_no bigint, raw binary",
    )
    rows = {r.record_no: r for r in decode_marc(df).collect()}
    assert rows[1].valid and rows[1].leader[9] == "a"
    assert rows[1].datafields[0].subfields[0].value == "Tést"
    assert rows[1].datafields[0].subfields[1].value == " "
    assert rows[2].valid and rows[2].datafields[0].subfields[0].value == "Fölun Ø"
    assert [rows[i].fault for i in (3, 4, 5)] == ["length", "encoding", "encoding"]


def test_marcxml_round_trip(spark):
    df = spark.createDataFrame(
        [("00000nam a2200000 a 4500", [("001", "0012")], [("245", "1", " ", [("a", " A & <b> "), ("c", "  ")])])],
        "leader string, controlfields array<struct<tag:string,value:string>>, "
        "datafields array<struct<tag:string,ind1:string,ind2:string,subfields:array<struct<code:string,value:string>>>>",
    )
    xml = df.select(record_xml(F.col("leader"), F.col("controlfields"), F.col("datafields")).alias("x"))
    back = xml.select(parse_marcxml("x").alias("r")).first().r
    src = df.first()
    assert not back.bad_xml
    assert back.leader == src.leader
    assert back.controlfields == src.controlfields
    assert back.datafields == src.datafields


def test_export_round_trip(spark):
    df = spark.createDataFrame([(1, None, "", " a,\n\"b\" ", True), (2, "x", None, "", None)],
                               "id bigint, a string, b string, c string, f boolean")
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    write_export(df, path)
    assert sorted(read_export(spark, path, df.schema).collect()) == sorted(df.collect())


def test_read_lines_numbers_each_file(spark):
    from stacksmith.sources.text_files import read_lines

    folder = tempfile.mkdtemp(prefix="lines-")
    texts = {"a.txt": ["one", "", "three\tx"], "b.txt": [f"line {i}" for i in range(1, 2001)]}
    for name, lines in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    assert by_file == {name: {i + 1: t for i, t in enumerate(lines)} for name, lines in texts.items()}


def test_read_marc_files_round_trip(spark):
    from stacksmith.sources.text_files import read_marc_files

    records = [
        marc_record([("001", b"1"), ("245", b"10\x1faT\xc3\xa9st")]),
        marc_record([("001", b"2"), ("100", b"1 \x1faF\xe8olun \xa2")], leader_9=b" "),
        marc_record([("001", b"3"), ("245", b"10\x1fa\xff")]),
    ]
    folder = tempfile.mkdtemp(prefix="marc-")
    with open(os.path.join(folder, "x.mrc"), "wb") as f:
        f.write(b"".join(records))
    got = read_marc_files(spark, folder).orderBy("record_no").collect()
    assert [(r.record_no, bytes(r.raw)) for r in got] == [(i + 1, rec) for i, rec in enumerate(records)]
    decoded = {r.record_no: r.valid for r in decode_marc(read_marc_files(spark, folder)).collect()}
    assert decoded == {1: True, 2: True, 3: False}


def test_marc_is_decoded_a_few_records_at_a_time():
    n = 3 * DECODED_AT_ONCE + 1
    columns = [pa.array(["f"] * n), pa.array(range(n), pa.int64()), pa.array([b"made up for the test"] * n)]
    batch = pa.RecordBatch.from_arrays(columns, ["file_name", "record_no", "raw"])
    found = list(_decode_batches(iter([batch, batch.slice(0, 0)])))
    assert [no for b in found for no in b.column("record_no").to_pylist()] == list(range(n))
    assert max(b.num_rows for b in found) == DECODED_AT_ONCE
