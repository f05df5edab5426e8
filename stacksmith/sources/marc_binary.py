"""Binary MARC (ISO 2709) records decoded into nested UTF-8 records.

Spark has no MARC codec and no MARC-8 charset, so decoding is the one step
that runs in Python workers: ``mapInArrow`` hands each task Arrow batches
of raw records and gets back nested rows.  Records are independent, so the
work is split by Spark like any scan and nothing is shuffled.

A record is valid when its leader length matches its byte length, its
directory and fields are well formed, and its text decodes: UTF-8 when
leader byte 9 is 'a', or the Latin subset of MARC-8 when it is blank.
Invalid records keep NULL record columns and a ``fault``:
'length', 'structure' or 'encoding'.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FIELD_END = 0x1E
RECORD_END = 0x1D
SUBFIELD_MARK = 0x1F
DECODED_AT_ONCE = 200

CONTROL_FIELD = StructType([StructField("tag", StringType()), StructField("value", StringType())])
SUBFIELD = StructType([StructField("code", StringType()), StructField("value", StringType())])
DATA_FIELD = StructType(
    [
        StructField("tag", StringType()),
        StructField("ind1", StringType()),
        StructField("ind2", StringType()),
        StructField("subfields", ArrayType(SUBFIELD)),
    ]
)
RECORD_FIELDS = [
    StructField("leader", StringType()),
    StructField("controlfields", ArrayType(CONTROL_FIELD)),
    StructField("datafields", ArrayType(DATA_FIELD)),
]
DECODED = StructType(
    [
        StructField("file_name", StringType()),
        StructField("record_no", LongType()),
        *RECORD_FIELDS,
        StructField("valid", BooleanType()),
        StructField("fault", StringType()),
        StructField("n_bytes", IntegerType()),
    ]
)

# MARC-8 Latin characters supported: spacing letters, then combining marks
# (a mark byte precedes the letter it modifies).
MARC8_LETTERS = {0xA2: "Ø", 0xB2: "ø", 0xA5: "Æ", 0xB5: "æ"}
MARC8_MARKS = {
    0xE1: "\u0300",  # combining grave
    0xE2: "\u0301",  # combining acute
    0xE3: "\u0302",  # combining circumflex
    0xE4: "\u0303",  # combining tilde
    0xE8: "\u0308",  # combining diaeresis
    0xEA: "\u030a",  # combining ring above
    0xF0: "\u0327",  # combining cedilla
}


class Fault(Exception):
    def __init__(self, kind: str):
        super().__init__(kind)
        self.kind = kind


def decode_marc8(data: bytes) -> str:
    """Latin MARC-8 to Unicode NFC; marks move after the letter they precede."""
    out: list[str] = []
    pending: list[str] = []
    for b in data:
        if b in MARC8_MARKS:
            pending.append(MARC8_MARKS[b])
            continue
        if b < 0x80 and b != 0x1B:
            ch = chr(b)
        elif b in MARC8_LETTERS:
            ch = MARC8_LETTERS[b]
        else:
            raise Fault("encoding")
        out.append(ch)
        out.extend(pending)
        pending = []
    out.extend(pending)
    return unicodedata.normalize("NFC", "".join(out))


def _digits(b: bytes) -> int:
    if len(b) == 0 or not all(0x30 <= c <= 0x39 for c in b):
        raise Fault("structure")
    return int(b)


def parse_record(raw: bytes) -> tuple[str, list, list]:
    """(leader, controlfields, datafields) of one record, or raise ``Fault``."""
    n = len(raw)
    head = raw[:5]
    if len(head) < 5 or not all(0x30 <= c <= 0x39 for c in head) or int(head) != n:
        raise Fault("length")
    if n < 25 or raw[-1] != RECORD_END:
        raise Fault("structure")
    try:
        leader = raw[:24].decode("ascii")
    except UnicodeDecodeError:
        raise Fault("structure") from None
    base = _digits(raw[12:17])
    if base < 25 or base > n - 1 or raw[base - 1] != FIELD_END or (base - 1 - 24) % 12:
        raise Fault("structure")
    entries = []
    for pos in range(24, base - 1, 12):
        entry = raw[pos : pos + 12]
        try:
            tag = entry[:3].decode("ascii")
        except UnicodeDecodeError:
            raise Fault("structure") from None
        length = _digits(entry[3:7])
        start = _digits(entry[7:12])
        lo, hi = base + start, base + start + length
        if length < 1 or hi > n - 1 or raw[hi - 1] != FIELD_END:
            raise Fault("structure")
        body = raw[lo : hi - 1]
        if tag.isdigit() and int(tag) < 10:
            entries.append((tag, body, None))
            continue
        pieces = body[2:].split(bytes([SUBFIELD_MARK]))
        if len(body) < 2 or pieces[0] or not all(pieces[1:]):
            raise Fault("structure")
        entries.append((tag, body[:2], pieces[1:]))
    # Structure is checked for every field before any text is decoded.
    scheme = leader[9]
    if scheme == "a":
        def text(b: bytes) -> str:
            try:
                return b.decode("utf-8")
            except UnicodeDecodeError:
                raise Fault("encoding") from None
    elif scheme == " ":
        text = decode_marc8
    else:
        raise Fault("encoding")
    controls, datas = [], []
    for tag, body, pieces in entries:
        if pieces is None:
            controls.append({"tag": tag, "value": text(body)})
            continue
        ind = text(body) + "  "
        subfields = [{"code": text(p[:1]), "value": text(p[1:])} for p in pieces]
        datas.append({"tag": tag, "ind1": ind[0], "ind2": ind[1], "subfields": subfields})
    leader = leader[:9] + "a" + leader[10:]
    return leader, controls, datas


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decoded records, a few at a time: as Python objects they take many times their bytes."""
    schema = _arrow_schema()
    for batch in (whole.slice(low, DECODED_AT_ONCE) for whole in batches for low in range(0, whole.num_rows, DECODED_AT_ONCE)):
        names = batch.column("file_name").to_pylist()
        numbers = batch.column("record_no").to_pylist()
        raws = batch.column("raw").to_pylist()
        rows = []
        for name, no, raw in zip(names, numbers, raws):
            raw = raw or b""
            row = {"file_name": name, "record_no": no, "n_bytes": len(raw)}
            try:
                leader, controls, datas = parse_record(raw)
                row.update(leader=leader, controlfields=controls, datafields=datas, valid=True, fault=None)
            except Fault as f:
                row.update(leader=None, controlfields=None, datafields=None, valid=False, fault=f.kind)
            rows.append(row)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _arrow_schema() -> pa.Schema:
    sub = pa.struct([("code", pa.string()), ("value", pa.string())])
    data = pa.struct(
        [("tag", pa.string()), ("ind1", pa.string()), ("ind2", pa.string()), ("subfields", pa.list_(sub))]
    )
    control = pa.struct([("tag", pa.string()), ("value", pa.string())])
    return pa.schema(
        [
            ("file_name", pa.string()),
            ("record_no", pa.int64()),
            ("leader", pa.string()),
            ("controlfields", pa.list_(control)),
            ("datafields", pa.list_(data)),
            ("valid", pa.bool_()),
            ("fault", pa.string()),
            ("n_bytes", pa.int32()),
        ]
    )


def decode_marc(marc_records: DataFrame) -> DataFrame:
    """Every binary record decoded: record columns, ``valid``, ``fault`` and ``n_bytes``."""
    return marc_records.select("file_name", "record_no", "raw").mapInArrow(_decode_batches, DECODED)


def marc_faults(decoded: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with the kind of fault and their size."""
    return decoded.filter(~F.col("valid")).select(
        "file_name", "record_no", F.col("fault").alias("reason"), "n_bytes"
    )
