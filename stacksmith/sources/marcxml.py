"""MARCXML: nested records to and from XML text, inside the JVM.

Parsing uses Spark's ``from_xml`` with a fixed schema, so tags, codes and
indicators stay strings (no inference turns ``001`` into ``1``).  The XML
reader turns text that is only white space into NULL, so such text gets a
leading private-use character before parsing that is removed after, and
values keep every space.

Serializing builds the XML text with string functions; values are escaped
and line breaks written as character references, so each record is one
line of text and a collection can be written in parallel as text parts.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stacksmith.session import stored

MARC_NAMESPACE = "http://www.loc.gov/MARC21/slim"
_SPACE_STANDIN = "\ue000"  # private-use character marking white-space-only text
_XML_SCHEMA = (
    "leader string, "
    "controlfield array<struct<_tag:string,_VALUE:string>>, "
    "datafield array<struct<_tag:string,_ind1:string,_ind2:string,"
    "subfield:array<struct<_code:string,_VALUE:string>>>>, "
    "_corrupt_record string"
)
_XML_OPTIONS = {
    "rowTag": "record",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def _restore(c: Column) -> Column:
    return F.regexp_replace(c, "^" + _SPACE_STANDIN, "")


def _xml_struct(xml: Column) -> Column:
    # Text that is only white space would read as NULL: mark it with a leading stand-in.
    # Only leaf elements hold text: white space between elements is layout.
    leaf = r"(<(?:leader|controlfield|subfield)(?:\s[^>]*)?>)([ \t\r\n]+)(</)"
    protected = F.regexp_replace(xml, leaf, "$1" + _SPACE_STANDIN + "$2$3")
    return F.from_xml(protected, _XML_SCHEMA, _XML_OPTIONS)


def _record_from_struct(parsed: Column, xml: Column) -> Column:
    bad = parsed.isNull() | parsed["_corrupt_record"].isNotNull() | xml.isNull()
    controls = F.transform(
        parsed["controlfield"],
        lambda c: F.struct(c["_tag"].alias("tag"), F.coalesce(_restore(c["_VALUE"]), F.lit("")).alias("value")),
    )
    datas = F.transform(
        parsed["datafield"],
        lambda d: F.struct(
            d["_tag"].alias("tag"),
            d["_ind1"].alias("ind1"),
            d["_ind2"].alias("ind2"),
            F.transform(
                F.coalesce(d["subfield"], F.array()),
                lambda s: F.struct(
                    s["_code"].alias("code"), F.coalesce(_restore(s["_VALUE"]), F.lit("")).alias("value")
                ),
            ).alias("subfields"),
        ),
    )
    return F.struct(
        F.when(~bad, _restore(parsed["leader"])).alias("leader"),
        F.when(~bad, F.coalesce(controls, F.array())).alias("controlfields"),
        F.when(~bad, F.coalesce(datas, F.array())).alias("datafields"),
        bad.alias("bad_xml"),
    )


def parse_marcxml(xml: Column | str) -> Column:
    """A MARCXML ``record`` element as ``struct<leader, controlfields, datafields, bad_xml>``.

    ``bad_xml`` is true, and the record fields NULL, when the text is not
    well-formed XML.  Prefer ``with_marcxml_record`` on DataFrames: it parses
    each document once however many fields are read.
    """
    xml = F.col(xml) if isinstance(xml, str) else xml
    return _record_from_struct(_xml_struct(xml), xml)


def with_marcxml_record(df: DataFrame, xml_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns plus leader, controlfields, datafields and bad_xml parsed from ``xml_col``.

    The XML is parsed in one projection and the nested fields are built in
    the next, so the parser runs once per row.
    """
    parsed = df.select(*keep, F.col(xml_col).isNull().alias("_no_xml"), _xml_struct(F.col(xml_col)).alias("_x"))
    rec = _record_from_struct(F.col("_x"), F.when(~F.col("_no_xml"), F.lit("")))
    return parsed.select(*keep, rec.alias("_r")).select(*keep, "_r.*")


def _escape(c: Column, attribute: bool = False) -> Column:
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit("\r"), F.lit("&#13;"))
    c = F.replace(c, F.lit("\n"), F.lit("&#10;"))
    c = F.replace(c, F.lit("\t"), F.lit("&#9;"))
    if attribute:
        c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return c


def record_xml(leader: Column, controlfields: Column, datafields: Column, namespace: bool = True) -> Column:
    """One ``record`` element as a single line of XML text."""
    open_tag = f'<record xmlns="{MARC_NAMESPACE}">' if namespace else "<record>"
    controls = F.array_join(
        F.transform(
            controlfields,
            lambda c: F.concat(
                F.lit('<controlfield tag="'), _escape(c["tag"], True), F.lit('">'),
                _escape(c["value"]), F.lit("</controlfield>"),
            ),
        ),
        "",
    )
    datas = F.array_join(
        F.transform(
            datafields,
            lambda d: F.concat(
                F.lit('<datafield tag="'), _escape(d["tag"], True),
                F.lit('" ind1="'), _escape(d["ind1"], True),
                F.lit('" ind2="'), _escape(d["ind2"], True), F.lit('">'),
                F.array_join(
                    F.transform(
                        d["subfields"],
                        lambda s: F.concat(
                            F.lit('<subfield code="'), _escape(s["code"], True), F.lit('">'),
                            _escape(s["value"]), F.lit("</subfield>"),
                        ),
                    ),
                    "",
                ),
                F.lit("</datafield>"),
            ),
        ),
        "",
    )
    return F.concat(
        F.lit(open_tag), F.lit("<leader>"), _escape(leader), F.lit("</leader>"),
        F.coalesce(controls, F.lit("")), F.coalesce(datas, F.lit("")), F.lit("</record>"),
    )


def write_marcxml(
    records: DataFrame,
    path: str,
    order: list[str],
    layout: Callable[[Column], Column] = lambda xml: xml,
    line_end: str = "\n",
) -> None:
    """Write records as one UTF-8 MARCXML collection document.

    The document is written as text parts in parallel: the XML declaration
    and the opening ``collection`` tag lead the first part, one record per
    line follows in ``order``, and the closing tag ends the last part.  Read
    in part-name order, the parts are the document.  ``layout`` may rewrite each
    record's XML text, and ``line_end`` follows every record.  The texts are made once and
    stored, as finding the bounds of the parts reads all rows before they are sorted.
    """
    spark: SparkSession = records.sparkSession
    texts = records.select(
        *order,
        layout(record_xml(F.col("leader"), F.col("controlfields"), F.col("datafields"), namespace=False)).alias("value"),
    )
    body = stored(texts, "record-texts").select(F.lit(1).alias("_section"), *order, "value")
    edges = spark.createDataFrame(
        [
            (0.0, '<?xml version="1.0" encoding="UTF-8"?>'),
            (0.5, f'<collection xmlns="{MARC_NAMESPACE}">'),
            (2.0, "</collection>"),
        ],
        "_section double, value string",
    )
    edges = edges.select("_section", *[F.lit(None).cast(body.schema[c].dataType).alias(c) for c in order],
                         "value")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = ["_section", *order]
    (
        edges.unionByName(body)
        .repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .select("value")
        .write.mode("errorifexists")
        .option("lineSep", line_end)
        .text(path)
    )


def _record_prefixes(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files that hold records, by the namespace prefix of their element names."""
    tags = spark.read.option("lineSep", ">").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.regexp_extract("value", r"</([^<>\s:/]+:)?record\s*\z", 0).alias("closing"),
    )
    found = tags.filter("closing <> ''").select("file", F.regexp_extract("closing", r"</([^:]+:)?record", 1).alias("prefix"))
    files: dict[str, list[str]] = {}
    for row in found.distinct().collect():  # a row per file
        files.setdefault(row["prefix"], []).append(row["file"])
    return files


def read_marcxml(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the MARCXML collection files under ``path``, whatever their layout.

    Files are cut at records, not at lines, so a file on a single line is read in
    parallel like any other, and element names may carry a namespace prefix.  Returns
    leader, controlfields, datafields, ``bad_xml`` and ``raw``, the text of a record
    that is not well-formed or that the end of the file cuts off; reading goes on after it.
    """
    texts = None
    for prefix, files in _record_prefixes(spark, path).items():
        start, end = f"<{prefix}record", f"</{prefix}record>"
        # Cut at opening tags, a piece is one record and shows whether it is closed.  The rest of the
        # opening tag tells it from the head of the file.
        pieces = spark.read.option("lineSep", start).text(files).filter(F.col("value").rlike(r"^(\s[^<>]*)?>"))
        closed = F.concat(F.substring_index("value", end, 1), F.lit(end))
        whole = F.concat(F.lit(start), F.when(F.contains("value", F.lit(end)), closed).otherwise(F.col("value")))
        if prefix:
            whole = F.regexp_replace(whole, rf"(</?){re.escape(prefix)}", "$1")
        part = pieces.select(whole.alias("xml"))
        texts = part if texts is None else texts.unionByName(part)
    if texts is None:
        texts = spark.createDataFrame([], "xml string")
    parsed = with_marcxml_record(texts, "xml", ["xml"])
    return parsed.select(
        "leader", "controlfields", "datafields", "bad_xml", F.when(F.col("bad_xml"), F.col("xml")).alias("raw")
    )
