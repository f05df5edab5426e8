"""Written files read back to the rows that went in."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from stacksmith import queries
from stacksmith.plans import catalogue, items, reports
from stacksmith.sources.copy_text import write_copy_text
from stacksmith.sources.marcxml import parse_marcxml, write_marcxml


def read_parts(path):
    text = ""
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as f:
            text += f.read()
    return text


def test_holdings_text_round_trip(spark, sf001):
    holdings = queries.extract_holdings(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="holdings-"), "out")
    write_copy_text(holdings, path, items.HOLDINGS_FIELDS, ["hseq"], catalogue.HOLDINGS_PREAMBLE)
    lines = read_parts(path).split("\n")[:-1]
    assert lines[:3] == list(catalogue.HOLDINGS_PREAMBLE)
    rows = spark.createDataFrame([("h.pg", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")
    back = items.parse_holdings(rows).filter("not malformed").select(*items.HOLDINGS_FIELDS)
    assert sorted(back.collect()) == sorted(holdings.select(*items.HOLDINGS_FIELDS).collect())
    assert [r.hseq for r in back.collect()] == sorted(r.hseq for r in back.collect())


def test_fines_report_file(spark, sf001):
    report = queries.fines_report(spark, sf001)
    path = os.path.join(tempfile.mkdtemp(prefix="fines-"), "out")
    reports.write_fines_report(report, path)
    want = "".join(r.text for r in report.orderBy("file_name", "line_no").collect())
    assert read_parts(path) == want


def test_record_texts_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(text):
        made.add(1)
        return text

    xml = F.concat(F.lit("<record><leader>"), F.col("id").cast("string"), F.lit("</leader></record>"))
    records = spark.range(50).select("id", parse_marcxml(xml).alias("r")).select("id", "r.*")
    path = os.path.join(tempfile.mkdtemp(prefix="marcxml-"), "out")
    write_marcxml(records, path, ["id"], layout=F.udf(counted))
    lines = read_parts(path).split("\n")[:-1]
    assert [f"<leader>{i}</leader>" in line for i, line in enumerate(lines[2:-1])] == [True] * 50
    assert made.value == 50
