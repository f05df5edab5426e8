"""Catalogue load on made-up records: renumbering, keys, matching, control numbers."""

from pyspark.sql import functions as F

from stacksmith.plans import catalogue
from tests.test_sources import marc_record

S = 1_000_000_000_000


def test_catalogue_load(spark):
    a = marc_record([("001", b"5"), ("100", b"1 \x1faAuth"), ("245", b"10\x1faT\xc3\xa9st!\x1fb"),
                     ("852", b"  \x1fp12\x1fbAdult Fiction")])
    c = marc_record([("001", b" 6 "), ("500", b"  \x1faNo title here")])
    broken = b"00010nam"
    marc = spark.createDataFrame(
        [("x.mrc", 1, bytearray(a)), ("x.mrc", 2, bytearray(a)), ("x.mrc", 3, bytearray(c)),
         ("x.mrc", 4, bytearray(broken))],
        "file_name string, record_no bigint, raw binary",
    )
    # The incumbent spells the title with a combining accent (NFD) and uses control number 5.
    xml = ('<record xmlns="http://www.loc.gov/MARC21/slim"><leader>00000nam a2200000 a 4500</leader>'
           '<controlfield tag="001">5</controlfield>'
           '<datafield tag="245" ind1="1" ind2="0"><subfield code="a">Tést</subfield></datafield>'
           '<datafield tag="100" ind1="1" ind2=" "><subfield code="a">AUTH</subfield></datafield></record>')
    bibs = spark.createDataFrame(
        [(10, False, "legacy", "5", xml, "f", 1), (11, False, "OCLC", "7", "<record><leader>", "g", None)],
        "id bigint, deleted boolean, tcn_source string, tcn_value string, marc string, fingerprint string, "
        "quality int",
    )
    load = catalogue.CatalogueLoad(marc, bibs)
    ids = {r.record_no: r.new_id for r in load.renumbered.collect()}
    assert ids == {1: S, 2: S + 1, 3: S + 2}
    rows = {r.id: (r.key, r.reason) for r in load.incumbent_rows.collect()}
    assert rows == {10: ("tést|auth|", None), 11: (None, "bad_xml")}
    incoming = {r.id: (r.key, r.quality, r.reason) for r in load.incoming_rows.collect()}
    assert incoming[S] == ("tést|auth|", 3, None) and incoming[S + 2][2] == "no_title"
    assert sorted((r.lead, r.sub) for r in load.matches.collect()) == [(10, S), (10, S + 1)]
    entries = {r.id: (r.tcn_source, r.tcn_value) for r in load.entries.collect()}
    assert entries == {S: ("generated", f"gc{S}"), S + 1: ("generated", f"gc{S + 1}"), S + 2: ("legacy", "6")}
    holdings = load.holdings.collect()
    assert [(h.egid, h.hseq, h.l_barcode, h.l_location, h.l_price) for h in holdings] == [
        (S, 1, "33577000000012", "Adult Fiction", ""), (S + 1, 2, "33577000000012", "Adult Fiction", "")]
    stripped = {r.new_id: [d.tag for d in r.datafields] for r in load.stripped.collect()}
    assert stripped[S] == ["100", "245", "903"]


def test_unchanged_records_are_not_parsed_again(spark):
    def bib(number, title, deleted=False):
        text = title and (f'<record xmlns="http://www.loc.gov/MARC21/slim"><leader>x</leader><datafield tag="245" ind1="1" ind2="0">'
                          f'<subfield code="a">{title}</subfield></datafield></record>')
        return number, deleted, "legacy", str(number), text

    make = lambda rows: spark.createDataFrame(rows, "id bigint, deleted boolean, tcn_source string, tcn_value string, marc string")
    known = catalogue.refresh_fingerprint_rows(make([bib(1, "One"), bib(2, "Two"), bib(3, "Three"), bib(4, "Four"), bib(6, "")]))
    # A marked key shows which rows were taken over instead of made anew.
    marked = known.withColumn("key", F.concat(F.lit("known "), "key"))
    after = make([bib(1, "One"), bib(2, "Second"), bib(3, "Three", deleted=True), bib(5, "One"), bib(6, "")])
    rows = catalogue.refresh_fingerprint_rows(after, marked).collect()
    assert {(r.id, r.key, r.reason, bool(r.reused)) for r in rows} == {
        (1, "known one||", None, True), (2, "second||", None, False), (5, "one||", None, False), (6, None, "bad_xml", True)}
    load = catalogue.CatalogueLoad(None, after, known=known)
    plain = catalogue.CatalogueLoad(None, after)
    assert sorted(map(str, load.incumbent_rows.collect())) == sorted(map(str, plain.incumbent_rows.collect()))
