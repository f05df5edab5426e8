"""Catalogue load: incoming binary MARC records into the shared catalogue.

Stages:

1. decode the binary extract (the only Python step) and set faults aside;
2. clean and renumber valid records in file order from the first new id,
   stamping the new id into a 903 field;
3. fingerprint incumbents (live catalogue records, parsed from MARCXML)
   and incoming records; records without a title are exceptions;
4. match equal keys into (lead, sub) pairs and derive the load set;
5. strip local and holdings fields and make record entries whose title
   control numbers clash with none in use;
6. extract holdings rows from the unstripped records for the items job.

Only narrow rows ``(id, key, quality)`` are shuffled for matching; the
nested records stay where they were decoded until they are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import normalize_barcode
from stacksmith.functions.isbn import record_isbns
from stacksmith.functions.marc import (
    data_field,
    drop_empty,
    fields_with_tag,
    first_control,
    match_key,
    replace_field,
    rewrite_subfield,
    subfield_values,
    without_tags,
    work_key,
)
from stacksmith.operators.dedupe import assert_unique
from stacksmith.operators.keys import assign_ids, assign_ids_by_position
from stacksmith.operators.link import bounded_broadcast
from stacksmith.operators.ranking import best_per_group
from stacksmith.session import materialize, stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources.marc_binary import decode_marc, marc_faults
from stacksmith.sources.marcxml import record_xml, with_marcxml_record

DEFAULT = MigrationSettings()
RECORD = ["leader", "controlfields", "datafields"]
HOLDING_SUBFIELDS = (("l_price", "9"), ("l_call_num", "h"), ("l_barcode", "p"), ("l_location", "b"),
                     ("l_create_date", "d"))


class TitleControlNumberClash(ValueError):
    """Record entries would repeat a title control number or take one in use."""


def read_marc_extract(marc_records: DataFrame) -> DataFrame:
    """Every binary record decoded into nested UTF-8 fields, with ``valid``."""
    return decode_marc(marc_records)


def marc_rejects(decoded: DataFrame) -> DataFrame:
    return marc_faults(decoded)


def rejected_records(decoded: DataFrame, marc_records: DataFrame) -> DataFrame:
    """Invalid records with the kind of fault and their raw bytes, for a later repair."""
    raw = marc_records.select("file_name", "record_no", "raw").dropDuplicates(["file_name", "record_no"])
    return marc_rejects(decoded).join(raw, ["file_name", "record_no"])


def renumber(decoded: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Valid records cleaned and numbered from the first new id in file order.

    Columns: new_id, old_id, file_name, record_no, leader, controlfields,
    datafields (cleaned, 903$a = new_id appended) and ``n_fields`` (data
    fields before the 903).
    """
    valid = decoded.filter(F.col("valid")).select(
        "file_name", "record_no", "leader", "controlfields", drop_empty("datafields").alias("datafields")
    )
    numbered = assign_ids_by_position(valid, "file_name", "record_no", s.first_new_bib_id, out="new_id")
    stamp = data_field("903", [("a", F.col("new_id"))])
    return numbered.select(
        "new_id",
        first_control("controlfields", "001").alias("old_id"),
        "file_name",
        "record_no",
        "leader",
        "controlfields",
        F.array_append(F.col("datafields"), stamp).alias("datafields"),
        F.size("datafields").alias("n_fields"),
    )


def _fingerprint(df: DataFrame, id_col: str, quality: F.Column) -> DataFrame:
    title, key = match_key("datafields")
    return df.select(
        F.col(id_col).alias("id"),
        key.alias("key"),
        quality.cast("int").alias("quality"),
        F.when(title == "", "no_title").alias("reason"),
        record_isbns("datafields").alias("isbns"),
    )


def incoming_fingerprint_rows(renumbered: DataFrame) -> DataFrame:
    """(id, key, quality, reason, isbns) of incoming records; reason NULL when fingerprinted."""
    return _fingerprint(renumbered, "new_id", F.col("n_fields"))


def catalog_records(bibs: DataFrame) -> DataFrame:
    """Every bib with its MARCXML parsed: id, deleted, record columns and bad_xml."""
    return with_marcxml_record(bibs, "marc", ["id", "deleted", "tcn_source", "tcn_value"])


def stamp_ids(records: DataFrame) -> DataFrame:
    """Replace any 901 by one with $a control number, $b its source, $c the id."""
    stamp = data_field("901", [("a", F.col("tcn_value")), ("b", F.col("tcn_source")), ("c", F.col("id"))])
    return records.withColumn("datafields", replace_field("datafields", "901", stamp))


def incumbent_fingerprint_rows(bibs: DataFrame) -> DataFrame:
    """(id, key, quality, reason, isbns, text_hash) of live catalogue records.

    One projection covers good and broken records alike (reason 'bad_xml'),
    so no filter on the parsed XML is pushed below the scan's spreading.
    """
    texts = bibs.filter(~F.col("deleted")).withColumn("text_hash", F.xxhash64("marc"))
    live = with_marcxml_record(texts, "marc", ["id", "tcn_source", "tcn_value", "text_hash"])
    stamped = stamp_ids(live.withColumn("_quality", F.size("datafields")))
    stamped = stamped.withColumn(
        "_stamped_id",
        F.try_element_at(subfield_values(F.try_element_at(fields_with_tag("datafields", "901"), F.lit(1)), "c"),
                         F.lit(1)).cast("bigint"),
    )
    title, key = match_key("datafields")
    bad = F.col("bad_xml")
    return stamped.select(
        F.when(bad, F.col("id")).otherwise(F.col("_stamped_id")).alias("id"),
        F.when(~bad, key).alias("key"),
        F.when(~bad, F.col("_quality")).cast("int").alias("quality"),
        F.when(bad, "bad_xml").when(title == "", "no_title").alias("reason"),
        record_isbns("datafields").alias("isbns"),
        "text_hash",
    )


def refresh_fingerprint_rows(bibs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Fingerprint rows of live catalogue records, parsing only those that ``known`` does not hold.

    ``known`` is the result of an earlier call.  A record whose text has the hash it had
    then keeps its row (``reused``).  New and changed records are picked by ids and hashes alone,
    so the texts of the others are neither parsed nor shuffled.
    """
    if known is None:
        return incumbent_fingerprint_rows(bibs).withColumn("reused", F.lit(False))
    live = bibs.filter(~F.col("deleted"))
    hashes = live.select("id", F.xxhash64("marc").alias("text_hash"))
    now = stored(hashes.join(known.select("id", "text_hash", F.lit(True).alias("reused")), ["id", "text_hash"], "left"), "text-hashes")
    fresh = now.filter("reused IS NULL").select("id")
    parsed = incumbent_fingerprint_rows(live.join(fresh, "id", "left_semi")).withColumn("reused", F.lit(False))
    kept = known.drop("reused").join(now.filter("reused"), ["id", "text_hash"])
    return kept.select(parsed.columns).unionByName(parsed)


def fingerprints(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reason").isNull()).select("id", "key", "quality")


def fingerprint_exceptions(incumbent_rows: DataFrame, incoming_rows: DataFrame) -> DataFrame:
    cols = ["source", "id", "reason"]
    inc = incumbent_rows.filter(F.col("reason").isNotNull()).withColumn("source", F.lit("incumbent"))
    new = incoming_rows.filter(F.col("reason").isNotNull()).withColumn("source", F.lit("incoming"))
    return inc.select(*cols).unionByName(new.select(*cols))


def combined_fingerprints(incumbent: DataFrame, incoming: DataFrame) -> DataFrame:
    """Both fingerprint sets, repeats kept, with their source."""
    return incumbent.withColumn("source", F.lit("incumbent")).unionByName(
        incoming.withColumn("source", F.lit("incoming"))
    ).select("key", "id", "quality", "source")


def lead_order(s: MigrationSettings = DEFAULT) -> list[F.Column]:
    """Ascending sort keys that put the record first which stays when records are merged."""
    return [
        F.col("id") >= s.first_new_bib_id,
        F.col("quality").isNull(),
        F.coalesce(-F.col("quality").cast("bigint"), F.lit(0).cast("bigint")),
        F.col("id"),
    ]


def match_fingerprints(combined: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """(lead, sub, key): incoming records merged into the best record of their key.

    Lead = an incumbent first, then higher quality (NULL last), then lower
    id; only incoming ids become subs.  The lead per key is a partial
    aggregate, so a key shared by many records never lands whole in one task.
    """
    leads = best_per_group(combined, ["key"], lead_order(s), ["id"]).withColumnRenamed("id", "lead")
    subs = combined.filter(F.col("id") >= s.first_new_bib_id).select("key", F.col("id").alias("sub"))
    return subs.join(leads, "key").filter(F.col("sub") != F.col("lead")).select("lead", "sub", "key")


def load_set(renumbered: DataFrame, matches: DataFrame) -> DataFrame:
    subs = matches.select(F.col("sub").alias("new_id"))
    return renumbered.join(subs, "new_id", "left_anti").select("new_id", "old_id", "file_name", "record_no")


def strip_local_fields(renumbered: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Records without local and holdings data fields; ``n_removed`` counts them."""
    kept = without_tags("datafields", s.local_field_tags)
    return renumbered.select(
        "new_id", "old_id", "file_name", "record_no", "leader", "controlfields",
        kept.alias("datafields"),
        (F.size("datafields") - F.size(kept)).alias("n_removed"),
    )


def used_control_numbers(bibs: DataFrame) -> DataFrame:
    """Title control numbers of live bibs, leading white space removed."""
    return bibs.filter(~F.col("deleted")).select(
        "id", F.regexp_replace("tcn_value", r"^\s+", "").alias("tcn")
    )


def control_numbers(renumbered: DataFrame, used: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """``(new_id, tcn_source, tcn_value)``: a control number for every record that clashes with none.

    The candidate is the first 001 trimmed of white space; it is replaced by
    a generated number when absent or '', already used, or also the
    candidate of an incoming record with a lower id.
    """
    cand = F.regexp_replace(first_control("controlfields", "001"), r"^\s+|\s+$", "")
    wanted = renumbered.select("new_id", cand.alias("tcn"))
    claims = wanted.filter(F.col("tcn") != "")
    granted = claims.groupBy("tcn").agg(F.min("new_id").alias("new_id")).join(used.select("tcn"), "tcn", "left_anti")
    legacy = F.col("tcn").isNotNull()
    generated = F.concat(F.lit(s.generated_tcn_prefix), F.col("new_id").cast("string"))
    return wanted.select("new_id").join(granted, "new_id", "left").select(
        "new_id",
        F.when(legacy, "legacy").otherwise("generated").alias("tcn_source"),
        F.when(legacy, F.col("tcn")).otherwise(generated).alias("tcn_value"),
    )


def record_entries(stripped: DataFrame, numbers: DataFrame) -> DataFrame:
    """Catalogue rows for the stripped records, with their control numbers."""
    return stripped.join(bounded_broadcast(numbers), "new_id").select(
        F.col("new_id").alias("id"),
        "tcn_source",
        "tcn_value",
        F.lit(False).alias("deleted"),
        record_xml(F.col("leader"), F.col("controlfields"), F.col("datafields")).alias("marc"),
    )


def check_control_numbers(numbers: DataFrame, used: DataFrame) -> None:
    """Raise when records share a control number or take one in use."""
    assert_unique(numbers, F.col("tcn_value"), "record entries")
    clash = numbers.join(used, numbers.tcn_value == used.tcn, "left_semi").limit(5).collect()
    if clash:
        raise TitleControlNumberClash(f"control numbers in use: {[r['tcn_value'] for r in clash]}")


def holdings_barcode(c, s: MigrationSettings = DEFAULT):
    return normalize_barcode(c, s.barcode_prefix, s.barcode_digits)


def rewrite_holding_barcodes(renumbered: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """One row per 852$p with its rewritten barcode."""
    fields = renumbered.select("new_id", F.posexplode(fields_with_tag("datafields", "852")).alias("_f", "_field"))
    subs = fields.select(
        "new_id", (F.col("_f") + 1).alias("field_no"),
        F.posexplode(subfield_values(F.col("_field"), "p")).alias("_s", "barcode_in"),
    )
    return subs.select(
        "new_id", F.col("field_no").cast("int"), (F.col("_s") + 1).cast("int").alias("sub_no"),
        "barcode_in", holdings_barcode(F.col("barcode_in"), s).alias("barcode"),
    )


def extract_holdings(renumbered: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """One holdings row per 852 field, barcodes rewritten, numbered by (bib, position)."""
    rewritten = rewrite_subfield("datafields", "852", "p", lambda v: holdings_barcode(v, s))
    fields = renumbered.select(
        "new_id", F.posexplode(fields_with_tag(rewritten, "852")).alias("_pos", "_field")
    )
    cols = [F.coalesce(F.try_element_at(subfield_values(F.col("_field"), code), F.lit(1)), F.lit("")).alias(name)
            for name, code in HOLDING_SUBFIELDS]
    rows = fields.select(F.col("new_id").alias("egid"), "_pos", *cols)
    numbered = assign_ids(rows, ["egid", "_pos"], 1, out="hseq")
    return numbered.select("egid", "hseq", *[name for name, _ in HOLDING_SUBFIELDS])


def loaded_fingerprints(
    renumbered: DataFrame, matches: DataFrame, bibs: DataFrame, s: MigrationSettings = DEFAULT
) -> DataFrame:
    """``(id, fingerprint, quality)`` of loaded records that were not merged away.

    A record takes the fingerprint of the live bib with the lowest id that has the
    same work key, and its own work key where there is none.  Without a title it
    gets no fingerprint.
    """
    title, key = work_key("datafields", s.work_key_tags)
    keyed = renumbered.select(
        F.col("new_id").alias("id"), F.when(title != "", key).alias("key"), F.col("n_fields").cast("int").alias("quality")
    )
    loaded = keyed.join(matches.select(F.col("sub").alias("id")), "id", "left_anti")
    live = with_marcxml_record(
        bibs.filter(~F.col("deleted") & F.col("fingerprint").isNotNull()), "marc", ["id", "fingerprint"]
    )
    known = (
        live.select("id", "fingerprint", F.when(~F.col("bad_xml"), key).alias("key"))
        .filter(F.col("key").isNotNull())
        .groupBy("key").agg(F.min(F.struct("id", "fingerprint")).alias("first"))
    )
    return loaded.join(materialize(known), "key", "left").select(
        "id", F.coalesce("first.fingerprint", "key").alias("fingerprint"), "quality"
    )


def next_bibs(bibs: DataFrame, entries: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Catalogue rows after the load: earlier rows unchanged, new entries appended.

    Rows an earlier run of the same extract appended (ids at or above the
    first new id) are replaced, so a rerun loads nothing twice.
    """
    old = bibs.filter(F.col("id") < s.first_new_bib_id).select(
        "id", "deleted", "tcn_source", "tcn_value", F.lit(False).alias("is_new")
    )
    new = entries.select("id", "deleted", "tcn_source", "tcn_value", F.lit(True).alias("is_new"))
    return old.unionByName(new)


class CatalogueLoad:
    """The catalogue load's intermediate tables, each built once and shared.

    ``marc_records`` and ``bibs`` are the binary extract and the shared
    catalogue; every property is a lazily built DataFrame.  ``known`` may hold the
    ``refresh_fingerprint_rows`` of an earlier load, which spares parsing unchanged records.
    """

    def __init__(
        self, marc_records: DataFrame, bibs: DataFrame, s: MigrationSettings = DEFAULT, known: DataFrame | None = None
    ):
        self.known = known
        self.marc_records = marc_records
        self.bibs = bibs
        self.settings = s
        self._memo: dict[str, DataFrame] = {}

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    @property
    def decoded(self) -> DataFrame:
        """The decoded extract, stored in columns: every record is decoded once, whoever reads it."""
        return self._get("decoded", lambda: stored(read_marc_extract(self.marc_records), "decoded-marc"))

    @property
    def renumbered(self) -> DataFrame:
        return self._get("renumbered", lambda: renumber(self.decoded, self.settings))

    @property
    def prior_bibs(self) -> DataFrame:
        """Catalogue rows not appended by an earlier run of this load."""
        return self.bibs.filter(F.col("id") < self.settings.first_new_bib_id)

    # Fingerprint rows are narrow and feed several branches (keys, exceptions,
    # matching); storing them once keeps the XML parse and the NFC step from
    # running again for each branch or inside a pushed-down filter.
    @property
    def hashed_rows(self) -> DataFrame:
        """The catalogue's fingerprint rows with the hashes by which a later load knows unchanged records."""
        return self._get("hashed_rows", lambda: materialize(refresh_fingerprint_rows(self.prior_bibs, self.known)))

    @property
    def incumbent_rows(self) -> DataFrame:
        return self.hashed_rows.drop("text_hash", "reused")

    @property
    def incoming_rows(self) -> DataFrame:
        return self._get("incoming_rows", lambda: materialize(incoming_fingerprint_rows(self.renumbered)))

    @property
    def combined(self) -> DataFrame:
        return combined_fingerprints(fingerprints(self.incumbent_rows), fingerprints(self.incoming_rows))

    @property
    def matches(self) -> DataFrame:
        return self._get("matches", lambda: match_fingerprints(self.combined, self.settings))

    @property
    def stripped(self) -> DataFrame:
        return strip_local_fields(self.renumbered, self.settings)

    @property
    def used(self) -> DataFrame:
        return used_control_numbers(self.prior_bibs)

    @property
    def entries(self) -> DataFrame:
        def build():
            numbers = materialize(control_numbers(self.renumbered, self.used, self.settings))
            check_control_numbers(numbers, self.used)
            return record_entries(self.stripped, numbers)
        return self._get("entries", build)

    @property
    def loaded(self) -> DataFrame:
        """Fingerprints by which the loaded records are grouped."""
        return self._get("loaded", lambda: materialize(
            loaded_fingerprints(self.renumbered, self.matches, self.prior_bibs, self.settings)
        ))

    @property
    def next_bibs(self) -> DataFrame:
        return next_bibs(self.bibs, self.entries, self.settings)

    @property
    def holdings(self) -> DataFrame:
        return self._get("holdings", lambda: extract_holdings(self.renumbered, self.settings))


HOLDINGS_PREAMBLE = (
    "-- holdings extracted from the incoming catalogue records",
    "-- egid\thseq\tprice\tcall_num\tbarcode\tlocation\tcreate_date",
    "SET client_encoding = 'UTF8';",
)


def holdings_text_lines(holdings: DataFrame, file_name: str = "catalogue/holdings.pg") -> DataFrame:
    """The holdings as the lines of one bulk-copy text file: preamble, then rows by hseq."""
    from stacksmith.sources.copy_text import copy_text_line

    fields = ("egid", "hseq", *[name for name, _ in HOLDING_SUBFIELDS])
    body = copy_text_line(holdings, fields).select(
        F.lit(file_name).alias("file_name"), (F.col("hseq") + len(HOLDINGS_PREAMBLE)).alias("line_no"), "line"
    )
    head = holdings.sparkSession.createDataFrame(
        [(file_name, i + 1, text) for i, text in enumerate(HOLDINGS_PREAMBLE)],
        "file_name string, line_no bigint, line string",
    )
    return head.unionByName(body)
