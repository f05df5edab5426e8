"""Ready-made queries over a folder of table snapshots.

Each function takes a SparkSession and the folder holding the tables (see
``stacksmith.sources.tables``) and returns the query's DataFrame, lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from stacksmith.functions.marc import first_subfield
from stacksmith.plans import accounts, acceptance, catalogue, grouping, items, lookups, merging, patrons, reload, reports, run
from stacksmith.plans.catalogue import holdings_text_lines
from stacksmith.session import configure, materialize, scratch_path, stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources import marcxml
from stacksmith.sources.copy_text import copy_text_line
from stacksmith.sources.tables import TableSet
from stacksmith.sources.versions import VersionedTables


def _tables(spark: SparkSession, folder: str) -> TableSet:
    configure(spark)
    return TableSet(spark, folder)


# -- grouping of bibs into metarecords ---------------------------------------

def group_master_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Master and size of every group after an incremental grouping run."""
    t = _tables(spark, folder)
    return grouping.group_master_summary(t["bibs"], t["metarecords"], t["metarecord_sources"])


def refresh_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups created for new fingerprints of live, ungrouped bibs."""
    t = _tables(spark, folder)
    return grouping.refresh_groups(t["bibs"], t["metarecords"], t["metarecord_sources"])


def refresh_group_members(spark: SparkSession, folder: str) -> DataFrame:
    """Member rows added for live, unmapped bibs."""
    t = _tables(spark, folder)
    return grouping.refresh_group_members(t["bibs"], t["metarecords"], t["metarecord_sources"])


def best_bib_per_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The would-be master bib of every fingerprint."""
    t = _tables(spark, folder)
    return grouping.best_bib_per_fingerprint(t["bibs"])


def unmapped_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """Live bibs in no group yet, with the reason."""
    t = _tables(spark, folder)
    return grouping.unmapped_bibs(t["bibs"], t["metarecords"], t["metarecord_sources"])


def ungrouped_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints the next grouping run will create groups for."""
    t = _tables(spark, folder)
    return grouping.ungrouped_fingerprints(t["bibs"], t["metarecords"], t["metarecord_sources"])


def group_fingerprint_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Groups whose fingerprints differ from another group's only in case or spacing."""
    t = _tables(spark, folder)
    return grouping.fingerprint_drift(t["bibs"], t["metarecords"], t["metarecord_sources"])


# -- items ---------------------------------------------------------------------

def repair_groups(spark: SparkSession, folder: str) -> DataFrame:
    """What becomes of each group once merged bibs are deleted; both group tables are published together."""
    t = _tables(spark, folder)
    repair = grouping.GroupRepair(items.retire_merged_bibs(t["bibs"], t["merges"]), t["metarecords"], t["metarecord_sources"])
    shared = VersionedTables(spark, scratch_path(spark, "groups"))
    shared.publish({"metarecords": repair.groups, "metarecord_sources": repair.members})
    return repair.repairs


def _screened(t: TableSet) -> DataFrame:
    return items.screen(items.parse_holdings(t["holdings_lines"]))


def parse_holdings_file(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings bulk-copy lines as typed rows, malformed lines flagged."""
    return items.parse_holdings(_tables(spark, folder)["holdings_lines"])


def stage_items(spark: SparkSession, folder: str) -> DataFrame:
    """The wide item staging table with target defaults."""
    t = _tables(spark, folder)
    return items.stage_items(t["holdings_lines"], t["copies"])


def _migrated(t: TableSet, keep_position: bool = False) -> DataFrame:
    return items.migrated_items(
        _screened(t), t["location_map"], t["merges"], t["bibs"], t["circ_modifiers"], keep_position=keep_position
    )


def _published(t: TableSet, catalogue_items: DataFrame | None = None) -> items.PublishedItems:
    return items.publish_items(
        t["location_map"], t["merges"], t["bibs"], t["circ_modifiers"], t["copies"],
        items.screen_lines(t["holdings_lines"], t["copies"]), catalogue_items=catalogue_items,
    )


def migrate_items(spark: SparkSession, folder: str) -> DataFrame:
    """The items the holdings migration publishes."""
    return _migrated(_tables(spark, folder))


def item_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings lines set aside, with the first reason."""
    return items.item_rejects(_screened(_tables(spark, folder)))


def item_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines sharing a barcode, saved before their removal."""
    return items.item_duplicate_audit(_screened(_tables(spark, folder)))


def item_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The library's shelf locations built from mapped holdings."""
    t = _tables(spark, folder)
    return items.item_locations(_screened(t), t["location_map"])


def item_call_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The library's rebuilt call numbers."""
    t = _tables(spark, folder)
    return items.item_call_numbers(_migrated(t, keep_position=True), t["copies"])


def orphan_call_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuilt call numbers that no published item links to."""
    t = _tables(spark, folder)
    published = _migrated(t, keep_position=True)
    return items.orphan_call_numbers(items.item_call_numbers(published, t["copies"]), published)


def retire_merged_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """Bibs with merged-away ones flagged deleted."""
    t = _tables(spark, folder)
    return items.retire_merged_bibs(t["bibs"], t["merges"]).select("id", "was_deleted", "deleted")


def publish_items(spark: SparkSession, folder: str) -> DataFrame:
    """The next version of the shared items table."""
    return _published(_tables(spark, folder)).from_holdings


def publish_changed_library(spark: SparkSession, folder: str) -> DataFrame:
    """Items per library after a reload that writes the reloaded library's files alone, and which were written."""
    t = _tables(spark, folder)
    table = _published(t).from_holdings
    library = MigrationSettings().library
    shared = VersionedTables(spark, scratch_path(spark, "shared-items"))
    first = shared.publish({"copies": t["copies"].select(table.columns)}, split_by={"copies": "circ_lib"})
    shared.publish({"copies": table}, only={"copies": [library]})
    new = set(shared.folders("copies")) - set(shared.folders("copies", first))
    written = [int(name.split("/")[0].partition("=")[2]) for name in new]
    return shared.read("copies").groupBy("circ_lib").agg(F.count("id").alias("n_items")).select(
        "circ_lib", "n_items", F.col("circ_lib").isin(*written).alias("rewritten")
    )


def _all_items(t: TableSet, load: catalogue.CatalogueLoad) -> DataFrame:
    return _published(t, _catalogue_items(t, load, keep_position=True)).items


def publish_all_items(spark: SparkSession, folder: str) -> DataFrame:
    """The next shared items table with the items of the holdings files and of the catalogue extract."""
    t = _tables(spark, folder)
    return _all_items(t, _load(t)).select(
        "id", "source", "circ_lib", "barcode", "call_number", "location", "circ_modifier", "price", "age_protect",
        "create_date", "status", "deleted",
    )


def acceptance_faults(spark: SparkSession, folder: str) -> DataFrame:
    """What is inconsistent across the published tables, to be settled before the library opens."""
    t = _tables(spark, folder)
    load = _load(t)
    table = stored(_all_items(t, load), "all-items")
    from_holdings = table.filter("source <> 'catalogue'")
    migrated = _migrated_patrons(t)
    requests = reports.checkout_requests(reports.read_loan_report(t["export_lines"]), patrons.cards(migrated), from_holdings)
    users = materialize(patrons.users(migrated).select("id", "usrname"))
    loans = stored(reload.publish_loans(t["circulations"], t["copies"], materialize(requests), from_holdings, users), "loans")
    merged = t["merges"].select("sub").unionByName(load.matches.select("sub"))
    return acceptance.faults(
        table, loans, reload.kept_loans(t["circulations"], t["copies"]), users, items.retire_merged_bibs(load.next_bibs, merged)
    )


def barcode_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged barcodes already used by a live item."""
    t = _tables(spark, folder)
    return items.barcode_collisions(t["holdings_lines"], t["copies"])


def holdings_price_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy prices parsed to decimal(8,2)."""
    return items.holdings_price_parse(_tables(spark, folder)["holdings_lines"])


def holdings_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy creation dates parsed, with age protection."""
    return items.holdings_date_parse(_tables(spark, folder)["holdings_lines"])


def location_mapping_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Treatment of each distinct legacy location."""
    t = _tables(spark, folder)
    return items.location_mapping_audit(t["holdings_lines"], t["location_map"])


def duplicate_barcode_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes on more than one holdings line."""
    return items.duplicate_barcode_counts(_tables(spark, folder)["holdings_lines"])


def location_map_check(spark: SparkSession, folder: str) -> DataFrame:
    """Location-map keys repeated after upper-casing."""
    return items.check_location_map(_tables(spark, folder)["location_map"])


def lookup_uniqueness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of any lookup table that would match more than one row."""
    t = _tables(spark, folder)
    return lookups.lookup_uniqueness_audit(t["location_map"], t["profile_map"], t["profiles"], t["circ_modifiers"])


def remap_merged_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings repointed from merged-away bibs, one hop."""
    t = _tables(spark, folder)
    return items.remap_merged_holdings(t["holdings_lines"], t["merges"])


def orphan_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings whose bib is missing."""
    t = _tables(spark, folder)
    return items.orphan_holdings(t["holdings_lines"], t["merges"], t["bibs"])


def circ_modifier_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Location-map modifiers respelt as the system's codes."""
    t = _tables(spark, folder)
    return items.circ_modifier_canonical(t["location_map"], t["circ_modifiers"])


def location_label_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy locations folded by ordered replacements."""
    return items.location_label_fold(_tables(spark, folder)["holdings_lines"])


def no_barcode_items_export(spark: SparkSession, folder: str) -> DataFrame:
    """Staged items with an empty barcode, as exported."""
    return items.no_barcode_items(_tables(spark, folder)["holdings_lines"])


def merge_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Merge pairs a one-hop remap handles badly."""
    return lookups.merge_chain_audit(_tables(spark, folder)["merges"])


def resolve_merge_chains(spark: SparkSession, folder: str) -> DataFrame:
    """The merge file without chains, loops and conflicts, also written as text."""
    resolved = stored(merging.resolve_merge_chains(_tables(spark, folder)["merges"]), "resolved-merges")
    merging.write_merge_file(resolved, scratch_path(spark, "merge-file"))
    return resolved


# -- patrons -------------------------------------------------------------------

def read_patron_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Patron export read by position, with defaults."""
    return patrons.read_patron_csv(_tables(spark, folder)["export_lines"])


def patron_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Patron records set aside, with raw text and reason."""
    return patrons.patron_rejects(_tables(spark, folder)["export_lines"])


def patron_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy patron types resolved to profile ids."""
    t = _tables(spark, folder)
    read = patrons.read_patron_csv(t["export_lines"]).drop("profile")
    return patrons.resolve_profiles(read, t["profile_map"], t["profiles"]).select(
        "file_name", "line_no", "patron_id", "l_profile", "mapped_name", "profile"
    )


def _migrated_patrons(t: TableSet) -> DataFrame:
    return patrons.migrated_patrons(t["export_lines"], t["profile_map"], t["profiles"])


def migrate_patrons(spark: SparkSession, folder: str) -> DataFrame:
    """Migrated users, linked to their card and address."""
    return patrons.users(_migrated_patrons(_tables(spark, folder)))


def patron_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One library card per migrated user."""
    return patrons.cards(_migrated_patrons(_tables(spark, folder)))


def patron_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """One address per migrated user."""
    return patrons.addresses(_migrated_patrons(_tables(spark, folder)))


def clean_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Patron phones reduced to digits and hyphens."""
    return patrons.clean_phones(patrons.read_patron_csv(_tables(spark, folder)["export_lines"]))


def duplicate_patron_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Patron numbers used by more than one record."""
    return patrons.duplicate_patron_ids(patrons.read_patron_csv(_tables(spark, folder)["export_lines"]))


# -- loans and fines -----------------------------------------------------------

def read_loan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Open-loans report records."""
    return reports.read_loan_report(_tables(spark, folder)["export_lines"])


def read_fine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding-fines report records."""
    return reports.read_fine_report(_tables(spark, folder)["export_lines"])


def report_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Report records that do not parse."""
    return reports.report_parse_rejects(_tables(spark, folder)["export_lines"])


def normalize_loan_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Loan item numbers as full barcodes."""
    return reports.normalize_loan_barcodes(reports.read_loan_report(_tables(spark, folder)["export_lines"]))


def normalize_fine_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Fine item numbers as full barcodes."""
    return reports.normalize_fine_barcodes(reports.read_fine_report(_tables(spark, folder)["export_lines"]))


def compose_fine_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Fine note texts."""
    return reports.compose_fine_notes(reports.read_fine_report(_tables(spark, folder)["export_lines"]))


def fines_report(spark: SparkSession, folder: str) -> DataFrame:
    """The printed fines report, one text per fine."""
    return reports.fines_report(reports.read_fine_report(_tables(spark, folder)["export_lines"]))


def loan_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Loan dates read and checked: unreadable, due before checkout, overdue."""
    return reports.loan_date_audit(reports.read_loan_report(_tables(spark, folder)["export_lines"]))


def fine_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Fine amounts owed read as decimals, with item barcodes."""
    return reports.fine_amounts(reports.read_fine_report(_tables(spark, folder)["export_lines"]))


def migrate_fines(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding fines as bills on the migrated patrons' accounts, with status."""
    t = _tables(spark, folder)
    users = patrons.users(_migrated_patrons(t))
    bills = stored(accounts.migrate_fines(reports.read_fine_report(t["export_lines"]), users, _published(t).from_holdings), "bills")
    accounts.write_bills(bills, scratch_path(spark, "fines"))
    return bills


def patron_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """What each migrated patron has on loan and owes on opening day."""
    t = _tables(spark, folder)
    requests, table, migrated = _requests(t)
    users = patrons.users(migrated)
    bills = accounts.migrate_fines(reports.read_fine_report(t["export_lines"]), users, table)
    return accounts.patron_accounts(users, requests, bills)


def _requests(t: TableSet) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checkout requests, with the published items and migrated patrons they refer to."""
    migrated = _migrated_patrons(t)
    table = _published(t).from_holdings
    loans = reports.read_loan_report(t["export_lines"])
    return reports.checkout_requests(loans, patrons.cards(migrated), table), table, migrated


def migrate_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout requests for the open loans, with status."""
    return _requests(_tables(spark, folder))[0]


def publish_loans(spark: SparkSession, folder: str) -> DataFrame:
    """The next version of the shared loans table."""
    t = _tables(spark, folder)
    requests, table, migrated = _requests(t)
    return reload.publish_loans(t["circulations"], t["copies"], materialize(requests), table, patrons.users(migrated))


def checkout_pull_list(spark: SparkSession, folder: str) -> DataFrame:
    """Items to pull from each shelf before the loans are replayed."""
    t = _tables(spark, folder)
    return reload.checkout_pull_list(_requests(t)[0], _migrated(t), reports.read_loan_report(t["export_lines"]))


def items_reload_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What a reload of the library's items removes, adds and changes."""
    t = _tables(spark, folder)
    return reload.reload_preview(t["copies"], _migrated(t))


def loans_lost_in_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Open loans that a reload of the library's items would lose."""
    t = _tables(spark, folder)
    requests, table, _ = _requests(t)
    return reload.lost_loans(t["circulations"], t["copies"], materialize(requests), table)


# -- catalogue load ------------------------------------------------------------

def _load(t: TableSet) -> catalogue.CatalogueLoad:
    return catalogue.CatalogueLoad(t["marc_records"], t["bibs"])


def read_marc_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The binary extract decoded into nested records."""
    decoded = catalogue.read_marc_extract(_tables(spark, folder)["marc_records"])
    return decoded.select("file_name", "record_no", *catalogue.RECORD, "valid")


def marc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Binary records that cannot be decoded, with the fault."""
    return catalogue.marc_rejects(catalogue.read_marc_extract(_tables(spark, folder)["marc_records"]))


def renumber_records(spark: SparkSession, folder: str) -> DataFrame:
    """The old-to-new id map of valid incoming records."""
    return _load(_tables(spark, folder)).renumbered.select("new_id", "old_id", "file_name", "record_no")


def incumbent_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of live catalogue records."""
    return catalogue.fingerprints(_load(_tables(spark, folder)).incumbent_rows)


def refresh_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of the catalogue after a load, with those of unchanged records taken from before it."""
    t = _tables(spark, folder)
    load = _load(t)
    columns = ["id", "deleted", "tcn_source", "tcn_value", "marc"]
    after = load.prior_bibs.select(*columns).unionByName(load.entries.select(*columns))
    return catalogue.refresh_fingerprint_rows(after, load.hashed_rows).select("id", "key", "quality", "reason", "reused")


def incoming_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys of incoming records."""
    return catalogue.fingerprints(_load(_tables(spark, folder)).incoming_rows)


def fingerprint_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot be fingerprinted."""
    load = _load(_tables(spark, folder))
    return catalogue.fingerprint_exceptions(load.incumbent_rows, load.incoming_rows)


def combined_fingerprint_file(spark: SparkSession, folder: str) -> DataFrame:
    """Incumbent and incoming fingerprints together."""
    return _load(_tables(spark, folder)).combined


def match_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The merge file: incoming records merged into a lead."""
    return _load(_tables(spark, folder)).matches


def match_by_isbn(spark: SparkSession, folder: str) -> DataFrame:
    """The merge file by shared ISBNs and match keys, also written as text."""
    load = _load(_tables(spark, folder))
    rows = load.incumbent_rows.unionByName(load.incoming_rows).filter("reason IS NULL")
    matches = stored(merging.match_by_isbn(rows), "isbn-matches")
    merging.write_merge_file(matches, scratch_path(spark, "merge-file"))
    return matches


def incoming_load_set(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming records not merged away."""
    load = _load(_tables(spark, folder))
    return catalogue.load_set(load.renumbered, load.matches)


def strip_local_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming records without local and holdings fields."""
    stripped = _load(_tables(spark, folder)).stripped
    return stripped.select("new_id", "n_removed", F.transform("datafields", lambda d: d["tag"]).alias("tags"))


def used_control_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Title control numbers used by live catalogue records."""
    return catalogue.used_control_numbers(_tables(spark, folder)["bibs"])


def build_record_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue record entries for the incoming records."""
    return _load(_tables(spark, folder)).entries


def migrate_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """The next version of the catalogue after the load."""
    return _load(_tables(spark, folder)).next_bibs


def group_loaded_bibs(spark: SparkSession, folder: str) -> DataFrame:
    """Which group of duplicates each newly loaded record joins, by title and author."""
    t = _tables(spark, folder)
    load = _load(t)
    return grouping.group_loaded_bibs(load.prior_bibs, load.loaded, t["metarecords"], t["metarecord_sources"])


def rewrite_holding_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings barcodes of incoming records in prefixed form."""
    return catalogue.rewrite_holding_barcodes(_load(_tables(spark, folder)).renumbered)


def extract_holdings(spark: SparkSession, folder: str) -> DataFrame:
    """Holdings rows extracted from incoming records."""
    return _load(_tables(spark, folder)).holdings


def holdings_copy_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extracted holdings as bulk-copy text lines."""
    rows = _load(_tables(spark, folder)).holdings
    return copy_text_line(rows, items.HOLDINGS_FIELDS).select("hseq", "line")


def write_marcxml(spark: SparkSession, folder: str) -> DataFrame:
    """Stripped records written as a MARCXML collection and read back."""
    stripped = _load(_tables(spark, folder)).stripped
    path = scratch_path(spark, "marcxml")
    marcxml.write_marcxml(stripped, path, ["new_id"])
    back = marcxml.read_marcxml(spark, path)
    new_id = first_subfield("datafields", "903", "a").cast("bigint")
    return back.select(new_id.alias("new_id"), *catalogue.RECORD)


def read_catalog_marc(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue MARCXML parsed into nested fields."""
    records = catalogue.catalog_records(_tables(spark, folder)["bibs"])
    return records.select("id", "deleted", *catalogue.RECORD, "bad_xml")


def _catalogue_items(t: TableSet, load: catalogue.CatalogueLoad, keep_position: bool = False) -> DataFrame:
    lines = items.screened_holdings(holdings_text_lines(load.holdings))
    return items.migrated_items(
        lines, t["location_map"], load.matches, load.next_bibs, t["circ_modifiers"], keep_position=keep_position
    )


def items_from_catalogue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Items migrated from the holdings of the incoming catalogue extract."""
    t = _tables(spark, folder)
    return _catalogue_items(t, _load(t))


# -- whole run -----------------------------------------------------------------

def migration_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Records read, kept and set aside per reason, for every job."""
    return run.reject_summary(_tables(spark, folder))


def library_migration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole migration into a new run folder; rows per published table."""
    configure(spark)
    run_dir = run.run_migration(spark, folder, scratch_path(spark, "migration"))
    return run.run_manifest(spark, run_dir, list(run.RUN_TABLES))
