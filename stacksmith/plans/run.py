"""The whole library migration as one run, and its reconciliation.

Jobs run in dependency order: catalogue load, items, patrons, loans, fines,
then grouping.  Every output goes to a new run folder; the
``_COMPLETE`` marker is written last, so a reader never sees half a run,
and no table the run reads is overwritten.  A rerun (for example after a
stop) writes a new folder with the same contents.  A run may name an earlier one,
whose match keys it takes over for catalogue records that have not changed since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacksmith.plans import accounts, catalogue, grouping, items, patrons, reload, reports
from stacksmith.session import materialize, stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources.copy_text import write_copy_text
from stacksmith.sources.export import write_export
from stacksmith.sources.marcxml import write_marcxml
from stacksmith.sources.tables import TableSet

DEFAULT = MigrationSettings()

# Published tables written in one folder per value of a column.
PARTITION_COLUMNS = {"copies": "circ_lib"}

# Tables a full run publishes, in the order they are written.
RUN_TABLES = (
    "bibs", "merges", "marc_rejects", "fingerprint_exceptions", "incoming_holdings",
    "copies", "call_numbers", "locations", "catalogue_items_set_aside", "item_rejects", "item_duplicate_audit",
    "users", "cards", "addresses", "patron_rejects", "checkout_requests", "circulations", "checkout_pull_list", "report_rejects",
    "fines_report", "bills", "patron_accounts", "metarecords", "metarecord_sources", "catalogue_fingerprints",
)


def _count(df: DataFrame, job: str, outcome) -> DataFrame:
    outcome = F.lit(outcome) if isinstance(outcome, str) else outcome
    return df.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(job).alias("job"), "outcome", "n"
    )


def reject_summary(t: TableSet, s: MigrationSettings = DEFAULT) -> DataFrame:
    """(job, outcome, n): records read, kept and set aside per reason, for every job."""
    holdings_read = t["holdings_lines"].filter(F.col("line_no") > s.holdings_preamble_lines)
    screened = items.screen_lines(t["holdings_lines"], t["copies"], s)
    load = catalogue.CatalogueLoad(t["marc_records"], t["bibs"], s)
    patron_records = patrons.patron_records(t["export_lines"])
    migrated = patrons.migrated_patrons(
        t["export_lines"], t["profile_map"], t["profiles"], s, records=patron_records
    )
    cards = patrons.cards(migrated)
    item_table = stored(items.publish_items(
        t["location_map"], t["merges"], t["bibs"], t["circ_modifiers"], t["copies"], screened, s
    ).from_holdings.select("id", "circ_lib", "barcode", "deleted"), "published-items")
    reading = reports.ReportReading(t["export_lines"])
    requests = reports.checkout_requests(reading.loans, cards, item_table, s)
    rejects = reading.rejects
    fines = reports.fines_report(reading.fines, s)
    exceptions = catalogue.fingerprint_exceptions(load.incumbent_rows, load.incoming_rows)
    parts = [
        _count(holdings_read, "items", "read"),
        _count(item_table.filter(F.col("circ_lib") == s.library), "items", "published"),
        _count(items.item_rejects(screened), "items", F.col("reason")),
        _count(t["marc_records"], "catalogue", "read"),
        _count(load.renumbered, "catalogue", "loaded"),
        _count(catalogue.marc_rejects(load.decoded), "catalogue", F.col("reason")),
        _count(exceptions, "fingerprints", F.concat(F.col("source"), F.lit("_"), F.col("reason"))),
        _count(patron_records, "patrons", "read"),
        _count(migrated, "patrons", "migrated"),
        _count(patron_records.filter(F.col("reason").isNotNull()), "patrons", F.col("reason")),
        _count(requests, "loans", F.col("status")),
        _count(rejects.filter(F.col("report") == "loans"), "loans", "field_count"),
        _count(fines, "fines", "printed"),
        _count(rejects.filter(F.col("report") == "fines"), "fines", "field_count"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n") > 0)


def migration_tables(
    t: TableSet, load: catalogue.CatalogueLoad, s: MigrationSettings = DEFAULT
) -> dict[str, DataFrame]:
    """Every output table of a full run, keyed by name."""
    all_merges = t["merges"].select("lead", "sub").unionByName(load.matches.select("lead", "sub"))
    # Catalogue rows from an earlier run of this load are replaced by this run's entries.
    cols = ["id", "deleted", "tcn_source", "tcn_value", "marc", "fingerprint", "quality"]
    loaded = load.prior_bibs.select(*cols).unionByName(
        load.entries.join(load.loaded, "id", "left").select(*cols)
    )
    bibs_next = items.retire_merged_bibs(loaded, all_merges).drop("was_deleted").select(*cols)
    screened = items.screen_lines(t["holdings_lines"], t["copies"], s)
    catalogue_items = items.migrated_items(
        items.screened_holdings(catalogue.holdings_text_lines(load.holdings), s), t["location_map"], load.matches,
        load.next_bibs, t["circ_modifiers"], s, keep_position=True,
    )
    published = items.publish_items(
        t["location_map"], all_merges, bibs_next, t["circ_modifiers"], t["copies"], screened, s, catalogue_items
    )
    patron_records = patrons.patron_records(t["export_lines"])
    migrated = patrons.migrated_patrons(
        t["export_lines"], t["profile_map"], t["profiles"], s, records=patron_records
    )
    cards = patrons.cards(migrated)
    reading = reports.ReportReading(t["export_lines"])
    requests = materialize(reports.checkout_requests(reading.loans, cards, published.from_holdings, s))
    users = patrons.users(migrated, s)
    bills = stored(accounts.migrate_fines(reading.fines, users, published.from_holdings, s), "bills")
    new_groups = grouping.refresh_groups(bibs_next, t["metarecords"], t["metarecord_sources"])
    new_members = grouping.refresh_group_members(
        bibs_next, t["metarecords"], t["metarecord_sources"], new_groups
    )
    return {
        "bibs": bibs_next,
        "merges": load.matches,
        "marc_rejects": catalogue.rejected_records(load.decoded, t["marc_records"]),
        "fingerprint_exceptions": catalogue.fingerprint_exceptions(load.incumbent_rows, load.incoming_rows),
        "incoming_holdings": load.holdings,
        "copies": published.items,
        "call_numbers": published.call_numbers,
        "locations": published.locations,
        "catalogue_items_set_aside": published.set_aside,
        "item_rejects": items.item_rejects(screened),
        "item_duplicate_audit": items.item_duplicate_audit(screened),
        "users": users,
        "cards": cards,
        "addresses": patrons.addresses(migrated),
        "patron_rejects": patron_records.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "reason", F.col("text").alias("raw")
        ),
        "checkout_requests": requests,
        # The earlier items' loans go with them, and both tables become valid with the same marker.
        "circulations": reload.publish_loans(t["circulations"], t["copies"], requests, published.from_holdings, users, s),
        "checkout_pull_list": reload.checkout_pull_list(requests, published.migrated, reading.loans),
        "report_rejects": reading.rejects,
        "fines_report": reports.fines_report(reading.fines, s),
        "bills": bills,
        "patron_accounts": accounts.patron_accounts(users, requests, bills, s),
        "metarecords": t["metarecords"].select("id", "fingerprint", "master_record").unionByName(new_groups),
        "metarecord_sources": t["metarecord_sources"].select("id", "metarecord", "source").unionByName(new_members),
        # For the next run: only this load's new records are parsed here.
        "catalogue_fingerprints": catalogue.refresh_fingerprint_rows(bibs_next, load.hashed_rows).drop("reused"),
    }


def run_migration(
    spark: SparkSession, folder: str, out_base: str, s: MigrationSettings = DEFAULT, earlier: str | None = None
) -> str:
    """Write every table of a full run to a new folder under ``out_base``; return the folder.

    ``earlier`` is the folder of a complete earlier run, if there is one.
    """
    run_dir = f"{out_base.rstrip('/')}/run-{uuid.uuid4().hex}"
    t = TableSet(spark, folder)
    known = spark.read.parquet(f"{earlier}/catalogue_fingerprints") if earlier else None
    load = catalogue.CatalogueLoad(t["marc_records"], t["bibs"], s, known)
    tables = migration_tables(t, load, s)
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        if name in PARTITION_COLUMNS:
            # A later reload filters this table by library; folders per library let the scan skip the rest.
            writer = writer.partitionBy(PARTITION_COLUMNS[name])
        writer.parquet(f"{run_dir}/{name}")
    # Files for people and for the bulk loader, read back from the written tables.
    written = {name: spark.read.parquet(f"{run_dir}/{name}") for name in tables}
    write_export(written["item_rejects"], f"{run_dir}/exports/item_rejects")
    write_export(items.no_barcode_items(t["holdings_lines"], s), f"{run_dir}/exports/no_barcode_items")
    reports.write_fines_report(written["fines_report"], f"{run_dir}/exports/fines_report")
    reload.write_pull_list(written["checkout_pull_list"], f"{run_dir}/exports/checkout_pull_list")
    write_copy_text(
        written["incoming_holdings"], f"{run_dir}/exports/holdings", items.HOLDINGS_FIELDS, ["hseq"],
        catalogue.HOLDINGS_PREAMBLE,
    )
    write_copy_text(written["merges"], f"{run_dir}/exports/merge_file", ["lead", "sub"], ["sub"])
    write_copy_text(
        load.combined, f"{run_dir}/exports/fingerprint_file", ["key", "id", "quality", "source"], ["key", "id"],
        descending=True,
    )
    load.renumbered.select("new_id", "old_id", "file_name", "record_no").write.parquet(f"{run_dir}/exports/id_map")
    catalogue.load_set(load.renumbered, load.matches).write.parquet(f"{run_dir}/exports/load_set")
    write_marcxml(load.renumbered, f"{run_dir}/exports/cleaned_marcxml", ["new_id"])
    write_marcxml(load.stripped, f"{run_dir}/exports/incoming_marcxml", ["new_id"])
    for source, rows in (("incumbent", load.incumbent_rows), ("incoming", load.incoming_rows)):
        write_copy_text(catalogue.fingerprints(rows), f"{run_dir}/exports/{source}_fingerprints",
                        ["id", "key", "quality"], ["id"])
        write_export(rows.filter(F.col("reason").isNotNull()).select("id", "reason"),
                     f"{run_dir}/exports/{source}_fingerprint_exceptions")
    write_export(written["checkout_requests"].filter(F.col("status") != "ok"),
                 f"{run_dir}/exports/failed_checkouts")
    write_export(written["bills"].filter(F.col("status") != "ok"), f"{run_dir}/exports/failed_bills")
    stamped = catalogue.stamp_ids(
        catalogue.catalog_records(load.prior_bibs.filter(~F.col("deleted"))).filter(~F.col("bad_xml"))
    )
    write_marcxml(stamped, f"{run_dir}/exports/incumbent_marcxml", ["id"])
    spark.createDataFrame([(name,) for name in tables], "table string").coalesce(1).write.mode(
        "errorifexists"
    ).json(f"{run_dir}/_COMPLETE")
    return run_dir


def run_manifest(spark: SparkSession, run_dir: str, names: list[str]) -> DataFrame:
    """(table, n_rows) of a written run, read back from its folder."""
    out = None
    for name in names:
        part = spark.read.parquet(f"{run_dir}/{name}").groupBy().agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
