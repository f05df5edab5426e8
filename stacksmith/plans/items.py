"""Item migration: legacy holdings text into the shared items table.

Stages, in the order the rules require:

1. parse the bulk-copy lines (preamble dropped, malformed lines flagged);
2. trim, then screen each line for the first reason to set it aside:
   malformed, blank barcode, unreadable price, excluded location,
   unreadable date;
3. remove every line of a barcode repeated among the remaining lines;
4. map locations to shelf and circulation modifier, respell modifiers;
5. repoint merged-away bibs to their lead (one hop) and link call numbers;
6. publish: other libraries' items untouched, this library's replaced.

Everything is one lazy plan.  The cleansing fuses into one stage; the
shuffles are the duplicate-barcode count, the merge and bib lookups, and
the id assignment.  Lookup maps are broadcast behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import (
    age_protect,
    fold_labels,
    parse_legacy_date,
    parse_price,
    price_is_bad,
    trim_spaces,
)
from stacksmith.operators.dedupe import assert_unique, duplicate_counts, repeated_keys
from stacksmith.operators.keys import assign_ids, assign_ids_by_position, next_id
from stacksmith.operators.link import (
    bounded_broadcast,
    canonicalize_code,
    flag_existing,
    fold_key,
    remap_merged,
)
from stacksmith.operators.prefilter import possible_matches
from stacksmith.session import stored
from stacksmith.settings import MigrationSettings
from stacksmith.sources.copy_text import parse_copy_lines

HOLDINGS_FIELDS = ("egid", "hseq", "l_price", "l_call_num", "l_barcode", "l_location", "l_create_date")
HOLDINGS_INTEGERS = ("egid", "hseq")

# Screening reasons, in the order they are tested.
REJECT_REASONS = (
    "malformed",
    "blank_barcode",
    "bad_price",
    "excluded_location",
    "bad_date",
    "duplicate_barcode",
)

DEFAULT = MigrationSettings()


def parse_holdings(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Every data line as typed fields, with ``malformed`` and ``raw``."""
    return parse_copy_lines(holdings_lines, HOLDINGS_FIELDS, HOLDINGS_INTEGERS, s.holdings_preamble_lines)


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("malformed"))


def screen(parsed: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Add trimmed values, parsed price and date, and ``reason``, the first check failed.

    ``reason`` is NULL for lines that pass the first five checks.  NULL
    barcodes, prices, locations and dates never fail a check.
    """
    cleansed = F.struct(
        trim_spaces("l_barcode").alias("barcode"),
        trim_spaces("l_location").alias("location"),
        trim_spaces("l_call_num").alias("call_num"),
        parse_price("l_price").alias("price"),
        price_is_bad("l_price").alias("bad_price"),
        parse_legacy_date("l_create_date").alias("create_date"),
    )
    # The cleansed values come out of a one-row generator: filters on them then
    # stay above it, so the cleansing runs once per line, after any spreading of
    # the scan, instead of again inside a filter pushed down to the scan.
    df = parsed.select("*", F.inline(F.array(cleansed)))
    bad_date = F.col("l_create_date").isNotNull() & F.col("create_date").isNull()
    excluded = F.coalesce(F.col("location").isin(*s.excluded_locations), F.lit(False))
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(F.col("barcode") == "", "blank_barcode")
        .when(F.col("bad_price"), "bad_price")
        .when(excluded, "excluded_location")
        .when(bad_date, "bad_date")
    )
    return df.withColumn("reason", reason)


def screened_holdings(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """The data lines parsed, cleansed and screened."""
    return screen(parse_holdings(holdings_lines, s), s)


def staged_lines(screened: DataFrame) -> DataFrame:
    """Lines that pass the first five checks."""
    return screened.filter(F.col("reason").isNull())


def repeated_barcodes(staged: DataFrame) -> DataFrame:
    """Barcodes on two or more staged lines, with ``n``."""
    return duplicate_counts(staged, ["barcode"])


def published_lines(screened: DataFrame) -> DataFrame:
    """Staged lines whose barcode no other staged line shares."""
    staged = staged_lines(screened)
    repeated = repeated_barcodes(staged).select(F.col("barcode").alias("_repeated"))
    # A NULL barcode repeats nothing; a key of its own per line spreads such lines over all tasks.
    key = F.coalesce("barcode", F.concat(F.lit("\0"), "file_name", F.lit(":"), F.col("line_no").cast("string")))
    return staged.join(repeated, key == F.col("_repeated"), "left_anti")


def item_rejects(screened: DataFrame) -> DataFrame:
    """Set-aside lines with the first reason that applies."""
    early = screened.filter(F.col("reason").isNotNull())
    staged = staged_lines(screened)
    dups = staged.join(repeated_barcodes(staged).select("barcode"), "barcode", "left_semi").withColumn(
        "reason", F.lit("duplicate_barcode")
    )
    cols = ["file_name", "line_no", "hseq", "barcode", "reason"]
    return early.select(*cols).unionByName(dups.select(*cols))


def item_duplicate_audit(screened: DataFrame) -> DataFrame:
    """Every staged line whose trimmed barcode another staged line shares."""
    staged = staged_lines(screened)
    return staged.join(repeated_barcodes(staged), "barcode", "inner").select(
        "file_name", "line_no", "hseq", "egid", "barcode", "location", "n"
    )


def check_location_map(location_map: DataFrame) -> DataFrame:
    """Upper-cased location keys that repeat, with their spellings."""
    return repeated_keys(location_map, fold_key("l_location"), F.col("l_location"))


def location_lookup(location_map: DataFrame) -> DataFrame:
    """The location map keyed by upper-cased name, after a uniqueness check."""
    assert_unique(location_map, fold_key("l_location"), "location_map")
    return bounded_broadcast(
        location_map.select(
            fold_key("l_location").alias("_loc_key"),
            F.col("l_circ_mod").alias("map_circ_mod"),
            F.col("l_shelf").alias("shelf"),
            F.lit(True).alias("_mapped"),
        )
    )


def map_locations(df: DataFrame, location_map: DataFrame) -> DataFrame:
    """Add ``shelf`` and ``map_circ_mod`` from the map; a miss leaves them NULL."""
    lookup = location_lookup(location_map)
    return df.join(lookup, fold_key("location") == F.col("_loc_key"), "left").drop("_loc_key")


def check_circ_modifiers(circ_modifiers: DataFrame) -> None:
    assert_unique(circ_modifiers, fold_key("code"), "circ_modifiers")


def screen_lines(holdings_lines: DataFrame, copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """The cleansed and screened data lines, numbered after the other libraries' items and stored.

    Publishing reads them for repeated barcodes, items and shelves; reports read them for rejects.
    """
    start = next_id(other_library_copies(copies, s), "id", default_start=1)
    return stored(screen(assign_ids_by_position(parse_holdings(holdings_lines, s), "file_name", "line_no", start), s), "screened-lines")


def migrated_items(
    screened: DataFrame,
    location_map: DataFrame,
    merges: DataFrame,
    bibs: DataFrame,
    circ_modifiers: DataFrame,
    s: MigrationSettings = DEFAULT,
    keep_position: bool = False,
) -> DataFrame:
    """The items the migration publishes, one per remaining line of ``screened``.

    Lines that ``screen_lines`` has numbered keep their ``id``.
    """
    check_circ_modifiers(circ_modifiers)
    lines = published_lines(screened)
    lines = map_locations(lines, location_map)
    lines = canonicalize_code(lines, "map_circ_mod", circ_modifiers, out="circ_modifier")
    lines = remap_merged(lines, "egid", merges)
    lines = flag_existing(lines, "egid", bibs, "id", "_bib_exists", unique=True)
    linked = (F.col("egid") != -1) & F.col("_bib_exists")
    cols = [
        "hseq",
        "barcode",
        "egid",
        "price",
        "create_date",
        age_protect("create_date", s.as_of, s.age_protect_months, s.age_protect_value).alias("age_protect"),
        "shelf",
        "circ_modifier",
        F.when(linked, F.col("call_num")).alias("call_label"),
    ]
    if keep_position:
        cols = ["file_name", "line_no", linked.alias("linked"), "call_num"] + cols
    if "id" in screened.columns:
        cols = ["id"] + cols
    return lines.select(*cols)


def item_locations(screened: DataFrame, location_map: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Shelf locations of the library: one per non-NULL shelf of the mapped lines.

    Lines are counted after the first four checks, before unreadable dates
    and repeated barcodes are removed.
    """
    kept = screened.filter(F.col("reason").isNull() | (F.col("reason") == "bad_date"))
    mapped = map_locations(kept, location_map).filter(F.col("shelf").isNotNull())
    return mapped.groupBy(F.col("shelf").alias("name")).agg(
        F.lit(s.library).alias("owning_lib"), F.count(F.lit(1)).alias("n_items")
    )


def item_call_numbers(items: DataFrame, copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Call numbers rebuilt from published items that link to a bib.

    ``items`` must carry ``linked`` and ``call_num`` (``keep_position=True``).
    Ids follow (label, record), NULL labels last, after the highest
    call-number id in ``copies``.
    """
    keys = items.filter(F.col("linked")).select(
        F.col("call_num").alias("label"), F.col("egid").alias("record")
    ).distinct()
    start = next_id(copies, "call_number")
    numbered = assign_ids(keys, [F.col("label").asc_nulls_last(), F.col("record").asc()], start)
    return numbered.select(
        "id",
        "label",
        "record",
        F.lit(s.library).alias("owning_lib"),
        F.lit(1).alias("creator"),
        F.lit(1).alias("editor"),
    )


def orphan_call_numbers(call_numbers: DataFrame, items: DataFrame) -> DataFrame:
    """Call numbers that no item links to; a NULL label never links."""
    links = items.select(F.col("call_label").alias("label"), F.col("egid").alias("record"))
    return call_numbers.join(
        links, (call_numbers.label == links.label) & (call_numbers.record == links.record), "left_anti"
    ).select("id", "label", "record")


def other_library_copies(copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Items of every other library; a NULL library counts as another one."""
    return copies.filter(~F.coalesce(F.col("circ_lib") == s.library, F.lit(False)))


def stage_items(holdings_lines: DataFrame, copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """The wide staging table: raw legacy columns plus every target column at its default."""
    start = next_id(other_library_copies(copies, s), "id", default_start=1)
    parsed = well_formed(assign_ids_by_position(parse_holdings(holdings_lines, s), "file_name", "line_no", start))
    load_time = F.to_timestamp(F.lit(s.load_time_utc))
    return parsed.select(
        "id",
        *HOLDINGS_FIELDS,
        F.lit(None).cast("int").alias("circ_lib"),
        F.lit(None).cast("decimal(8,2)").alias("price"),
        F.lit(None).cast("string").alias("barcode"),
        F.lit(0).alias("status"),
        F.lit(1).cast("bigint").alias("location"),
        load_time.alias("create_date"),
        load_time.alias("edit_date"),
        F.lit(True).alias("circulate"),
        F.lit(True).alias("holdable"),
        F.lit(True).alias("opac_visible"),
        F.lit(False).alias("deposit"),
        F.lit(False).alias("ref"),
        F.lit(False).alias("deleted"),
        F.lit(False).alias("floating"),
        F.lit(0).cast("decimal(8,2)").alias("deposit_amount"),
    )


def shelf_location_ids(locations: DataFrame, kept: DataFrame) -> DataFrame:
    """``(shelf, location)``: an id per shelf name, after the location ids of the kept items.

    The library's own earlier items are gone by then, so a rerun on published
    tables gives every shelf the same id again.
    """
    return assign_ids(locations.select(F.col("name").alias("shelf")), ["shelf"], next_id(kept, "location", default_start=2), out="location")


def _as_copies(new: DataFrame, call_numbers: DataFrame, locations: DataFrame, s: MigrationSettings) -> DataFrame:
    """Migrated items as rows of the shared items table, linked to their call numbers and shelves."""
    cn = call_numbers.select(F.col("label").alias("_label"), F.col("record").alias("_record"), F.col("id").alias("_cn"))
    linked = new.join(cn, (F.col("call_label") == F.col("_label")) & (F.col("egid") == F.col("_record")), "left").join(
        bounded_broadcast(locations), "shelf", "left"
    )
    load_time = F.to_timestamp(F.lit(s.load_time_utc))
    return linked.select(
        "id",
        F.lit(s.library).alias("circ_lib"),
        "barcode",
        F.when(F.col("call_label").isNull(), F.lit(-1).cast("bigint")).otherwise(F.col("_cn")).alias("call_number"),
        F.coalesce(F.col("location"), F.lit(1).cast("bigint")).alias("location"),
        "circ_modifier",
        "price",
        "age_protect",
        F.coalesce(F.col("create_date").cast("timestamp"), load_time).alias("create_date"),
        F.lit(0).alias("status"),
        F.lit(False).alias("deleted"),
        "source",
    )


@dataclass
class PublishedItems:
    """The next items table and the tables that belong to it.

    ``items`` names the ``source`` of each row: ``kept`` from other libraries,
    ``holdings`` or ``catalogue``.  ``migrated`` are the holdings' items before they were linked,
    and ``set_aside`` the catalogue's items whose barcode one of those has too.
    """

    items: DataFrame
    migrated: DataFrame
    call_numbers: DataFrame
    locations: DataFrame
    set_aside: DataFrame | None = None

    @property
    def from_holdings(self) -> DataFrame:
        """The items table without those of the catalogue extract."""
        return self.items.filter("source <> 'catalogue'").drop("source")


def publish_items(
    location_map: DataFrame,
    merges: DataFrame,
    bibs: DataFrame,
    circ_modifiers: DataFrame,
    copies: DataFrame,
    screened: DataFrame,
    s: MigrationSettings = DEFAULT,
    catalogue_items: DataFrame | None = None,
) -> PublishedItems:
    """The next items table, with the library's call numbers and shelf locations.

    ``screened`` are the holdings as ``screen_lines`` stored them.  ``catalogue_items``
    are items of the catalogue extract (``migrated_items`` with ``keep_position``).  They get ids
    after those of all holdings lines, and share call numbers and shelves with the holdings' items.
    """
    kept = other_library_copies(copies, s)
    # The items feed three branches (call numbers, locations, the table), so they are stored once.
    new = stored(migrated_items(
        screened, location_map, merges, bibs, circ_modifiers, s, keep_position=True
    ).withColumn("source", F.lit("holdings")), "holdings-items")
    shelves = item_locations(screened, location_map, s).select("name")
    migrated, set_aside = new, None
    if catalogue_items is not None:
        after = next_id(kept, "id", default_start=1) - 1 + screened.count()
        added = stored(catalogue_items.withColumn("id", F.col("hseq") + after).withColumn("source", F.lit("catalogue")), "catalogue-items")
        barcodes = new.select("barcode")
        set_aside = added.join(barcodes, "barcode", "left_semi")
        new = new.unionByName(added.join(barcodes, "barcode", "left_anti"))
        shelves = shelves.unionByName(added.select(F.col("shelf").alias("name")).filter("name IS NOT NULL")).distinct()
    call_numbers = item_call_numbers(new, copies, s)
    locations = shelf_location_ids(shelves, kept)
    old = kept.withColumn("source", F.lit("kept"))
    table = _as_copies(new, call_numbers, locations, s)
    dims = locations.select(
        F.col("location").alias("id"), F.col("shelf").alias("name"), F.lit(s.library).alias("owning_lib")
    )
    return PublishedItems(old.select(*table.columns).unionByName(table), migrated, call_numbers, dims, set_aside)


def barcode_collisions(holdings_lines: DataFrame, copies: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Staged barcodes that a live item in the shared system already uses.

    Few of the shared items collide, so most are left out before the join shuffles them.
    """
    lines = stored(well_formed(parse_holdings(holdings_lines, s)).select(
        "file_name", "line_no", "hseq", trim_spaces("l_barcode").alias("barcode")
    ).filter(F.col("barcode").isNotNull() & (F.col("barcode") != "")), "staged-barcodes")
    live = copies.filter(~F.col("deleted")).select(
        F.col("barcode"), F.col("id").alias("copy_id"), "circ_lib"
    )
    return lines.join(possible_matches(live, "barcode", lines), "barcode").select(
        "file_name", "line_no", "hseq", "barcode", "copy_id", "circ_lib"
    )


def holdings_price_parse(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Legacy price text of every seven-field line, parsed, with ``bad``."""
    parts = F.split(F.col("line"), "\t", -1)
    data = holdings_lines.filter(F.col("line_no") > s.holdings_preamble_lines).filter(F.size(parts) == 7)
    parsed = parse_copy_lines(data, HOLDINGS_FIELDS, ())
    return parsed.select(
        "file_name",
        "line_no",
        F.col("l_price").alias("raw"),
        parse_price("l_price").alias("price"),
        price_is_bad("l_price").alias("bad"),
    )


def holdings_date_parse(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Legacy creation dates parsed, with ``bad`` and ``age_protect``."""
    lines = well_formed(parse_holdings(holdings_lines, s))
    date = parse_legacy_date("l_create_date")
    return lines.select(
        "file_name",
        "line_no",
        F.col("l_create_date").alias("raw"),
        date.alias("create_date"),
        (F.col("l_create_date").isNotNull() & date.isNull()).alias("bad"),
        age_protect(date, s.as_of, s.age_protect_months, s.age_protect_value).alias("age_protect"),
    )


def location_mapping_audit(
    holdings_lines: DataFrame, location_map: DataFrame, s: MigrationSettings = DEFAULT
) -> DataFrame:
    """How each distinct trimmed location is treated: excluded, mapped or unmapped."""
    lines = well_formed(parse_holdings(holdings_lines, s)).select(trim_spaces("l_location").alias("location"))
    counts = lines.groupBy("location").agg(F.count(F.lit(1)).alias("n_lines"))
    excluded = F.coalesce(F.col("location").isin(*s.excluded_locations), F.lit(False))
    mapped = map_locations(counts.withColumn("excluded", excluded), location_map)
    hit = ~F.col("excluded") & F.col("_mapped").isNotNull()
    return mapped.select(
        "location",
        "n_lines",
        "excluded",
        F.coalesce(hit, F.lit(False)).alias("mapped"),
        F.when(hit, F.col("map_circ_mod")).alias("circ_mod"),
        F.when(hit, F.col("shelf")).alias("shelf"),
    )


def duplicate_barcode_counts(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Trimmed barcodes on more than one well-formed line, before any deletion."""
    lines = well_formed(parse_holdings(holdings_lines, s)).select(
        trim_spaces("l_barcode").alias("barcode"), "hseq"
    ).filter(F.col("barcode") != "")
    return (
        lines.groupBy("barcode")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("hseq").alias("n_hseq"))
        .filter(F.col("n") > 1)
    )


def remap_merged_holdings(holdings_lines: DataFrame, merges: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Each well-formed line's bib repointed from a merged-away bib to its lead."""
    lines = well_formed(parse_holdings(holdings_lines, s)).select(
        "file_name", "line_no", "hseq", F.col("egid").alias("old_egid")
    )
    return remap_merged(lines, "old_egid", merges, out="egid", flag="remapped").select(
        "file_name", "line_no", "hseq", "old_egid", "egid", "remapped"
    )


def orphan_holdings(
    holdings_lines: DataFrame, merges: DataFrame, bibs: DataFrame, s: MigrationSettings = DEFAULT
) -> DataFrame:
    """Lines whose bib, after the one-hop remap, is -1 or names no bib."""
    lines = well_formed(parse_holdings(holdings_lines, s)).select("file_name", "line_no", "hseq", "egid")
    lines = flag_existing(remap_merged(lines, "egid", merges), "egid", bibs, "id", "_exists", unique=True)
    return lines.filter((F.col("egid") == -1) | ~F.col("_exists")).select(
        "file_name",
        "line_no",
        "hseq",
        "egid",
        F.when(F.col("egid") == -1, "no_bib").otherwise("unknown_bib").alias("reason"),
    )


def circ_modifier_canonical(location_map: DataFrame, circ_modifiers: DataFrame) -> DataFrame:
    """Each distinct modifier of the location map respelt as the system's code."""
    check_circ_modifiers(circ_modifiers)
    mods = location_map.select(F.col("l_circ_mod").alias("modifier")).filter(F.col("modifier").isNotNull()).distinct()
    return canonicalize_code(mods, "modifier", circ_modifiers, out="code", matched="matched").select(
        "modifier", "code", "matched"
    )


def location_label_fold(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Upper-cased locations folded together by the ordered replacements."""
    lines = well_formed(parse_holdings(holdings_lines, s)).select(
        F.upper(trim_spaces("l_location")).alias("location")
    )
    return lines.groupBy("location").agg(F.count(F.lit(1)).alias("n_lines")).select(
        "location", fold_labels("location", s.location_folds).alias("folded"), "n_lines"
    )


def no_barcode_items(holdings_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Well-formed lines whose trimmed barcode is '', with trimmed values."""
    lines = well_formed(parse_holdings(holdings_lines, s))
    return lines.filter(trim_spaces("l_barcode") == "").select(
        "egid",
        "hseq",
        trim_spaces("l_price").alias("l_price"),
        trim_spaces("l_call_num").alias("l_call_num"),
        trim_spaces("l_barcode").alias("l_barcode"),
        trim_spaces("l_location").alias("l_location"),
        "l_create_date",
    )


def retire_merged_bibs(bibs: DataFrame, merges: DataFrame) -> DataFrame:
    """Every bib with ``deleted`` set when it is a merge sub; ``was_deleted`` keeps the old flag."""
    subs = merges.select(F.col("sub").alias("id")).distinct().withColumn("_sub", F.lit(True))
    return bibs.join(subs, "id", "left").select(
        "*",
        F.col("deleted").alias("was_deleted"),
        (F.col("deleted") | F.coalesce(F.col("_sub"), F.lit(False))).alias("_deleted"),
    ).drop("_sub", "deleted").withColumnRenamed("_deleted", "deleted")
