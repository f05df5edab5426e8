"""Holdings and item migration: reference SQL and reconciliation laws."""

import pytest
from pyspark.sql import functions as F

from stacksmith import queries
from stacksmith.plans import items_sql as sql
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("parse_holdings_file", sql.PARSE_HOLDINGS_FILE_SQL),
    ("duplicate_barcode_counts", sql.DUPLICATE_BARCODE_COUNTS_SQL),
    ("location_label_fold", sql.LOCATION_LABEL_FOLD_SQL),
    ("barcode_collisions", sql.BARCODE_COLLISIONS_SQL),
    ("orphan_holdings", sql.ORPHAN_HOLDINGS_SQL),
    ("retire_merged_bibs", sql.RETIRE_MERGED_BIBS_SQL),
    ("item_rejects", sql.ITEM_REJECTS_SQL),
    ("item_duplicate_audit", sql.ITEM_DUPLICATE_AUDIT_SQL),
    ("migrate_items", sql.MIGRATE_ITEMS_SQL),
    ("item_locations", sql.ITEM_LOCATIONS_SQL),
    ("item_call_numbers", sql.ITEM_CALL_NUMBERS_SQL),
    ("orphan_call_numbers", sql.ORPHAN_CALL_NUMBERS_SQL),
    ("stage_items", sql.STAGE_ITEMS_SQL),
    ("holdings_price_parse", sql.HOLDINGS_PRICE_PARSE_SQL),
    ("holdings_date_parse", sql.HOLDINGS_DATE_PARSE_SQL),
    ("location_mapping_audit", sql.LOCATION_MAPPING_AUDIT_SQL),
    ("remap_merged_holdings", sql.REMAP_MERGED_HOLDINGS_SQL),
    ("no_barcode_items_export", sql.NO_BARCODE_ITEMS_EXPORT_SQL),
    ("circ_modifier_canonical", sql.CIRC_MODIFIER_CANONICAL_SQL),
    ("location_map_check", sql.LOCATION_MAP_CHECK_SQL),
    ("lookup_uniqueness_audit", sql.LOOKUP_UNIQUENESS_AUDIT_SQL),
    ("merge_chain_audit", sql.MERGE_CHAIN_AUDIT_SQL),
    ("used_control_numbers", sql.USED_CONTROL_NUMBERS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
def test_matches_reference_sql(spark, sf001, name, statement):
    assert_same(getattr(queries, name)(spark, sf001), duck(sf001), statement)


def test_every_data_line_is_published_or_rejected(spark, sf001):
    read = spark.read.parquet(f"{sf001}/holdings_lines.parquet").filter("line_no > 3").count()
    published = queries.migrate_items(spark, sf001).count()
    rejects = queries.item_rejects(spark, sf001)
    assert published + rejects.count() == read
    assert rejects.groupBy("file_name", "line_no").count().filter("count > 1").count() == 0


def test_duplicate_audit_matches_rejects(spark, sf001):
    audit = queries.item_duplicate_audit(spark, sf001)
    dups = queries.item_rejects(spark, sf001).filter(F.col("reason") == "duplicate_barcode")
    assert audit.count() == dups.count()


def test_publish_keeps_other_libraries(spark, sf001):
    copies = spark.read.parquet(f"{sf001}/copies.parquet")
    table = queries.publish_items(spark, sf001)
    others = copies.filter("circ_lib is null or circ_lib <> 105").count()
    assert table.filter("circ_lib <> 105").count() == others
    assert table.filter("circ_lib = 105").count() == queries.migrate_items(spark, sf001).count()
    assert table.select("id").distinct().count() == table.count()


def test_reject_summary_reconciles(spark, sf001):
    from stacksmith.plans.run import reject_summary
    from stacksmith.sources.tables import TableSet

    counts = {(r.job, r.outcome): r.n for r in reject_summary(TableSet(spark, sf001)).collect()}
    for job in ("items", "catalogue", "patrons"):
        rest = sum(n for (j, o), n in counts.items() if j == job and o != "read")
        assert counts[(job, "read")] == rest
