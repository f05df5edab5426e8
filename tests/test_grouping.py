"""Grouping of bibs into metarecords, checked against reference SQL."""

import pytest

from stacksmith import queries
from stacksmith.plans import grouping_sql as sql
from tests.conftest import duck
from tests.helpers import assert_same

CASES = [
    ("refresh_groups", sql.REFRESH_GROUPS_SQL),
    ("refresh_group_members", sql.REFRESH_GROUP_MEMBERS_SQL),
    ("group_master_summary", sql.GROUP_MASTER_SUMMARY_SQL),
    ("best_bib_per_fingerprint", sql.BEST_BIB_PER_FINGERPRINT_SQL),
    ("unmapped_bibs", sql.UNMAPPED_BIBS_SQL),
    ("ungrouped_fingerprints", sql.UNGROUPED_FINGERPRINTS_SQL),
]


@pytest.mark.parametrize("name,statement", CASES)
def test_matches_reference_sql(spark, sf001, name, statement):
    df = getattr(queries, name)(spark, sf001)
    assert_same(df, duck(sf001), statement)


def test_rerun_adds_nothing(spark, sf0001):
    from pyspark.sql import functions as F

    from stacksmith.plans import grouping
    from stacksmith.sources.tables import TableSet

    t = TableSet(spark, sf0001)
    bibs, groups, members = t["bibs"], t["metarecords"], t["metarecord_sources"]
    new_groups = grouping.refresh_groups(bibs, groups, members)
    new_members = grouping.refresh_group_members(bibs, groups, members, new_groups)
    groups2 = groups.unionByName(new_groups.select(*groups.columns))
    members2 = members.unionByName(new_members.select(*members.columns))
    assert grouping.refresh_groups(bibs, groups2, members2).count() == 0
    assert grouping.refresh_group_members(bibs, groups2, members2).count() == 0
    assert new_members.agg(F.countDistinct("id")).first()[0] == new_members.count()


def test_null_quality_ranks_first(spark):
    from stacksmith.plans import grouping

    bibs = spark.createDataFrame(
        [(1, False, "w", 9), (2, False, "w", None), (3, False, "w", None)],
        "id bigint, deleted boolean, fingerprint string, quality int",
    )
    groups = spark.createDataFrame([], "id bigint, fingerprint string, master_record bigint")
    members = spark.createDataFrame([], "id bigint, metarecord bigint, source bigint")
    row = grouping.refresh_groups(bibs, groups, members).collect()
    assert [(r.id, r.master_record) for r in row] == [(1, 2)]
    best = grouping.best_bib_per_fingerprint(bibs).first()
    assert (best.best_id, best.best_quality, best.n_bibs, best.tied) == (2, None, 3, True)
