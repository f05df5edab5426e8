"""Generic operators: ids, duplicates, lookups, merges and running scans."""

import pytest
from pyspark.sql import functions as F

from stacksmith.operators.dedupe import DuplicateKeyError, assert_unique, drop_duplicate_keys
from stacksmith.operators.keys import assign_ids, assign_ids_by_position
from stacksmith.operators.link import remap_merged
from stacksmith.operators.prefilter import possible_matches


def test_ids_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("k"))
    a = assign_ids(base.repartition(1), ["k"], 10).collect()
    b = assign_ids(base.repartition(7), ["k"], 10, num_partitions=5).collect()
    assert sorted((r.k, r.id) for r in a) == sorted((r.k, r.id) for r in b)
    assert sorted(r.id for r in a) == list(range(10, 510))
    assert all(r.id == r.k + 10 for r in a)


def test_possible_matches_keep_every_match_and_little_else(spark):
    names = F.concat(F.lit("item "), F.col("id").cast("string")).alias("barcode")
    items = spark.range(0, 50_000).select(names, "id").unionByName(spark.createDataFrame([(None, -1), ("", -2)], "barcode string, id bigint"))
    wanted = spark.range(49_000, 52_000).select(names).unionByName(spark.createDataFrame([(None,), ("item 7",), ("item 7",)], "barcode string"))
    kept = {r.id for r in possible_matches(items, "barcode", wanted).collect()}
    matches = {7, *range(49_000, 50_000)}
    assert matches <= kept and len(kept - matches) < 0.04 * 49_000 and -1 not in kept
    assert possible_matches(items, "barcode", wanted, max_keys=10).count() == 50_001
    assert possible_matches(items, "barcode", wanted.limit(0)).isEmpty() and possible_matches(items.limit(0), "barcode", wanted).isEmpty()


def test_repeated_keys_removed_nulls_kept(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,), (None,)], "barcode string")
    kept, removed = drop_duplicate_keys(df, ["barcode"])
    assert sorted(r.barcode or "" for r in kept.collect()) == ["", "", "B"]
    assert removed.count() == 2


def test_assert_unique_folds_case(spark):
    df = spark.createDataFrame([("a",), ("A",), (None,), (None,)], "k string")
    with pytest.raises(DuplicateKeyError):
        assert_unique(df, F.upper("k"), "map")
    assert_unique(df.filter("k is null"), F.upper("k"), "map")


def test_remap_follows_one_hop(spark):
    items = spark.createDataFrame([(3,), (2,), (9,)], "egid bigint")
    merges = spark.createDataFrame([(2, 3), (1, 2), (2, 3)], "lead bigint, sub bigint")
    got = sorted(r.egid for r in remap_merged(items, "egid", merges).collect())
    assert got == [1, 2, 9]


def test_keep_first_of_repeated_keys(spark):
    df = spark.createDataFrame([("A", 2), ("A", 1), ("B", 3), (None, 4), (None, 5)], "barcode string, n int")
    kept, removed = drop_duplicate_keys(df, ["barcode"], keep="first", order=["n"])
    assert sorted((r.barcode or "", r.n) for r in kept.collect()) == [("", 4), ("", 5), ("A", 1), ("B", 3)]
    assert [(r.barcode, r.n) for r in removed.collect()] == [("A", 2)]


def test_ids_by_position_with_and_without_gaps(spark):
    rows = [("b", i) for i in range(4, 10)] + [("a", i) for i in (1, 2, 5, 9)] + [("c", i) for i in range(1, 4)]
    df = spark.createDataFrame(rows, "f string, n bigint")
    got = sorted((r.f, r.n, r.id) for r in assign_ids_by_position(df, "f", "n", 100).collect())
    want = sorted(zip([r[0] for r in sorted(rows)], [r[1] for r in sorted(rows)], range(100, 113)))
    assert got == want
    dense = spark.createDataFrame([("x", i) for i in range(1, 6)], "f string, n bigint")
    assert sorted(r.id for r in assign_ids_by_position(dense, "f", "n", 1).collect()) == [1, 2, 3, 4, 5]


def test_position_ids_with_gaps_over_blocks(spark):
    rows = [("b", n) for n in range(1, 70_001) if n % 1000 and not 33_000 < n < 33_100] + [("a", n) for n in range(0, 40_000)]
    rows += [("c", 5), ("c", 200_000)]
    found = assign_ids_by_position(spark.createDataFrame(rows, "f string, n bigint"), "f", "n", 7).collect()
    assert [(r.f, r.n) for r in sorted(found, key=lambda r: r.id)] == sorted(rows)
    assert sorted(r.id for r in found) == list(range(7, 7 + len(rows)))
