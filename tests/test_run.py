"""A whole migration run: every table written, the marker last, and reruns equal."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from stacksmith.plans import run
from stacksmith.sources.tables import read_table


def test_rerun_gives_the_same_tables(spark, sf0001):
    base = tempfile.mkdtemp(prefix="migration-")
    first = run.run_migration(spark, sf0001, base)
    second = run.run_migration(spark, sf0001, base, earlier=first)  # takes over the match keys of the first
    assert first != second
    for folder in (first, second):
        assert os.path.isdir(os.path.join(folder, "_COMPLETE"))
    for name in run.RUN_TABLES:
        a = Counter(str(r) for r in spark.read.parquet(f"{first}/{name}").collect())
        b = Counter(str(r) for r in spark.read.parquet(f"{second}/{name}").collect())
        assert a == b, name
    bibs = spark.read.parquet(f"{first}/bibs")
    assert bibs.select("id").distinct().count() == bibs.count()
    merges = spark.read.parquet(f"{first}/merges")
    assert merges.join(bibs.filter("deleted"), merges.sub == bibs.id, "left_anti").count() == 0
    copies, loans = (spark.read.parquet(f"{first}/{name}") for name in ("copies", "circulations"))
    assert copies.select("id").distinct().count() == copies.count() and not loans.isEmpty()
    earlier = read_table(spark, sf0001, "copies")
    removed = earlier.join(copies, "id", "left_anti")
    assert not removed.isEmpty() and loans.join(removed, loans.target_copy == removed.id, "left_semi").isEmpty()
    bills, accounts = (spark.read.parquet(f"{first}/{name}") for name in ("bills", "patron_accounts"))
    billed = bills.filter("status = 'ok'").agg(F.sum("amount")).first()[0]
    assert billed and billed == accounts.agg(F.sum("owed")).first()[0]
    keys = spark.read.parquet(f"{first}/catalogue_fingerprints")
    live = bibs.filter("NOT deleted")
    assert keys.count() == live.count() == keys.join(live.select("id", F.xxhash64("marc").alias("text_hash")), ["id", "text_hash"]).count()
    pulls = spark.read.parquet(f"{first}/checkout_pull_list")
    assert pulls.count() == spark.read.option("header", True).option("multiLine", True).csv(f"{first}/exports/checkout_pull_list").count()
