"""Benchmark decontamination by winnowed fingerprints.

Every text is lower-cased and cut into words.  Runs of ``GRAM`` words are hashed,
and of each ``WINDOW - GRAM + 1`` neighbouring hashes the least is kept as a
fingerprint.  Two texts that share ``WINDOW`` words in a row therefore share a
fingerprint: no shared span of that length is missed, while about a third of the
hashes are joined.  Each hit is then extended: the full windows around it are
compared word by word with those of the benchmark.

An item with fewer words than a window is one window of its own.  Its length
falls short of the guarantee, so documents are searched for it by a hash of every
run of that length.

Defined cases: NULL or empty texts have no words and never match; repeated items
count once by id, items with a NULL id are ignored; repeated document ids are
judged together.  Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stacksmith.llm.expressions import let, runs, small, stored, words
from stacksmith.operators.link import bounded_broadcast

NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM, WINDOW = 5, 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _loose_words(text: Column) -> Column:
    """Words for hashing, in lower case by Unicode rules: equal words stay equal, and it is fast."""
    return F.transform(words(text, NO_WORD), F.lower)


def _exact_words(text: Column) -> Column:
    """Words with only A-Z lower-cased, as they are compared in the end."""
    return words(F.translate(text, UPPER, LOWER), NO_WORD)


def window_fingerprints(items: Column) -> Column:
    """For each window of ``WINDOW`` items, in order, the least hash of the runs inside it."""
    inner = WINDOW - GRAM + 1

    def least(hashes: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(hashes) - (inner - 1)), lambda i: F.array_min(F.slice(hashes, i, inner))
        )

    return F.when(F.size(items) >= WINDOW, let(runs(items, GRAM), least)).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every different window of the benchmark: its words, length, fingerprint and the items that hold it."""
    loose, exact = _loose_words(F.col(text)), _exact_words(F.col(text))
    items = benchmark.filter(F.col(item).isNotNull()).select(
        F.col(item).alias("item_id"), loose.alias("loose"), exact.alias("exact")
    ).filter(F.size("exact") > 0)
    size = F.least(F.size("exact"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("exact") - size + 1)
    prints = F.when(F.size("loose") >= WINDOW, window_fingerprints(F.col("loose"))).otherwise(runs_of_all(F.col("loose")))
    return (
        items.select("item_id", "exact", size.alias("length"), prints.alias("prints"), F.explode(starts).alias("at"))
        .groupBy(F.array_join(F.slice("exact", F.col("at"), F.col("length")), " ").alias("window"), "length")
        .agg(F.first(F.get("prints", F.col("at") - 1)).alias("print"), F.sort_array(F.collect_set("item_id")).alias("items"))
    )


def runs_of_all(items: Column) -> Column:
    """The hash of all items as one run, in an array."""
    return F.array(F.xxhash64(items))


def _prints(items: Column, length: int) -> Column:
    return window_fingerprints(items) if length == WINDOW else runs(items, length)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The windows of documents that occur in the benchmark: ``doc_id, at, length, items``.

    ``at`` is the window's first word, from 1.
    """
    windows = stored(benchmark_windows(benchmark, item, item_text), "benchmark-windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # WINDOW values at most
    if not lengths:
        lengths = [WINDOW]
    texts = documents.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))

    def all_prints(items: Column) -> Column:
        return F.array_distinct(F.concat(*(_prints(items, n) for n in lengths)))

    known = windows.select("print").distinct()
    hits = (
        texts.select("doc_id", F.explode(let(_loose_words(F.col("text")), all_prints)).alias("print"))
        .join(small(known, row_bytes=16), "print", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("print").alias("hits"))
    )
    suspects = texts.join(bounded_broadcast(stored(hits, "benchmark-hits")), "doc_id")

    def places(n: int) -> Column:
        """Where windows of ``n`` words with a known fingerprint begin."""
        marked = F.transform(
            _prints(F.col("loose"), n),
            lambda p, i: F.when(F.array_contains(F.col("hits"), p), F.struct((i + 1).alias("at"), F.lit(n).alias("length"))),
        )
        return F.filter(marked, lambda x: x.isNotNull())

    extended = (
        suspects.select("doc_id", "hits", _loose_words(F.col("text")).alias("loose"), _exact_words(F.col("text")).alias("exact"))
        .select("doc_id", "exact", F.explode(F.concat(*(places(n) for n in lengths))).alias("place"))
        .select("doc_id", "place.*", F.array_join(F.slice("exact", F.col("place.at"), F.col("place.length")), " ").alias("window"))
    )
    return extended.join(bounded_broadcast(windows.drop("print")), ["window", "length"]).select("doc_id", "at", "length", "items")


def judge_contamination(
    documents: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document its words, the words inside benchmark windows and the items concerned."""
    leaks = stored(find_leaks(documents, benchmark, doc, text), "benchmark-leaks")
    before = Window.partitionBy("doc_id").orderBy("at", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("at") + F.col("length")
    fresh = F.greatest(F.lit(0), end - F.greatest(F.col("at"), F.coalesce(F.max(end).over(before), F.lit(0))))
    found = leaks.withColumn("fresh", fresh).groupBy("doc_id").agg(
        F.sum("fresh").alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return (
        documents.select(F.col(doc).alias("doc_id"), F.size(words(F.col(text), NO_WORD)).cast("bigint").alias("n_words"))
        .join(found, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array()).alias("items"),
        )
    )


def items_digest(items: Column) -> Column:
    """SHA-256 of item ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.sort_array(F.transform(items, lambda i: i.cast("string"))), ","), 256)
