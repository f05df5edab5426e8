"""Quality rules: text measures, and lines that many documents of a host share.

Cross-document line frequency: every line is normalised and hashed, and each
host counts the different texts that hold it.  Lines above the limit, a share of the
host's texts, are boilerplate and removed from every text.  A document that keeps too
few words without them is rejected.

Defined cases: a NULL or empty text has no words and fails the base rules; exact
copies of a text count once towards a line, so copying a text does not make its
lines boilerplate; a NULL host is a host of its own; documents with a repeated id
are judged one by one.  Only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import let, runs, small, stored, words
from stacksmith.operators.link import bounded_broadcast

SYMBOLS = r"[^#*$%&|<>]+"
HAS_WORD = r"[^\x20\x09-\x0D]"


def repeated_run_words(items: Column, size: int = 3) -> Column:
    """How many items lie in runs of ``size`` items that occur at least twice.

    Runs are compared by 64-bit hash.  Sorting the hashes puts equal runs side by
    side, and sorting the positions found gives the words they cover, so the
    work grows with the text and not with its square.
    """

    def covered(hashes: Column) -> Column:
        tagged = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(t: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(t, i)["h"] == x["h"], F.lit(False))
            found = F.transform(t, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
            return F.sort_array(F.filter(found, lambda p: p.isNotNull()))

        def total(places: Column) -> Column:
            gaps = F.transform(places, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(places, i + 1) - p, F.lit(size))))
            return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)

        repeats = let(let(tagged, starts), total)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(repeats)

    return let(runs(items, size), covered)


def text_measures(documents: DataFrame, doc: str = "doc_id", text: str = "text", further: tuple[str, ...] = ()) -> DataFrame:
    """Word, symbol and repetition counts of every whole text, and the ``further`` columns as they are."""
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(HAS_WORD))
    counts = let(
        words(content),
        lambda w: F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_run_words(w).cast("bigint").alias("n_repeat_words"),
        ),
    )
    copies = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    measured = documents.select(
        F.col(doc).alias("doc_id"),
        F.length(F.regexp_replace(content, SYMBOLS, "")).cast("bigint").alias("n_symbols"),
        copies.cast("bigint").alias("n_dup_lines"),
        counts.alias("m"),
        *further,
    )
    return measured.select(
        "doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines", "m.n_repeat_words", *further
    )


def normal_line(line: Column) -> Column:
    """Lower case, with numbers as one mark and single spaces."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]+", "0"), r"[\x20\x09-\x0D]+", " "))


def _host_key(host: str) -> Column:
    return F.xxhash64(F.col(host).isNull(), F.col(host))


def frequent_lines(
    documents: DataFrame, max_texts: int = 10, max_share: float = 0.02, text: str = "text", host: str = "source"
) -> DataFrame:
    """Hashes of lines that too many different texts of one host hold: ``host, line, n_texts``.

    Too many are more than ``max_texts`` and more than ``max_share`` of the host's texts.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    hashed = documents.select(_host_key(host).alias("host"), F.xxhash64(content).alias("content"), F.split(content, "\n").alias("lines"))
    totals = stored(hashed.groupBy("host").agg(F.count_distinct("content").alias("all_texts")), "host-texts")
    lines = hashed.select("host", "content", F.explode(F.filter("lines", lambda line: line.rlike(HAS_WORD))).alias("line"))
    return (
        lines.select("host", "content", F.xxhash64(normal_line(F.col("line"))).alias("line"))
        .groupBy("host", "line")
        .agg(F.count_distinct("content").alias("n_texts"))
        .filter(F.col("n_texts") > max_texts)
        .join(small(totals, row_bytes=16), "host")
        .filter(F.col("n_texts") > max_share * F.col("all_texts"))
        .select("host", "line", "n_texts")
    )


def _without_lines(text: Column, barred: Column) -> Column:
    """``text`` without the lines whose hashes are in the array ``barred``."""
    lines = F.split(text, "\n")

    def cleaned(hashes: Column, found: Column) -> Column:
        left = F.filter(lines, lambda line, i: ~F.array_contains(found, F.get(hashes, i)))
        return F.when(F.size(found) == 0, text).otherwise(F.array_join(left, "\n"))

    hashes = F.transform(lines, lambda line: F.xxhash64(normal_line(line)))
    removed = let(hashes, lambda h: let(F.array_intersect(h, barred), lambda found: cleaned(h, found)))
    return F.when(barred.isNull() | text.isNull(), text).otherwise(removed)


def remove_frequent_lines(
    documents: DataFrame,
    max_texts: int = 10,
    max_share: float = 0.02,
    text: str = "text",
    host: str = "source",
    out: str = "clean_text",
) -> DataFrame:
    """Add ``out``: each whole text without the frequent lines of its host.

    A host has few frequent lines, as each takes up a share of its texts, so they
    travel to the texts as one array per host.
    """
    frequent = frequent_lines(documents, max_texts, max_share, text, host)
    barred = stored(
        frequent.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line").alias("_barred")), "frequent-lines"
    )
    return (
        documents.withColumn("_host", _host_key(host))
        .join(bounded_broadcast(barred), "_host", "left")
        .withColumn(out, _without_lines(F.col(text), F.col("_barred")))
        .drop("_host", "_barred")
    )


def judge_documents(
    documents: DataFrame,
    max_texts: int = 10,
    min_share_left: float = 0.3,
    doc: str = "doc_id",
    text: str = "text",
    host: str = "source",
    max_share: float = 0.02,
) -> DataFrame:
    """Measures of every document, its text without frequent lines, the base verdict and whether it is kept.

    ``base_failed``: under 50 words, or over half of them in repeated word runs.
    Otherwise a document is kept if ``clean_text`` has at least ``min_share_left`` of
    its words.
    """
    named = documents.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"), F.col(host).alias("host"))
    cleaned = remove_frequent_lines(named, max_texts, max_share, host="host")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    words_left = F.size(words(F.col("clean_text")))
    return (
        text_measures(cleaned, further=("clean_text",))
        .withColumn("n_frequent_words", (F.col("n_words") - words_left).cast("bigint"))
        .withColumn("base_failed", base_failed)
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("n_words") - F.col("n_frequent_words") >= min_share_left * F.col("n_words")),
        )
    )
