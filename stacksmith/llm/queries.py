"""The text operators as queries over a folder of Parquet tables.

Each function takes ``(spark, folder)`` and judges every row of its whole table.
Tokenizer files lie in the folder that the environment variable ``TOKENIZER_DIR``
names, unless another is given; executors read them from the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacksmith.llm import circulant_minhash, decontaminate, grades, line_rules, near_duplicates, packing, secrets, shards, token_counts
from stacksmith.llm.url_templates import Rule, judge_urls, mostly_symbols
from stacksmith.sources.tables import read_table

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with the training sequence and offset where each is placed."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.drop("ids")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words."""
    documents, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontaminate.judge_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        decontaminate.items_digest(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by fixed patterns and learned formats."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def token_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, a digest of its cleaned text, and whether the quality rules keep it."""
    judged = line_rules.judge_documents(read_table(spark, folder, "documents"))
    return judged.withColumn("clean_sha256", F.sha2("clean_text", 256)).drop("clean_text")


def graded_documents(documents: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """At most ``sample`` labelled documents with their grade, in hashed order of their ids.

    The labels are sampled before they meet the texts, so they are few enough to
    send to every task and no text is shuffled.
    """
    graded = grades.combined_grade(labels).filter("grade IS NOT NULL")
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from the labelled ones."""
    documents = read_table(spark, folder, "documents")
    model = grades.fit_grades(graded_documents(documents, read_table(spark, folder, "labels")))
    return grades.grade_documents(documents, model)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of equal row counts that keep equal texts together."""
    return shards.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url may be crawled; path templates learn from the rules and from pages full of symbols."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES, bad=mostly_symbols(F.col("html")))


def minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates by two-word shingles that each document belongs to, and which one stays."""
    groups = circulant_minhash.group_near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
