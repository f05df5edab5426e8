"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, documents, folder)`` and returns the documents that go
on, in the same columns; the last returns the packed sequences.  ``run`` writes
every stage's result before the next one reads it, so a failed stage can be
repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stacksmith.llm import decontaminate, grades, near_duplicates, packing, secrets
from stacksmith.llm.expressions import small, stored
from stacksmith.llm.queries import graded_documents, tokenizer_file
from stacksmith.sources.tables import read_table


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are unlikely to have the best grade: low quality or toxic ones."""
    model = grades.fit_grades(graded_documents(documents, read_table(spark, folder, "labels")))
    return grades.select_documents(documents, model)


def _keyed(documents: DataFrame) -> tuple[DataFrame, str]:
    """The documents and the column that tells them apart: where ids repeat, each text under an id is a document."""
    if documents.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return documents, "doc_id"
    return documents.withColumn("_key", F.xxhash64("doc_id", "text")), "_key"


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.

    Where ids repeat, each different text under an id is a document of its own.
    """
    keyed, key = _keyed(documents)
    groups = stored(near_duplicates.group_near_duplicates(keyed, doc=key), "groups")
    if key == "doc_id":
        others = groups.filter("doc_id <> component_id").select("doc_id")
        return documents.join(small(others, row_bytes=16), "doc_id", "left_anti")
    named = groups.select(F.col("doc_id").alias("_key"), "component_id").join(keyed.select("_key", "doc_id"), "_key")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first")).select("first._key")
    kept = keyed.join(small(stored(first, "first-texts"), row_bytes=16), "_key", "left_semi")
    return kept.dropDuplicates(["_key"]).drop("_key")


def drop_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; other texts under their ids stay."""
    keyed, key = _keyed(documents)
    found = decontaminate.find_leaks(keyed, read_table(spark, folder, "benchmark"), doc=key)
    leaks = stored(found.select(F.col("doc_id").alias(key)).distinct(), "leaks")
    return keyed.join(small(leaks, row_bytes=16), key, "left_anti").select(documents.columns)


def redact_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside texts; every document stays."""
    redacted = secrets.redact_documents(documents)
    if "n_chars" not in documents.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
