"""Stages from raw documents to training sequences."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

from corpus_pipeline import STAGES, drop_leaks, drop_near_duplicates, run


def test_texts_that_share_an_id_are_judged_apart(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(1, text("a")), (2, text("a")), (2, text("b")), (3, text("c")), (3, text("d")), (3, text("d")), (4, text("e"))]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, kept)) == [(1, text("a")), (2, text("b")), (3, text("c")), (3, text("d")), (4, text("e"))]


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_corpus():
    """Good texts, toxic ones, near copies, one leaked passage and one made-up credential."""
    draw = random.Random(9)
    words = [f"w{k}" for k in range(2000)]
    good = [" ".join(draw.choices(words, k=60)) for _ in range(300)]
    passage = " ".join(draw.choices(words, k=15))
    rows = list(enumerate(good)) + [(1000 + k, " ".join(draw.choices(words, k=50) + ["vile"] * 8)) for k in range(150)]
    rows += [(2000, good[5] + " end"), (2001, f"{good[6][:200]} {passage} {good[7][:200]}"), (2002, good[8][:90] + " password: hunter2hunter2 " + good[9][:90])]
    return rows, passage


def test_all_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rows, passage = made_up_corpus()
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(1000 <= i < 2000)) for i, _ in rows if i < 2000]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    folder, texts = str(tmp_path), dict(rows)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    want = [
        {i for i in texts if not 1000 <= i < 2000}, {i for i in texts if i < 1000 or i in (2001, 2002)},
        {*range(300), 2002}, {*range(300), 2002},
    ]
    for (name, stage), ids in zip(STAGES, want):
        documents = stage(spark, documents, folder)
        assert documents.columns == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
        assert {r.doc_id for r in documents.select("doc_id").collect()} == ids, name
    cleaned = {r.doc_id: r for r in documents.collect()}
    assert "hunter2" not in cleaned[2002].text and cleaned[2002].n_chars == len(cleaned[2002].text) and cleaned[3].text == texts[3]
    lengths = defaultdict(int)
    for r in run(spark, folder).collect():
        lengths[r.sequence_id] += len(r.ids)
        ids.discard(r.doc_id)
    assert not ids and max(lengths.values()) <= 4096


def test_leaks_leave_other_texts_of_an_id(spark, tmp_path):
    passage = " ".join(f"p{k}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"so {passage} it ends"), (1, "clean text"), (2, "other"), (2, None)]
    kept = drop_leaks(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path)).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows[1:], key=str)
