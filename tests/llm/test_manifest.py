"""The hash tree against one built in plain Python."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from stacksmith.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf int, tree string, place string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root above ``nodes``, and for each of them the siblings on its path."""
    beside, where, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, at in enumerate(where):
            first = at // 8 * 8
            beside[i] += [x for j, x in enumerate(level[first : first + 8], first) if j != at]
            where[i] = at // 8
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], beside


def expected(rows):
    """(doc_id, leaf, subroot, root, hash of all siblings) of every row."""
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        own = sorted(((r[0] is not None, r[0] or 0, leaf_of(r)) for r in rows if r[2] == lang))
        trees.append((own, *climb([leaf for *_, leaf in own])))
    root, above = climb([subroot for _, subroot, _ in trees])
    return [
        (doc if known else None, leaf, subroot, root, digest(*siblings, *upper))
        for (own, subroot, beside), upper in zip(trees, above)
        for (known, doc, leaf), siblings in zip(own, beside)
    ]


def table(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", "y") for r in rows], SCHEMA)


ROWS = [(i * 3, f"src{i % 5}", "en", i, f"Text {i}") for i in range(530)]  # 67 blocks of eight in the largest tree
ROWS += [(i, None, None, None, None) for i in range(9)] + [(2**60 + i, "s", "é", 1, "") for i in range(65)]
ROWS += [(7, "s", "one", 1, "x" * 100_000)] + [(5, "s", f"l{k}", 1, "t") for k in range(8)]
ROWS += [(None, "s", "de", 1, "no id"), (4, "s", "de", 1, "twice"), (4, "s", "de", 1, "twice"), (4, "s", "de", 1, "other")]


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest(spark, levels):
    found = manifest.build_manifest(table(spark, ROWS), levels=levels)
    siblings = F.sha2(F.replace(F.array_join("proof", ""), F.lit("|"), F.lit("")), 256)
    rows = found.select("doc_id", "leaf", "subroot", "root", siblings, manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    order = lambda r: (r[1], r[4])
    assert sorted((tuple(r[:5]) for r in rows), key=order) == sorted(expected(ROWS), key=order)
    assert all(r[5] == r.root for r in rows)


def test_changed_copies_are_found(spark):
    changed = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    checked = manifest.check_copies(table(spark, ROWS[:40]).withColumn("received_text", changed)).collect()
    assert {r.doc_id for r in checked if not r.verified} == {r[0] for r in ROWS[:40] if r[0] % 2 == 0}


def test_no_documents_and_a_single_one(spark):
    assert manifest.build_manifest(table(spark, [])).isEmpty()
    (only,) = manifest.build_manifest(table(spark, ROWS[:1])).collect()
    assert only.leaf == only.subroot == only.root == leaf_of(ROWS[0]) and only.proof == []
