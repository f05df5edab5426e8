"""Exact links between sets of word shingles, among texts that are known to be candidates.

Candidates form families.  A family is dealt into blocks, and the sets of a block are
compared with each other.  Then the set with the most links of every block meets those of
the family's other blocks, which joins most of a large family into one component.  Only
the sets outside that component are still compared with the whole family, so no link
between two components is missed, and a family of near copies is not compared in all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.components import connected
from stacksmith.llm.expressions import map_texts, small, stored
from stacksmith.llm.text_hash import chunks, mix, shingle_sets

BLOCK = 1000  # sets compared at once
LINKS = "a bigint, b bigint"


def signature(grams: np.ndarray) -> int:
    """One 63-bit number for a set."""
    total = np.array([np.bitwise_xor.reduce(grams) + np.uint64(len(grams))], dtype=np.uint64)
    return int(mix(total)[0] >> np.uint64(1))


def _linked_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None) -> tuple[np.ndarray, np.ndarray]:
    """Places of all linked pairs among ``sets``, or between them and ``others``."""
    every = sets + (others or [])
    sizes = np.array([len(s) for s in every])
    grams, column, seen = np.unique(np.concatenate(every), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(every)), sizes)
    shared = seen > 1  # a shingle of one set alone adds nothing
    place = np.cumsum(shared) - 1
    row, column = row[shared[column]], place[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    first = len(sets)
    common = np.zeros((first, len(every) if others is None else len(others)), dtype=np.float32)
    for low in range(0, int(shared.sum()), 2048):
        a, b = np.searchsorted(column, (low, low + 2048))
        panel = np.zeros((len(every), 2048), dtype=np.float32)
        panel[row[a:b], column[a:b] - low] = 1
        common += panel[:first] @ (panel if others is None else panel[first:]).T
    right = sizes if others is None else sizes[first:]
    linked = 180 * common >= 80 * (sizes[:first, None] + right[None, :])
    if others is None:
        linked &= np.tri(first, k=-1, dtype=bool)
    return np.nonzero(linked)


def _forest(links: pd.DataFrame) -> pd.DataFrame:
    """As many of the links as connect the same nodes."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept = []
    for a, b in zip(links["a"].tolist(), links["b"].tolist()):
        x, y = find(a), find(b)
        root[x] = y
        kept.append(x != y)
    return links[np.array(kept, dtype=bool)]


def _sets(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(g, dtype=np.uint64) for g in rows["grams"]]


def _gathered(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    none = np.empty(0, np.int64)
    return pd.DataFrame({side: np.concatenate([none, *(p[i] for p in parts)]) for i, side in enumerate("ab")})


def _within(rows: pd.DataFrame) -> pd.DataFrame:
    """Links inside each block of a task, and the block's set with the most links, as a link to itself."""
    links, hubs = [], []
    for _, block in rows.groupby(["family", "block"], sort=False):
        nodes = block["node"].to_numpy()
        x, y = _linked_pairs(_sets(block), None) if len(nodes) > 1 else (np.empty(0, np.int64),) * 2
        links.append((nodes[x], nodes[y]))
        hub = np.bincount(np.concatenate([x, y]), minlength=len(nodes)).argmax()
        if block["blocks"].iat[0] > 1:
            hubs.append((nodes[[hub]],) * 2)
    return pd.concat([_forest(_gathered(links)), _gathered(hubs)])


def _across(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets on the two sides of a task."""
    left, right = rows[rows["side"] == 1], rows[rows["side"] == 2]
    if not len(left) or not len(right):
        return _gathered([])
    x, y = _linked_pairs(_sets(left), _sets(right))
    links = _gathered([(left["node"].to_numpy()[x], right["node"].to_numpy()[y])])
    return _forest(links[links["a"] != links["b"]])


def _part(parts: Column) -> Column:
    """Which of ``parts`` a node belongs to."""
    return F.pmod(F.xxhash64("node"), parts).cast("int")


def _meet(some: DataFrame, others: DataFrame) -> DataFrame:
    """Links between ``some`` and ``others`` of each family, compared part by part.

    Both have ``family, node, grams`` and the numbers of parts ``some_parts`` and ``other_parts``.
    Every row goes to one task per part of the other side.
    """
    def side(rows: DataFrame, number: int, own: str, other: str) -> DataFrame:
        parts = F.explode(F.sequence(F.lit(0), F.col(other).cast("int") - 1)).alias(other)
        return rows.select("family", "node", "grams", F.lit(number).alias("side"), _part(F.col(own)).alias(own), parts)

    columns = ["family", "some_parts", "other_parts", "side", "node", "grams"]
    both = side(some, 1, "some_parts", "other_parts").select(columns).unionByName(
        side(others, 2, "other_parts", "some_parts").select(columns)
    )
    return both.groupBy("family", "some_parts", "other_parts").applyInPandas(_across, LINKS)


def _between_blocks(sets: DataFrame, links: DataFrame) -> DataFrame:
    """All further links in families of several blocks, given those inside the blocks."""
    large = sets.filter("blocks > 1")
    parts = lambda column: F.ceil(F.count(F.lit(1)) / BLOCK).alias(column)
    hubs = large.join(small(links.filter("a = b").select(F.col("a").alias("node")), row_bytes=8), "node", "left_semi")
    counts = hubs.groupBy("family").agg(parts("some_parts"), parts("other_parts"))
    hubs = hubs.join(small(stored(counts, "hub-counts"), row_bytes=24), "family")
    joined = stored(_meet(hubs, hubs), "hub-links")

    found = connected(links.unionByName(joined))
    nodes = large.select("family", "node").join(found, "node", "left").select(
        "family", "node", F.coalesce("component", "node").alias("component")
    )
    nodes = stored(nodes, "large-families")
    sizes = nodes.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    core = sizes.groupBy("family").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).select(
        "family", F.col("most.component").alias("core"), F.ceil((F.col("n") - F.col("most.n")) / BLOCK).alias("some_parts"),
        F.ceil(F.col("n") / BLOCK).alias("other_parts"),
    )
    core = small(stored(core.filter("some_parts > 0"), "cores"), row_bytes=32)
    outside = nodes.join(core, "family").filter("component <> core").select("node")
    whole = large.join(core, "family")
    return joined.unionByName(_meet(whole.join(small(stored(outside, "outside"), row_bytes=8), "node", "left_semi"), whole))


def family_links(
    documents: DataFrame, members: DataFrame, candidates: DataFrame, shingle: int, doc: str, text: str
) -> DataFrame:
    """The real links (a, b) among the families that ``candidates`` (a, b) form, as many as connect the same sets.

    ``members`` has ``doc_id`` and ``node``, the signature of each document's set of
    runs of ``shingle`` words.  Sets are linked if they share at least 80 % of their union.
    """
    families = connected(candidates).select("node", F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    one_text = members.filter("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    sized = families.join(small(stored(sizes, "family-sizes"), row_bytes=16), "family")
    wanted = stored(sized.join(one_text, "node").select("node", "family", "blocks", "doc_id"), "families")
    tasks = max(1, wanted.count() // BLOCK)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, texts = batch.column(0).to_pylist(), batch.column(3).to_pylist()
            for low, run in chunks(texts):
                sets = shingle_sets(run, shingle)
                # A repeated id may bring other texts along; only the wanted set counts.
                right = [i for i, s in enumerate(sets) if len(s) and signature(s) == nodes[low + i]]
                at = pa.array([low + i for i in right], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).take(at) for i in range(3)] + [pa.array([sets[i].tobytes() for i in right], pa.binary())],
                    ["node", "family", "blocks", "grams"],
                )

    texts = documents.select(F.col(doc).alias("doc_id"), F.col(text).alias("text"))
    sets = (
        map_texts(
            texts.join(small(wanted, row_bytes=48), "doc_id").select("node", "family", "blocks", "text"),
            grams, "node bigint, family bigint, blocks int, grams binary",
        )
        .dropDuplicates(["node"])
    )
    several = not wanted.filter("blocks > 1").isEmpty()
    if several:
        sets = stored(sets, "family-sets")  # read again for the links between blocks
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", "block"))
    blocks = sets.withColumn("block", _part(F.col("blocks").cast("bigint"))).withColumn("task", task)
    links = blocks.groupBy("task").applyInPandas(_within, LINKS)
    if several:
        links = stored(links, "block-links")
        links = links.unionByName(_between_blocks(sets, links))
    return links.filter("a <> b")


def name_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for all ``members`` (doc_id, n, node).

    A group holds the documents of all sets that ``links`` connect, and is named by its
    least id.  Documents without shingles are groups of their own.
    """
    linked = connected(links)
    named = members.join(small(linked, row_bytes=16), "node", "left").withColumn("group", F.coalesce("component", "node"))
    several = named.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size"))
    first = stored(several.filter("size > 1").select("group", "first"), "groups")
    return named.join(small(first, row_bytes=16), "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("first", "doc_id").alias("component_id")
    )
