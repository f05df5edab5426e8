"""Exact Jaccard join of word-shingle sets, and the classes it links.

A size-aware heavy-light join.  Two texts link when they share at least 80 % of the
different five-word shingles that either has.

*Equal sets* are one node from the start, so copies never meet as pairs.

*Small sets* list their subsets: two sets link exactly if they share a subset as
large as their required overlap, so sets with a common subset are linked to the
smallest of them without being compared.  Up to which size this is cheaper than
scanning follows from the sizes and the measured length of the lists.

*Large sets* scan inverted lists.  Each set enters the lists of its first shingles
only, in one order for all sets, with shingles of many texts last; linked sets have
a list in common.  In short lists the common shingles of every pair are counted,
and a pair that has too few to reach the overlap is dropped.  In the long lists of
frequent shingles every set is linked to one leader instead.

*Sketches* drop most pairs that merely share a passage.  A sketch holds the parities of
the set's shingles over about as many cells as it has shingles.  Two sketches differ in
no more cells than the sets differ in shingles, so no link is lost.

What is left forms families, whose sets are then compared (see ``set_links``).  Only
real links leave this step.

Frequent shingles are found by counting hash cells over all texts.  Passages that only
some dozens of texts share vanish in those counts, yet pairs in their lists would grow with the
square of the data.  So shingles are also counted one by one over every sixteenth text.
Both decide only which shingles of a set come last, and so the cost: any order finds all
links.  The flags of the cells and at most ``COMMON_MOST`` shingles are sent to all tasks.

Defined cases: NULL or empty texts have no shingles and link with nothing; texts of
fewer than five words are one shingle; repeated rows are copies.  Sets and shingles
are identified by 64-bit hashes.  Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import map_texts, small, stored
from stacksmith.llm.set_links import family_links, name_groups, signature
from stacksmith.llm.text_hash import chunks, mix, shingle_sets

SHINGLE = 5
CELL_BITS = 16
SMALL_MOST = 14  # larger sets have too many subsets to list
COMMON_SHARE = 16  # one text in so many shows which shingles are common
COMMON_TEXTS = 3  # of those texts, so many have a common shingle
COMMON_MOST = 1_000_000


def overlap(a: int, b: int) -> int:
    """Shared shingles that sets of ``a`` and ``b`` need: 100 * shared >= 80 * union."""
    return -(-4 * (a + b) // 9)


def least_partner(n: int) -> int:
    """Size of the smallest set that can link with one of ``n``."""
    return -(-4 * n // 5)


def prefix_length(n: int) -> int:
    """First shingles of which a linked set must share at least one."""
    return n - least_partner(n) + 1


def subset_sizes(n: int) -> set[int]:
    """The overlaps that a set of ``n`` needs with its possible partners."""
    return {overlap(n, m) for m in range(least_partner(n), 5 * n // 4 + 1)}


def _signed(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.int64)


def sketch(grams: np.ndarray) -> list[int]:
    """Parities of a set's shingles in 64-bit words, whose number is a power of two."""
    cells = 64 << max(0, (len(grams) - 1) // 64).bit_length()
    odd = np.bincount((grams & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64).tolist()


def sketch_distance(one: Column, other: Column) -> Column:
    """Cells in which two sketches differ; the longer one may have twice the words, and is folded."""
    words = F.least(F.size(one), F.size(other))

    def differing(i: Column) -> Column:
        beyond = [F.coalesce(F.get(s, i + words), F.lit(0).cast("bigint")) for s in (one, other)]
        return F.bit_count(F.get(one, i).bitwiseXOR(F.get(other, i)).bitwiseXOR(beyond[0]).bitwiseXOR(beyond[1]))

    return F.aggregate(F.sequence(F.lit(0), words - 1), F.lit(0), lambda total, i: total + differing(i))


def _summaries(documents: DataFrame, doc: str, text: str) -> DataFrame:
    """Rows (doc_id, n, node, sketch) per text and, with ``cell`` set, partial shingle counts per hash cell."""
    id_type = documents.schema[doc].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, dtype=np.int64)
        ids = None
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for _, run in chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(run, SHINGLE)
                sizes += map(len, sets)
                nodes += [signature(s) if len(s) else None for s in sets]
                sketches += [sketch(s) if len(s) else None for s in sets]
                every = np.concatenate(sets)
                cells += np.bincount((every >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
            ids = batch.column(0)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(ids), pa.int32()),
                 pa.array(sketches, pa.list_(pa.int64()))],
                ["doc_id", "n", "node", "cell", "sketch"],
            )
        if ids is not None:
            used = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(used), ids.type), pa.array(cells[used]), pa.nulls(len(used), pa.int64()),
                 pa.array(used.astype(np.int32)), pa.nulls(len(used), pa.list_(pa.int64()))],
                ["doc_id", "n", "node", "cell", "sketch"],
            )

    schema = f"doc_id {id_type}, n bigint, node bigint, cell int, sketch array<bigint>"
    return map_texts(documents.select(doc, text), summarise, schema)


def _frequent_cells(counts: np.ndarray, margin: int = 50) -> np.ndarray:
    """Cells with more shingles than chance explains: each holds a shingle of many texts."""
    mean = counts.mean()
    return counts > mean + 8 * np.sqrt(mean) + margin


def common_shingles(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted hashes of shingles that dozens of different texts or more have."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in chunks(batch.column(0).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(shingle_sets(run, SHINGLE))))], ["gram"])

    some = documents.select(text).filter(F.pmod(F.xxhash64(text), F.lit(COMMON_SHARE)) == 0).distinct()
    counts = map_texts(some, grams, "gram bigint").groupBy("gram").count().filter(F.col("count") >= COMMON_TEXTS)
    found = counts.orderBy(F.desc("count"), "gram").limit(COMMON_MOST).select("gram").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def size_boundary(counts: np.ndarray, frequent: np.ndarray, compare_cost: float = 8.0) -> int:
    """Up to which size listing subsets costs less than scanning lists.

    The mean length of the lists follows from how unevenly the shingles fill the
    cells.  Scanning costs that and a comparison for each shingle of the prefix.
    """
    rest = counts[~frequent]
    uneven = (rest.astype(float) ** 2).sum() / max(1, rest.sum()) - rest.mean() if len(rest) else 0.0
    scan = compare_cost + max(1.0, uneven)
    cheap = 0
    while cheap < SMALL_MOST and sum(comb(cheap + 1, c) for c in subset_sizes(cheap + 1)) <= scan * prefix_length(cheap + 1):
        cheap += 1
    return cheap


def _postings(documents: DataFrame, text: str, frequent: np.ndarray, common: np.ndarray, boundary: int) -> DataFrame:
    """Rows (key, node, n, kind) of every text: list entries, and subsets of small sets.

    ``kind`` is 0 in the list of a rare shingle, -1 in that of a frequent one, and
    a subset's size otherwise.
    """

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in chunks(batch.column(0).to_pylist()):
                keys, nodes, sizes, kinds = [], [], [], []

                def add(key: np.ndarray, node: int, n: int, kind: np.ndarray) -> None:
                    keys.append(key)
                    nodes.append(np.full(len(key), node))
                    sizes.append(np.full(len(key), n, dtype=np.int32))
                    kinds.append(kind.astype(np.int8))

                for grams in shingle_sets(run, SHINGLE):
                    n = len(grams)
                    if not n:
                        continue
                    node = signature(grams)
                    if n <= boundary:
                        for size in subset_sizes(n):
                            some = np.array([np.bitwise_xor.reduce(c) for c in combinations(grams, size)], dtype=np.uint64)
                            add(mix(some + np.uint64(size)), node, n, np.full(len(some), size))
                    if 5 * n >= 4 * (boundary + 1):
                        late = frequent[(grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)] | _among(grams, common)
                        first = np.argsort(late, kind="stable")[: prefix_length(n)]
                        add(grams[first], node, n, -late[first].astype(np.int8))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(_signed(np.concatenate(keys))), pa.array(np.concatenate(nodes)),
                         pa.array(np.concatenate(sizes)), pa.array(np.concatenate(kinds))],
                        ["key", "node", "n", "kind"],
                    )

    return map_texts(documents.select(text), post, "key bigint, node bigint, n int, kind tinyint")


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, na, b, nb, shared) of one partition's short lists, and subset links with ``shared`` NULL."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    key, node, n, kind = (np.concatenate([b.column(i).to_numpy() for b in parts]) for i in range(4))
    del parts
    order = np.lexsort((node, n, key, kind))
    key, node, n, kind = key[order], node[order], n[order], kind[order]
    same_list = (key[1:] == key[:-1]) & (kind[1:] == kind[:-1])
    new = np.concatenate(([True], ~(same_list & (node[1:] == node[:-1]))))  # copies post the same rows
    key, node, n, kind = key[new], node[new], n[new], kind[new]
    starts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (kind[1:] != kind[:-1]))))
    place = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    found = []
    subsets = np.flatnonzero((kind > 0) & (place > 0))
    smallest = subsets - place[subsets]
    linked = 4 * (n[smallest].astype(np.int64) + n[subsets]) <= 9 * kind[subsets].astype(np.int64)
    found.append((smallest[linked], subsets[linked], True))
    # Neighbours at distance 1, 2, ... of the same list, ordered by size.
    back, later = 1, np.flatnonzero((kind == 0) & (place > 0))
    while len(later):
        earlier = later - back
        close = 5 * n[earlier].astype(np.int64) >= 4 * n[later].astype(np.int64)
        found.append((earlier[close], later[close], False))
        later = later[close]  # sizes fall further away, so none beyond can link either
        back += 1
        later = later[place[later] >= back]
    for sure in (True, False):
        a = np.concatenate([x for x, _, s in found if s == sure] or [np.empty(0, np.int64)])
        b = np.concatenate([y for _, y, s in found if s == sure] or [np.empty(0, np.int64)])
        for low in range(0, len(a), 200_000):
            x, y = a[low : low + 200_000], b[low : low + 200_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[x]), pa.array(n[x]), pa.array(node[y]), pa.array(n[y]),
                 pa.array(np.ones(len(x), np.int32), mask=np.full(len(x), sure))],
                ["a", "na", "b", "nb", "shared"],
            )


def _close(pairs: DataFrame, summaries: DataFrame) -> DataFrame:
    """The pairs (a, b, na, nb) whose sketches differ no more than those of linked sets can."""
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    known = summaries.filter("node IS NOT NULL").select("node", "sketch")
    known = known.join(small(nodes, row_bytes=8), "node", "left_semi").dropDuplicates(["node"])
    both = pairs.join(known.select(F.col("node").alias("a"), F.col("sketch").alias("one")), "a").join(
        known.select(F.col("node").alias("b"), F.col("sketch").alias("other")), "b"
    )
    return both.filter(9 * sketch_distance(F.col("one"), F.col("other")) <= F.col("na") + F.col("nb")).select("a", "b")


def _candidates(postings: DataFrame, summaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sure links of small sets, and further pairs (a, b) that may link."""
    parts = max(int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")), postings.count() // 1_000_000 + 1)
    short = postings.filter("kind >= 0").repartition(parts, "key")
    pairs = stored(
        short.mapInArrow(_list_pairs, "a bigint, na int, b bigint, nb int, shared int")
        .groupBy("a", "na", "b", "nb").agg(F.sum("shared").alias("shared"), F.max(F.col("shared").isNull()).alias("sure")),
        "pairs",
    )
    # Beyond the shingles counted, a pair can share no more than what follows the prefix of either set.
    required = F.ceil(4 * (F.col("na") + F.col("nb")) / 9)
    beyond = F.greatest(F.ceil(0.8 * F.col("na") - 1e-6), F.ceil(0.8 * F.col("nb") - 1e-6)) - 1
    likely = pairs.filter(~F.col("sure") & (F.col("shared") + beyond >= required)).select("a", "b", "na", "nb")

    long = postings.filter("kind < 0").select("key", "node")
    leaders = stored(
        long.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("last")).filter("a <> last").drop("last"),
        "leaders",
    )
    led = long.join(small(leaders, row_bytes=24), "key").filter("a <> node").select("a", F.col("node").alias("b")).distinct()
    return pairs.filter("sure").select("a", "b"), _close(likely, summaries).unionByName(led)


def group_near_duplicates(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least id among all texts reachable by links."""
    summaries = stored(_summaries(documents, doc, text), "shingle-summaries")
    counts = np.zeros(1 << CELL_BITS, dtype=np.int64)
    cells = summaries.filter("cell IS NOT NULL").groupBy("cell").agg(F.sum("n").alias("n"))
    for row in cells.collect():  # at most one row per cell, whatever the input's size
        counts[row["cell"]] = row["n"]
    frequent = _frequent_cells(counts)
    members = summaries.filter("cell IS NULL").select("doc_id", "n", "node")
    common = common_shingles(documents, text)
    postings = stored(_postings(documents, text, frequent, common, size_boundary(counts, frequent)), "postings")
    sure, candidates = _candidates(postings, summaries)
    return name_groups(members, sure.unionByName(family_links(documents, members, candidates, SHINGLE, doc, text)))
