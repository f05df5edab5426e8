"""A hash tree over a table of documents, with a proof for every document.

The documents of each language, in order of their ids, are the leaves of a tree in
which every eight neighbours are hashed into one node; the languages' roots are the
leaves of one more such tree.  Whoever holds the last root can check a single document
with its proof, without the other documents.

The upper levels are built by a butterfly exchange.  Each block of leaves hashes its
own part of the tree.  Then aligned groups of eight blocks swap their nodes, round by
round over ever larger subtrees, and every block hashes the common ancestor for itself.
After the last round each block knows all nodes beside its path, so nothing has to be
handed down again.  A round shuffles at most one row per block and lane.

Defined cases: a NULL value is hashed as such and differs from an empty one; NULL
languages and ids come first; rows with equal ids are ordered by their hashes; a single
document is its own root; an empty table has an empty manifest.  Columns that are not
named are not read.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import stored
from stacksmith.operators.keys import assign_ids
from stacksmith.operators.link import bounded_broadcast

FANOUT = 8
BLOCK_LEVELS = 4  # a block holds 8 ** 4 leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
OWN = "|"  # where a node's own hash belongs between those of its siblings


def row_hash(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows are written alike."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    written = [
        F.when(v.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values
    ]
    return F.sha2(F.concat(*written), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hash and the siblings along its path."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(OWN), node), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _siblings(nodes: list[str]) -> list[str]:
    """For each node the others of its run, with ``OWN`` in its place."""
    found = []
    for i in range(len(nodes)):
        first = i - i % FANOUT
        found.append("".join(nodes[first:i]) + OWN + "".join(nodes[i + 1 : first + FANOUT]))
    return found


def _grow(leaves: pa.Table, levels: int) -> tuple[str, list[list[str]]]:
    """A block's node above its sorted leaves, and the siblings at each level below it.

    The only block of a tree ends at its root; any other has all ``levels``, so that
    its node stands as high as those of the other blocks.
    """
    nodes, beside = leaves.column("leaf").to_pylist(), []
    alone = leaves.column("width")[0].as_py() == 1
    while len(nodes) > 1 if alone else len(beside) < levels:
        beside.append(_siblings(nodes))
        nodes = _parents(nodes)
    return nodes[0], beside


def exchange(nodes: DataFrame, widest: int) -> DataFrame:
    """``tree, place, root, path`` from the nodes (tree, place, node, width) of trees of up to ``widest`` nodes.

    ``width`` is the number of nodes in the tree.  Round by round, the nodes below eight
    neighbouring ancestors form lanes: one node of each of the eight per lane.  A lane's
    nodes learn each other's ancestors.  An incomplete last subtree has fewer nodes than
    lanes, so each of them serves several.
    """
    state = nodes.select("tree", "place", "node", "width", F.array().cast("array<string>").alias("path"))
    span = 1  # nodes below one ancestor
    while span < widest:
        subtree, inside = F.floor(F.col("place") / span), F.col("place") % span
        members = F.least(F.lit(span), F.col("width") - subtree * span)
        step = F.when(F.col("width") > span, members).otherwise(span)  # a finished tree only passes through
        lanes = state.select("*", subtree.alias("subtree"), F.explode(F.sequence(inside, F.lit(span - 1), step)).alias("lane"))
        own = F.when(inside == F.col("lane"), F.struct("place", "width", "path"))
        met = (
            lanes.groupBy("tree", F.floor(F.col("subtree") / FANOUT).alias("parent"), "lane")
            .agg(F.sort_array(F.collect_list(F.struct("subtree", "node", own.alias("own")))).alias("group"))
            .select("tree", "parent", F.col("group.node").alias("nodes"), F.explode("group").alias("one"))
            .filter("one.own IS NOT NULL")
        )
        before = (F.col("one.subtree") - F.col("parent") * FANOUT).cast("int")
        beside = F.concat(
            F.array_join(F.slice("nodes", F.lit(1), before), ""), F.lit(OWN),
            F.array_join(F.slice("nodes", before + 2, F.lit(FANOUT)), ""),
        )
        going = F.col("one.own.width") > span
        state = met.select(
            "tree", "one.own.place",
            F.when(going, F.sha2(F.array_join("nodes", ""), 256)).otherwise(F.col("one.node")).alias("node"),
            "one.own.width",
            F.when(going, F.concat("one.own.path", F.array(beside))).otherwise(F.col("one.own.path")).alias("path"),
        )
        span *= FANOUT
    return state.select("tree", "place", F.col("node").alias("root"), "path")


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    received: Column | None = None,
    levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per document: ``doc_id, lang, leaf, received, subroot, root, proof``.

    ``proof`` has a string for every level up to the root: the hashes of the siblings
    from left to right, with ``|`` where the path's own hash belongs.  ``received`` is the
    hash of another copy of the row, by default the leaf itself; it is only passed on.
    """
    size = FANOUT**levels
    leaf = row_hash(fields)
    hashed = stored(
        documents.select(
            F.col(key).alias("doc_id"), F.col(group).alias("lang"), leaf.alias("leaf"),
            (leaf if received is None else received).alias("received"),
        ),
        "leaves",
    )
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf"), F.col("received")]
    numbered = assign_ids(hashed, order, start=0, out="n")
    trees = stored(numbered.groupBy("lang").agg(F.min("n").alias("tree"), F.count(F.lit(1)).alias("leaves")), "trees")
    known = trees.select(F.col("lang").alias("of"), "tree", F.ceil(F.col("leaves") / size).alias("width"))
    leaves = numbered.join(bounded_broadcast(known), F.col("lang").eqNullSafe(F.col("of"))).select(
        "doc_id", "lang", "leaf", "received", "tree", "width", F.floor((F.col("n") - F.col("tree")) / size).alias("place"), "n"
    )

    def top(block: pa.Table) -> pa.Table:
        node, _ = _grow(block.sort_by("n"), levels)
        return block.slice(0, 1).select(["tree", "place", "width"]).append_column("node", pa.array([node]))

    tops = leaves.select("tree", "place", "width", "leaf", "n").groupBy("tree", "place").applyInArrow(
        top, "tree bigint, place bigint, width bigint, node string"
    )
    widest, languages = trees.agg(F.max(F.ceil(F.col("leaves") / size)), F.count(F.lit(1))).first()
    paths = stored(exchange(tops, widest or 1), "paths")
    roots = assign_ids(paths.filter("place = 0").select("tree", F.col("root").alias("node")), ["tree"], start=0, out="place")
    above = exchange(roots.select(F.lit(0).alias("tree"), "place", "node", F.lit(languages).alias("width")), languages)
    above = roots.select("place", F.col("tree").alias("of")).join(above.drop("tree"), "place")
    above = above.select("of", F.col("root").alias("last"), F.col("path").alias("upper"))
    paths = paths.join(bounded_broadcast(stored(above, "upper-paths")), F.col("tree") == F.col("of")).select(
        "tree", "place", F.col("root").alias("subroot"), F.col("last").alias("root"), F.concat("path", "upper").alias("path")
    )

    def prove(block: pa.Table, path: pa.Table) -> pa.Table:
        block = block.sort_by("n")
        _, beside = _grow(block, levels)
        upper = path.column("path")[0].as_py()
        proofs = [[level[i // FANOUT**k] for k, level in enumerate(beside)] + upper for i in range(block.num_rows)]
        same = path.select(["subroot", "root"]).take(pa.array(np.zeros(block.num_rows, np.int64)))
        found = block.select(["doc_id", "lang", "leaf", "received"])
        for name in same.column_names:
            found = found.append_column(name, same.column(name))
        return found.append_column("proof", pa.array(proofs, pa.list_(pa.string())))

    types = dict(hashed.dtypes)
    return leaves.groupBy("tree", "place").cogroup(paths.groupBy("tree", "place")).applyInArrow(
        prove,
        f"doc_id {types['doc_id']}, lang {types['lang']}, leaf string, received string, "
        "subroot string, root string, proof array<string>",
    )


def check_copies(documents: DataFrame, copy: str = "received_text", text: str = "text") -> DataFrame:
    """Check a received copy of each document against the manifest of the originals.

    The copy differs from the original in the column ``copy``, which holds its text.
    ``folded_root`` follows from the copy's hash and the original's proof; the copy is
    ``verified`` if that is the manifest's root.
    """
    fields = [copy if f == text else f for f in FIELDS]
    received = F.when(F.col(copy).eqNullSafe(F.col(text)), row_hash(FIELDS)).otherwise(row_hash(fields))
    manifest = build_manifest(documents, received=received)
    return manifest.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(F.replace(F.array_join("proof", ""), F.lit(OWN), F.lit("")), 256).alias("proof_sha256"),
        fold(F.col("received"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
