"""Near duplicates by circulant MinHash, confirmed on the full sets.

A text is its set of different two-word shingles.  Two random permutations stand for the
hundreds that MinHash needs.  The first scatters the shingles over a circle of 2^32 places.
The second orders the places; turned by one place it gives another order, and each turn
gives one coordinate of the signature: the first place of the set in that order.

Texts that agree in all coordinates of a band meet in a bucket.  Every one is linked to the
least set of its buckets, never to all others there.  The families that arise are then
compared on their full sets: texts link when they share at least 80 % of their union.  With
the default of 40 bands of 5 coordinates, a pair just at the threshold misses all buckets
once in ten million times, and a closer pair less often.

Defined cases: NULL or empty texts have no shingles and link with nothing; a text of one
word is one shingle; repeated rows are copies, which count as one set.  Sets and shingles
are identified by 64-bit hashes.  Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import map_texts, small, stored
from stacksmith.llm.set_links import family_links, name_groups, signature
from stacksmith.llm.text_hash import chunks, mix, shingle_sets

SHINGLE = 2
BANDS, ROWS = 40, 5
SLICE = 1 << 14  # shingles hashed at once, so that the working arrays stay in the processor's cache


def _permute(places: np.ndarray, multipliers: tuple[int, int], shifts: tuple[int, int, int]) -> np.ndarray:
    """A permutation of all 32-bit numbers, in place: odd factors and shifted copies can both be undone."""
    for shift, factor in zip(shifts, multipliers):
        places ^= places >> np.uint32(shift)
        places *= np.uint32(factor)
    places ^= places >> np.uint32(shifts[2])
    return places


def scatter(grams: np.ndarray) -> np.ndarray:
    """The first permutation: each shingle's place on the circle."""
    return _permute((grams >> np.uint64(32)).astype(np.uint32), (0x7FEB352D, 0x846CA68B), (16, 15, 16))


def coordinates(sets: list[np.ndarray], count: int) -> np.ndarray:
    """``count`` coordinates of each non-empty set, one row per set."""
    places = scatter(np.concatenate(sets))
    ends = np.cumsum([len(s) for s in sets])
    starts = np.concatenate(([0], ends[:-1]))
    found = np.full((count, len(sets)), 0xFFFFFFFF, dtype=np.uint32)
    for low in range(0, len(places), SLICE):
        some = places[low : low + SLICE]
        first, last = np.searchsorted(ends, low, side="right"), np.searchsorted(starts, low + len(some), side="left")
        cuts = np.maximum(starts[first:last] - low, 0)
        for turn in range(count):
            order = _permute(some + np.uint32(turn), (0x85EBCA6B, 0xC2B2AE35), (16, 13, 16))
            np.minimum(found[turn, first:last], np.minimum.reduceat(order, cuts), out=found[turn, first:last])
    return found.T


def band_keys(values: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per set and band, which depends on the band and all its coordinates."""
    rows = values.shape[1] // bands
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(values), 1))
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, i::rows].astype(np.uint64))
    return keys.view(np.int64)


def _signatures(documents: DataFrame, bands: int, rows: int, doc: str, text: str) -> DataFrame:
    """``doc_id, n, node, buckets`` of every text: its set's size, signature and band keys."""
    id_type = documents.schema[doc].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, run in chunks(batch.column(1).to_pylist()):
                sets = shingle_sets(run, SHINGLE)
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(coordinates(full, bands * rows), bands) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([signature(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n", "node", "buckets"],
                )

    return map_texts(documents.select(doc, text), sign, f"doc_id {id_type}, n bigint, node bigint, buckets array<bigint>")


def group_near_duplicates(
    documents: DataFrame, bands: int = BANDS, rows: int = ROWS, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, n_shingles, component_id``: the least id among all texts reachable by links."""
    signed = stored(_signatures(documents, bands, rows, doc, text), "signatures")
    entries = signed.filter("node IS NOT NULL").select("node", F.explode("buckets").alias("bucket"))
    least = entries.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last"))
    leaders = stored(least.filter("a <> last").drop("last"), "leaders")
    candidates = entries.join(small(leaders, row_bytes=16), "bucket").filter("a <> node").select("a", F.col("node").alias("b"))
    members = signed.select("doc_id", "n", "node")
    return name_groups(members, family_links(documents, members, candidates.distinct(), SHINGLE, doc, text))
