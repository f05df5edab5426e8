"""Vectorised hashing of the words and word shingles of many texts.

Texts are hashed as UTF-8 bytes with numpy, so a batch costs a few passes over
its bytes and no Python work per word.  Hashes are 64 bits wide and depend on
the bytes alone: every worker and every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 200_000  # texts hashed together; bounds the working arrays

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32  # A-Z to a-z; other bytes stay
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)[_FOLD]  # letters A-Z count as a-z


def word_table(separators: Sequence[int] = SPACES) -> np.ndarray:
    """Which of the 256 byte values belong to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def chunks(texts: Sequence[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive runs of encoded texts of about ``CHUNK_BYTES``, each with its first index."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(data)
        size += len(data)
    if run:
        yield first, run


def slices(batch: pa.RecordBatch, column: int, size: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts in ``column`` have about ``size`` bytes, so few texts are Python objects at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
    low = 0
    while low < batch.num_rows:
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(low, high - low)
        low = high


def hash_words(
    texts: list[bytes], table: np.ndarray, prefixes: Sequence[int] = ()
) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, and the offsets at which each text's words begin.

    ``offsets`` has one entry more than ``texts``; a text without words has equal
    neighbours.  For every length in ``prefixes``, an array of the hashes of each
    word's first so many bytes follows.
    """
    sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    inside = table[data]
    inside[text_starts[1:] - 1] = False
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if inside[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.searchsorted(starts, text_starts)
    if not len(starts):
        return (np.empty(0, dtype=np.uint64), offsets, *(np.empty(0, dtype=np.uint64) for _ in prefixes))
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum()), dtype=np.int32) - np.repeat(firsts.astype(np.int32), lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _BASE | np.uint64(1)))
    values = _BYTE_VALUES[data[inside]] * powers[place]
    whole = mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))
    heads = (
        mix(np.add.reduceat(np.where(place < most, values, np.uint64(0)), firsts) + np.uint64(1 << 40 | most))
        for most in prefixes
    )
    return (whole, offsets, *heads)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text with fewer words gives one hash of its whole word sequence, and a
    text without words an empty array.
    """
    words, offsets = hash_words(texts, word_table())
    joined = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        joined = joined * _BASE + words[i : i + len(joined)]
    joined = mix(joined)
    sets = []
    for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if high - low >= size:
            sets.append(np.unique(joined[low : high - size + 1]))
        elif high > low:
            whole = np.uint64(high - low)
            for word in words[low:high].tolist():
                whole = np.uint64((int(whole) * int(_BASE) + word) & 0xFFFFFFFFFFFFFFFF)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
