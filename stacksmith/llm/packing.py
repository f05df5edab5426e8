"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and end with a separator id.  Only those longer than a
sequence are cut.  The pieces are then packed by bin completion: the largest piece
left opens a sequence, the undominated fillings of the room around it are
enumerated from the fullest down, and a branch is dropped once its waste exceeds
what a better solution may waste in total.  Best-fit decreasing gives the first
incumbent, and where it already meets the lower bound nothing is searched.

Pieces are dealt by hash into blocks of about ``block_size``, which are packed
independently, so no task grows with the input.

Defined cases: a NULL or empty text is a document of the separator alone; every
piece keeps its place in its document; empty tables give an empty result.  Only
the named columns are read.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import map_texts, small, stored
from stacksmith.llm.text_hash import slices

# Letters that no normalization changes, and words of their lower-case forms with a space between them.
LATIN = "".join(chr(i) for i in range(256) if chr(i).isalpha() and chr(i) not in "ªµº")
PLAIN = re.compile(r"[a-zß-öø-ÿ]+(?: [a-zß-öø-ÿ]+)*")
WORD_BYTES = 170  # that a remembered word takes besides its letters and ids
SEQUENCE_BITS = 32  # sequence ids are the block's number above, and the sequence's own below


class WordIds(dict):
    """Token ids of space-separated words as little-endian bytes, remembered.

    For byte-pair tokenizers that split at spaces and between letters and other
    characters, ignore case and end every word with an own ending: the ids of a
    text are then those of its words in order, and many plain words can be
    tokenised in one call and told apart by their endings.  Lower-case Latin words need
    neither Unicode normalization nor a regular expression.  What is remembered takes
    about ``limit`` bytes: once half of that is new, all words that were not used
    since the last such time are forgotten.
    """

    def __init__(self, path: str, limit: int = 48_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.ascii, self.latin = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)  # one model in memory
        self.ascii.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.latin.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        ending = self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        self.ends[[i for word, i in self.tokenizer.get_vocab().items() if ending and word.endswith(ending)]] = True
        self.older: dict[str, bytes] = {}
        self.held = 0

    def encode(self, words: list[str]) -> list[bytes]:
        tokenizer = self.tokenizer
        if all(map(PLAIN.fullmatch, words)):
            tokenizer = self.ascii if all(map(str.isascii, words)) else self.latin
        coded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(c.ids, dtype="<u4").tobytes() for c in coded]

    def _remember(self, words: Sequence[str], ids: Iterable[bytes]) -> None:
        self.update(zip(words, ids))
        self.held += WORD_BYTES * len(words) + 2 * sum(map(len, words)) + sum(map(len, map(self.__getitem__, words)))

    def _learn_joined(self, words: list[str], endings: int) -> None:
        """Tokenise words that have ``endings`` ending ids each, many in one call."""
        words = sorted(words, key=str.isascii)
        for low in range(0, len(words), 200):
            some = words[low : low + 200]
            (data,) = self.encode([" ".join(some)])
            cuts = (4 * (np.flatnonzero(self.ends[np.frombuffer(data, dtype="<u4")]) + 1)).tolist()
            if len(cuts) == endings * len(some):
                cuts = cuts[endings - 1 :: endings]
                self._remember(some, [data[a:b] for a, b in zip([0, *cuts], cuts)])
            else:
                self._remember(some, self.encode(some))

    def learn(self, texts: list[list[str]]) -> None:
        """Remember the ids of all words in ``texts``."""
        if self.held > self.limit // 2:
            self.older = dict(self)
            self.clear()
            self.held = 0
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        again = list(filter(self.older.__contains__, new))
        self._remember(again, map(self.older.__getitem__, again))
        new.difference_update(again)
        plain = list(filter(str.isalpha, new))
        new.difference_update(plain)
        marked = [word for word in new if word.rstrip(punctuation).isalpha()]
        new.difference_update(marked)
        self._learn_joined(plain, 1)
        self._learn_joined(marked, 2)
        others = list(new)
        self._remember(others, self.encode(others))

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in order, and the offsets at which each text's ids begin.

        Every distinct word is looked up once.  Latin words are looked up in lower case and
        without the marks at their end, which are tokens of their own, so far fewer are new.
        ``offsets`` has one entry more than ``texts``.
        """
        words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        flat = words.flatten().dictionary_encode()
        distinct = flat.dictionary
        letters = pc.utf8_rtrim(distinct, punctuation)
        latin = pc.equal(pc.utf8_ltrim(letters, LATIN), "")
        heads = pc.if_else(latin, pc.utf8_lower(letters), distinct)
        tails = pc.if_else(latin, pc.utf8_ltrim(distinct, LATIN), "")
        parts = pa.concat_arrays([heads, tails]).dictionary_encode()
        names = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn([names])
        coded = list(map(self.__getitem__, names))
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        order = parts.indices.to_numpy().reshape(2, -1).T[flat.indices.to_numpy()].ravel()
        sizes = lengths[order]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        moves = (np.cumsum(lengths) - lengths)[order] - ends[:-1]
        ids = np.frombuffer(b"".join(coded), dtype="<u4")[np.repeat(moves, sizes) + np.arange(ends[-1])]
        return ids, ends[2 * words.offsets.to_numpy()]


@lru_cache(maxsize=1)
def known_words(path: str) -> WordIds:
    """The words that this worker process has learned, kept from task to task."""
    return WordIds(path)


def tokenize(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    separator: int = 1,
    doc: str = "doc_id",
    text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``doc_id, piece, start, length, ids_crc32``.

    ``with_ids`` adds the token ids themselves, as an array.
    """
    id_type = documents.schema[doc].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words(tokenizer)
        for batch in batches:
            for part in slices(batch, 1):
                ids, offsets = known.token_ids(part.column(1))
                ids = np.insert(ids, offsets[1:], separator)
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                at = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(at)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                edges = np.append(offsets[at] + start, len(ids))
                crc = [zlib.crc32(ids[low:high]) for low, high in pairwise(edges.tolist())]
                columns = [
                    part.column(0).take(pa.array(at)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(np.diff(edges)), pa.array(crc, pa.int64()),
                ]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view("<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return map_texts(documents.select(doc, text), cut, schema)


def _lowest_bit(mask: int) -> int:
    return (mask & -mask).bit_length() - 1


def best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Best-fit decreasing: each length goes where it leaves the least room."""
    by_room: dict[int, list[list[int]]] = {}
    rooms, bins = 0, []
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = _lowest_bit(fitting) + length
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(length)
        by_room.setdefault(room - length, []).append(chosen)
        rooms |= 1 << (room - length)
    return bins


class _Supply:
    """A multiset of lengths, with a bit mask of those that are left."""

    def __init__(self, lengths: Sequence[int]):
        self.left: dict[int, int] = {}
        self.mask = 0
        self.put(lengths)

    def put(self, lengths: Sequence[int]) -> None:
        for x in lengths:
            self.left[x] = self.left.get(x, 0) + 1
            self.mask |= 1 << x

    def take(self, lengths: Sequence[int]) -> None:
        for x in lengths:
            self.left[x] -= 1
            if not self.left[x]:
                self.mask ^= 1 << x

    def largest(self, most: int) -> int:
        """The largest length of at most ``most``, or 0."""
        return max(0, (self.mask & ((2 << most) - 1)).bit_length() - 1) if most > 0 else 0


def completions(supply: _Supply, room: int, width: int) -> list[tuple[int, tuple[int, ...]]]:
    """The undominated fillings of ``room`` as (waste, lengths), the fullest first.

    All ways to go on are tried after every length, from the largest down.  A filling is
    dominated, and left out, if a length that is still free fits in place of a smaller one
    or into the waste: that cannot hurt the rest.  At most ``width`` fillings are looked at.
    """
    found, filling, rest, seen = [], [], room, 0
    ways = [[supply.largest(room), False]]  # per length chosen: the next to try, and whether one has been tried
    while ways and seen < width:
        following, tried = ways[-1]
        if following:
            supply.take((following,))
            filling.append(following)
            rest -= following
            ways[-1] = [supply.largest(following - 1) if rest else 0, True]  # one piece that fills the rest dominates all others
            ways.append([supply.largest(min(rest, following)), False])
            continue
        if not tried:
            seen += 1
            if all(supply.largest(length + rest) <= length for length in {0, *filling}):
                found.append((rest, tuple(filling)))
        ways.pop()
        if filling:
            rest += filling[-1]
            supply.put((filling.pop(),))
    supply.put(filling)
    return sorted(found, key=lambda way: way[0]) or [(room, ())]


def complete_bins(lengths: Sequence[int], capacity: int, max_nodes: int = 20_000, width: int = 64) -> list[list[int]]:
    """Pack ``lengths`` into as few bins as the search finds within ``max_nodes`` fillings."""
    best = best_fit(lengths, capacity)
    total, least = sum(lengths), -(-sum(lengths) // capacity)
    nodes = 0
    while len(best) > least and nodes < max_nodes:
        allowed = (len(best) - 1) * capacity - total  # waste of a solution with one bin less
        supply, path, wasted = _Supply(lengths), [], 0
        stack: list[Iterator[tuple[int, tuple[int, ...]]]] = []
        better = None
        while nodes < max_nodes:
            if len(stack) == len(path):
                top = supply.largest(capacity)
                if not top:
                    better = [list(chosen) for _, chosen in path]
                    break
                supply.take((top,))
                fillings = completions(supply, capacity - top, width)
                supply.put((top,))
                stack.append(iter([(waste, (top, *filling)) for waste, filling in fillings]))
                nodes += len(fillings)
            step = next(stack[-1], None)
            if step is None or wasted + step[0] > allowed:  # fillings come by waste: all that follow fail too
                stack.pop()
                if not path:
                    break
                waste, chosen = path.pop()
                supply.put(chosen)
                wasted -= waste
                continue
            supply.take(step[1])
            wasted += step[0]
            path.append(step)
        if better is None:
            break
        best = better
    return best


def pack(pieces: DataFrame, capacity: int = 4096, block_size: int = 4096, max_nodes: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``doc_id, piece, start, length, ids_crc32``.

    Further columns of ``pieces`` are not read, except ``row``, which is passed on.
    """
    blocks = max(1, round(pieces.count() / block_size))
    key = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)).alias("block")
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(c for c in pieces.columns if c == "row")]

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], kind="stable", ignore_index=True)
        waiting: dict[int, list[int]] = {}
        for i, length in enumerate(rows["length"].tolist()):
            waiting.setdefault(length, []).append(i)
        sequence, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for n, chosen in enumerate(complete_bins(rows["length"].tolist(), capacity, max_nodes)):
            at = 0
            for length in chosen:
                i = waiting[length].pop()
                sequence[i], offset[i] = (int(key[0]) << SEQUENCE_BITS) + n, at
                at += length
        return rows[columns].assign(sequence_id=sequence, offset=offset)

    schema = ", ".join(f"{c} {t}" for c, t in pieces.select(columns).dtypes) + ", sequence_id bigint, offset bigint"
    return pieces.select(*columns, key).groupBy("block").applyInPandas(place, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = 4096, separator: int = 1, doc: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenise and pack whole documents; one row per piece with its token ids, sequence and offset.

    Only narrow rows are packed.  The ids are stored once and meet their places by
    a row number, as document ids may repeat.
    """
    tokens = tokenize(documents, tokenizer, capacity, separator, doc, text, with_ids=True)
    pieces = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "pieces")
    placed = stored(pack(pieces.drop("ids"), capacity), "places")
    return pieces.select("row", "ids").join(small(placed, row_bytes=64), "row").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "ids"
    )
