"""Token counts by byte-pair merging, without making token ids.

A text's characters form a linked list, and a heap holds the neighbours that the
vocabulary can join.  The best-ranked pair is popped and merged until none is
left.  The count is the number of symbols at the start minus the merges.

Merges never cross a point where no vocabulary entry holds both neighbours, so
texts are cut there and the counts of the short units are remembered.

Defined cases: NULL counts as empty, with no tokens; characters outside the
vocabulary count one token per UTF-8 byte.  Only the named columns are read.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from stacksmith.llm.expressions import map_texts
from stacksmith.llm.text_hash import slices

SPACE = "▁"  # stands for a space in sentencepiece vocabularies
UNIT_BYTES = 130  # that a remembered unit takes besides its letters


class MergeCounter(dict):
    """Token counts of text units under one vocabulary, remembered in up to about ``limit`` bytes."""

    def __init__(self, ranks: dict[str, float], limit: int = 64_000_000):
        self.ranks, self.limit, self.held = ranks, limit, 0
        self.joined = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}
        self.parts: dict[str, int] = {}
        crossing = any(a != SPACE and b == SPACE for a, b in self.joined) or any("\n" in p for p in ranks)
        self.units = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    @classmethod
    def from_sentencepiece(cls, path: str) -> MergeCounter:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain = (
            i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        return cls({model.id_to_piece(i): -model.get_score(i) for i in plain})

    def merge(self, unit: str) -> int:
        """Tokens of ``unit`` by popping the lowest-rank pair again and again."""
        ranks, symbols = self.ranks, list(unit)
        after = [*range(1, len(symbols)), -1]
        before = list(range(-1, len(symbols) - 1))
        heap = [
            (ranks[pair], i, pair) for i in range(len(symbols) - 1) if (pair := symbols[i] + symbols[i + 1]) in ranks
        ]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j < 0 or not symbols[i] or symbols[i] + symbols[j] != pair:
                continue  # a neighbour has been merged since
            symbols[i], symbols[j] = pair, ""
            after[i] = after[j]
            merges += 1
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (joined := symbols[left] + symbols[right]) in ranks:
                    heapq.heappush(heap, (ranks[joined], left, joined))
        unknown = sum(len(s.encode("utf-8", "surrogatepass")) - 1 for s in symbols if s and s not in ranks)
        return len(symbols) - merges + unknown

    def __missing__(self, unit: str) -> int:
        if self.held > self.limit:
            self.clear()
            self.parts.clear()
            self.held = 0
        total, first = 0, 0
        for i in range(1, len(unit) + 1):
            if i == len(unit) or unit[i - 1 : i + 1] not in self.joined:
                part = unit[first:i]
                if part not in self.parts:
                    self.parts[part] = self.merge(part)
                    self.held += UNIT_BYTES + len(part)
                total += self.parts[part]
                first = i
        self[unit] = total
        self.held += UNIT_BYTES + len(unit)
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, self.units.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=1)
def known_units(model: str) -> MergeCounter:
    """The units that this worker process has counted, kept from task to task."""
    return MergeCounter.from_sentencepiece(model)


def count_tokens(documents: DataFrame, model: str, limit: int = 4096, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has more than ``limit`` tokens."""
    id_type = documents.schema[doc].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = known_units(model)
        for batch in chain.from_iterable(slices(b, 1) for b in batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            tokens = [counter.count(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return map_texts(
        documents.select(doc, text), count, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
