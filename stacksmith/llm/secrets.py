"""Secret scans: fixed patterns, and formats learned from the credentials they find.

Grammar inference: the values found by the patterns are labelled credentials.  For
each kind they form a prefix tree with counts, whose statistically compatible
states are merged into a probabilistic automaton.  Every other token-like string is
then scored by its likelihood under the automata, and one as likely as the
labelled credentials is reported as kind ``format``.

Defined cases: NULL counts as empty and has no secrets; repeated rows are judged
alike; without labelled credentials nothing is added to the patterns' spans.
Positions are code points, ends exclusive.  Only the named columns are read.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import map_texts, stored
from stacksmith.llm.text_hash import slices

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{8,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")  # "=" only pads; elsewhere it follows a name
KEYWORDS = ("password", "passwd", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "format")

SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def pattern_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Matches of the fixed patterns as (kind's place in KINDS, start, end, value), in order."""
    found = []
    folded = text.lower()
    if any(word in folded for word in KEYWORDS):
        found += [(0, *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, *m.span(), m[0]) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def candidate_spans(text: str, taken: Iterable[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Runs of credential characters with letters and digits that no pattern covers."""
    found, taken = [], list(taken)
    for m in CANDIDATE.finditer(text):
        value = m[0]
        if not value.isalpha() and re.search("[0-9]", value) and re.search("[A-Za-z]", value):
            if all(m.end() <= low or high <= m.start() for _, low, high, _ in taken):
                found.append((3, *m.span(), value))
    return found


def symbol(char: str) -> str:
    """Character classes over which formats are learned."""
    if char.isdigit():
        return "0"
    if char.islower():
        return "f" if char <= "f" else "z"
    return ("F" if char <= "F" else "Z") if char.isupper() else char


CLASS_SIZE = {"0": 10, "f": 6, "z": 20, "F": 6, "Z": 20}


@dataclass
class State:
    """An automaton state: how many strings pass it, end in it, and go on by each symbol."""

    passed: int = 0
    ended: int = 0
    counts: dict[str, int] = field(default_factory=dict)
    to: dict[str, int] = field(default_factory=dict)


class FormatAutomaton:
    """A probabilistic automaton learned by merging compatible states of a prefix tree.

    Fewer than ``enough`` values cannot tell states apart.  Nothing is merged then, and
    only strings of the very same shape are accepted.
    """

    def __init__(self, values: Iterable[str], alpha: float = 0.05, enough: int = 10):
        self.states = [State()]
        self.margin = math.sqrt(0.5 * math.log(2 / alpha))
        values = [[symbol(c) for c in v] for v in values]
        for value in values:
            self._add(value)
        if len(values) >= enough:
            self._merge_states()
        scores = sorted(self.score_symbols(v) for v in values)
        self.least = scores[len(scores) // 20]  # all but the oddest twentieth of the examples reach it
        self.lengths = (min(map(len, values)), max(map(len, values)))

    def _add(self, value: list[str]) -> None:
        at = self.states[0]
        at.passed += 1
        for s in value:
            if s not in at.to:
                at.to[s] = len(self.states)
                self.states.append(State())
            at.counts[s] = at.counts.get(s, 0) + 1
            at = self.states[at.to[s]]
            at.passed += 1
        at.ended += 1

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > self.margin * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states and all that follows them have like frequencies."""
        pairs, seen = [(a, b)], set()
        while pairs:
            pair = pairs.pop()
            if pair in seen:
                continue
            seen.add(pair)
            x, y = self.states[pair[0]], self.states[pair[1]]
            if self._differ(x.ended, x.passed, y.ended, y.passed):
                return False
            for s in x.to.keys() | y.to.keys():
                if self._differ(x.counts.get(s, 0), x.passed, y.counts.get(s, 0), y.passed):
                    return False
                if s in x.to and s in y.to:
                    pairs.append((x.to[s], y.to[s]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the states from ``a`` on."""
        pairs = [(a, b)]
        while pairs:
            into, tree = pairs.pop()
            x, y = self.states[into], self.states[tree]
            x.passed += y.passed
            x.ended += y.ended
            for s, n in y.counts.items():
                x.counts[s] = x.counts.get(s, 0) + n
                if s in x.to:
                    pairs.append((x.to[s], y.to[s]))
                else:
                    x.to[s] = y.to[s]

    def _merge_states(self) -> None:
        """Keep a core of distinct states; merge each state that follows it, or add it to the core."""
        core = [0]
        while True:
            inside = set(core)
            edge = next(((q, s, t) for q in core for s, t in self.states[q].to.items() if t not in inside), None)
            if edge is None:
                return
            origin, s, tree = edge
            for state in core:
                if self._compatible(state, tree):
                    self.states[origin].to[s] = state
                    self._fold(state, tree)
                    break
            else:
                core.append(tree)

    def score_symbols(self, value: list[str]) -> float:
        """Mean log2 likelihood per character, compared with characters drawn evenly."""
        at, total = self.states[0], 0.0
        for s in value:
            if s not in at.to:
                return -math.inf
            total += math.log2(at.counts[s] / at.passed / CLASS_SIZE.get(s, 1) * 65)
            at = self.states[at.to[s]]
        return total / max(1, len(value))

    def accepts(self, value: str) -> bool:
        return self.lengths[0] <= len(value) <= self.lengths[1] and self.score_symbols([symbol(c) for c in value]) >= self.least


def _scan(documents: DataFrame, doc: str, text: str) -> DataFrame:
    """Pattern matches and further candidates of every whole text."""
    id_type = documents.schema[doc].dataType.simpleString()
    arrow_span = pa.list_(
        pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    )
    names = ("kind", "start", "end", "value")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, 1) for b in batches):
            base, others = [], []
            for t in batch.column(1).to_pylist():
                found = pattern_spans(t or "")
                base.append([dict(zip(names, s)) for s in found])
                others.append([dict(zip(names, s)) for s in candidate_spans(t or "", found)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, arrow_span), pa.array(others, arrow_span)], ["doc_id", "base", "others"]
            )

    return map_texts(documents.select(doc, text), scan, f"doc_id {id_type}, base {SPAN}, others {SPAN}")


def learn_formats(labelled: DataFrame, sample: int = 300, longest: int = 4096, characters: int = 40_000) -> list[FormatAutomaton]:
    """One automaton per kind from rows (kind, value).

    At most ``sample`` different values of at most ``longest`` characters are taken
    per kind, in hashed order, and fewer where they exceed ``characters`` together.
    """
    kinds = [r["kind"] for r in labelled.select("kind").distinct().collect()]  # as few as there are patterns
    learned = []
    for kind in sorted(kinds):
        values = (
            labelled.filter((F.col("kind") == kind) & (F.length("value") <= longest)).select("value").distinct()
            .orderBy(F.xxhash64("value"), "value").limit(sample).collect()
        )
        ends = accumulate(len(r["value"]) for r in values)
        taken = [r["value"] for r, end in zip(values, ends) if end <= characters]
        if taken:
            learned.append(FormatAutomaton(taken))
    return learned


def find_secrets(documents: DataFrame, doc: str = "doc_id", text: str = "text", sample: int = 300) -> DataFrame:
    """``doc_id`` and ``spans``: all secrets of every document by start, then kind."""
    scanned = stored(_scan(documents, doc, text), "secret-candidates")
    labelled = scanned.select(F.explode("base").alias("s")).select("s.kind", "s.value")
    formats = learn_formats(labelled, sample)

    @F.pandas_udf("array<boolean>")
    def fits(values):
        return values.map(lambda some: [any(f.accepts(v) for f in formats) for v in some])

    some = F.size("others") > 0
    added = F.filter(
        F.arrays_zip("others", "accepted"), lambda x: x["accepted"]
    )
    judged = scanned.filter(some).withColumn("accepted", fits(F.col("others.value"))).select(
        "doc_id", "base", F.transform(added, lambda x: x["others"]).alias("others")
    )
    every = scanned.filter(~some).select("doc_id", "base", "others").unionByName(judged)
    order = F.transform(
        F.concat("base", "others"), lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    )
    return every.select("doc_id", F.sort_array(order).alias("spans"))


def kind_name(kind: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, KINDS)), kind + 1)


def spans_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind_name(s["kind"]), s["start"], s["end"])), ",")


def secret_report(documents: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts per pattern, a digest of the patterns' spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return find_secrets(documents, doc, text).select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )


def redacted(text: str, spans: Iterable[tuple[int, int, int, str]], mark: str = "[secret]") -> str:
    """``text`` with every span replaced by ``mark``; overlapping spans give one mark."""
    kept, at = [], 0
    for _, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_documents(documents: DataFrame, doc: str = "doc_id", text: str = "text", sample: int = 300) -> DataFrame:
    """All rows and columns of ``documents``, with the secrets in ``text`` replaced."""
    scanned = stored(_scan(documents, doc, text).select("base").filter(F.size("base") > 0), "secrets")
    formats = learn_formats(scanned.select(F.explode("base").alias("s")).select("s.kind", "s.value"), sample)
    place = documents.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(b, place) for b in batches):
            texts = []
            for t in batch.column(place).to_pylist():
                found = pattern_spans(t or "")
                found += [c for c in candidate_spans(t or "", found) if any(f.accepts(c[3]) for f in formats)]
                texts.append(redacted(t, found) if found else t)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return map_texts(documents, clean, documents.schema)
