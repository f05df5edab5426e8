"""Repair of damaged conversations at the least cost.

A repaired conversation has an optional system turn and then user and assistant turns
in pairs, or no turn at all.  To keep a turn is free, to give it the role of user or
assistant costs 1, to delete it 2.  Blank and repeated turns must go.  A turn whose end
is missing may stay for 5.  Among the cheapest sets of edits the one whose letters (D, K,
R, one per turn) come first is taken.  An empty turn could be inserted for 5, but that is
never cheapest: deleting a neighbour of the gap instead mends the same place for 2.

Conversations are dealt to partitions and sorted by turn, and each partition is read once
as a stream.  What the cheapest edits so far cost for each role the last turn may have
is all that is carried from turn to turn, across Arrow batches.  One byte per turn says
where each of these came from; the edits are read back from these bytes at the end.  Bytes
and turns of a giant conversation wait in a temporary file of the task, not in memory.

Repeats are marked before, with one aggregate over all conversations, so a stream keeps
no set of the texts that it has seen.

Defined cases: a NULL role or text counts as one space; turns without a number come
first; turns of equal number are ordered by role and text; rows without a conversation id
form one conversation; an empty table has no conversations.  Only the named columns are
read.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from hashlib import sha256
from tempfile import TemporaryFile
from typing import IO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.llm.expressions import stored
from stacksmith.operators.link import bounded_broadcast

KEEP, REROLE, DELETE = "KRD"
BREAK_COST, REROLE_COST, DELETE_COST = 5, 1, 2
START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn that stays
BEFORE = {SYSTEM: (START,), USER: (START, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {("s", "u"), ("u", "a"), ("a", "u")}
FAR = 30  # edits this much dearer than others cannot catch up: any turn can be deleted for 2
FAULTS = ("", "blank", "duplicate", "truncated")
SPILL_CHARS = 8_000_000  # of one conversation held in memory


@cache
def advance(costs: tuple[int, ...], ranks: tuple[int, ...], initial: str, fault: str):
    """One turn further: ``(costs, ranks, least cost, origins)``.

    ``costs`` holds the least cost for every last role, and ``ranks`` the order of
    the edits behind them.  Both are bounded, as the least cost is taken out each time, so
    few different calls ever occur.  ``origins`` has two bits for each last role: the
    one before this turn, which is the same if the turn was deleted.
    """
    found = []
    for last in (START, SYSTEM, USER, ASSISTANT):
        ways = [(costs[last] + DELETE_COST, ranks[last], DELETE, last)]
        if last != START and fault not in ("blank", "duplicate"):
            own = initial == INITIAL[last]
            stay = BREAK_COST * (fault == "truncated") + REROLE_COST * (not own)
            if own or last in ROLE:
                ways += [(costs[b] + stay, ranks[b], KEEP if own else REROLE, b) for b in BEFORE[last]]
        found.append(min(ways))
    order = sorted(range(4), key=lambda last: found[last][1:3])
    least = min(way[0] for way in found)
    new_costs = tuple(min(way[0] - least, FAR) for way in found)
    return new_costs, tuple(order.index(last) for last in range(4)), least, sum(way[3] << 2 * i for i, way in enumerate(found))


def edit_of(last: int, before: int, initial: str) -> str:
    if last == before:
        return DELETE
    return KEEP if initial == INITIAL[last] else REROLE


@dataclass
class Conversation:
    """The turns of one conversation so far, and what their cheapest edits cost."""

    key: str
    costs: tuple[int, ...] = (0, FAR, FAR, FAR)
    ranks: tuple[int, ...] = (0, 1, 2, 3)
    cost: int = 0
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys((*FAULTS, "illegal"), 0))
    turns: tuple[int, int, int] | None = None  # least, greatest, number of different ones
    previous: tuple[int | None, str, str] | None = None
    origins: bytearray = field(default_factory=bytearray)
    rows: list[tuple[str, str]] = field(default_factory=list)
    held: int = 0
    file: IO[bytes] | None = None
    spilled: list[tuple[int, int]] = field(default_factory=list)  # where each run's origins and rows begin

    def add(self, turn: int | None, role: str, text: str, repeats: bool) -> None:
        ending = text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")
        if not ending:
            fault = "blank"
        elif repeats or self.previous == (turn, role, text):
            fault = "duplicate"
        else:
            fault = "" if ending[-1] in ".!?" else "truncated"
        self.counts[fault] += 1
        if self.previous:
            self.counts["illegal"] += (self.previous[1][:1], role[:1]) not in LEGAL
        if turn is not None:
            low, high, different = self.turns or (turn, turn, 0)
            self.turns = low, turn, different + (different == 0 or turn != high)
        self.previous = turn, role, text
        self.costs, self.ranks, least, origin = advance(self.costs, self.ranks, role[:1], fault)
        self.cost += least
        self.origins.append(origin)
        self.rows.append((role, text))
        self.held += len(text) + len(role) + 100
        if self.held > SPILL_CHARS:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or TemporaryFile()
        at = self.file.tell()
        pickle.dump((self.origins, self._initials()), self.file)
        self.spilled.append((at, self.file.tell()))
        pickle.dump(self.rows, self.file)
        self.origins, self.rows, self.held = bytearray(), [], 0

    def _initials(self) -> str:
        return "".join(role[:1] or " " for role, _ in self.rows)

    def _load(self, at: int):
        self.file.seek(at)
        return pickle.load(self.file)

    def finish(self) -> tuple[int, str]:
        """The cost and letters of the cheapest edits, read back from the last turn to the first."""
        last = min((START, ASSISTANT), key=lambda s: (self.costs[s], self.ranks[s]))
        self.cost += self.costs[last]
        letters = []

        def back(origins: bytearray, initials: str) -> None:
            nonlocal last
            run = bytearray(len(origins))
            for i in range(len(origins) - 1, -1, -1):
                before = origins[i] >> 2 * last & 3
                run[i] = ord(edit_of(last, before, initials[i]))
                last = before
            letters.append(run.decode())

        back(self.origins, self._initials())
        for at, _ in reversed(self.spilled):
            back(*self._load(at))
        return self.cost, "".join(reversed(letters))

    def repaired(self, audit: str) -> Iterator[tuple[int, str, str]]:
        """Place, role and text of the turns that stay, in order."""
        place, last = 0, START
        for rows in (*(self._load(at) for _, at in self.spilled), self.rows):
            for role, text in rows:
                edit = audit[place]
                if edit != DELETE:
                    if edit == REROLE:
                        role = ROLE[ASSISTANT if last == USER else USER]
                    last = ASSISTANT if last == USER else SYSTEM if role[:1] == "s" else USER
                    yield place, role, text
                place += 1

    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0


def conversations(batches: Iterable[pd.DataFrame]) -> Iterator[Conversation]:
    """Whole conversations from the sorted rows of a partition, one at a time."""
    now = None
    for batch in batches:
        columns = (batch[c].tolist() for c in ("present", "key", "numbered", "turn", "role", "text", "repeats"))
        for present, key, numbered, turn, role, text, repeats in zip(*columns):
            if now is None or key != now.key:
                if now:
                    yield now
                now = Conversation(key)
            if present:
                now.add(turn if numbered else None, role, text, repeats)
    if now:
        yield now


def _key(column: str) -> Column:
    """An id as a text that is never NULL."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias("key")


def _id(turns: DataFrame, conv: str) -> Column:
    return F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).cast(turns.schema[conv].dataType).alias("conv_id")


def _sorted_turns(turns: DataFrame, ids: DataFrame | None, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Rows for the stream: a partition holds whole conversations in order, with repeats of earlier turns marked.

    No value is NULL, as pandas would turn whole numbers beside NULLs into floats.
    """
    said = [F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))]
    content = F.md5(F.concat_ws("\n", F.length("role").cast("string"), "role", "text")).alias("content")
    number = F.struct("numbered", "turn")
    number_of = F.coalesce(F.col(turn).cast("bigint"), F.lit(0)).alias("turn")
    rows = turns.select(_key(conv), F.col(turn).isNotNull().alias("numbered"), number_of, *said).select("*", content)
    repeated = (
        rows.groupBy("key", "content").agg(F.min(number).alias("earliest"), F.max(number).alias("latest"))
        .filter("earliest <> latest").drop("latest")
    )
    marked = rows.join(bounded_broadcast(stored(repeated, "repeated-turns")), ["key", "content"], "left")
    repeats = F.coalesce(number > F.col("earliest"), F.lit(False)).alias("repeats")
    stream = marked.select(F.lit(True).alias("present"), "key", "numbered", "turn", "role", "text", repeats)
    if ids is not None:
        no, empty = F.lit(False), F.lit("")
        stream = stream.unionByName(ids.select(_key(conv)).distinct().select(
            no.alias("present"), "key", no.alias("numbered"), F.lit(0).cast("bigint").alias("turn"),
            empty.alias("role"), empty.alias("text"), no.alias("repeats"),
        ))
    return stream.repartition("key").sortWithinPartitions("key", "numbered", "turn", "role", "text")


def _frames(rows: Iterable[tuple], columns: list[str], most: int = 2_000) -> Iterator[pd.DataFrame]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == most:
            yield pd.DataFrame(some, columns=columns)
            some = []
    if some:
        yield pd.DataFrame(some, columns=columns)


def repair_turns(
    turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id, place, role, text``, with places in the damaged one."""
    columns = ["key", "place", "role", "text"]

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((c.key, *row) for c in conversations(batches) for row in c.repaired(c.finish()[1]))
        return _frames(rows, columns)

    repaired = _sorted_turns(turns, None, conv, turn, role, text).mapInPandas(
        repair, "key string, place bigint, role string, text string"
    )
    return repaired.select(_id(turns, conv), *columns[1:])


def repair_report(
    turns: DataFrame, ids: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the repaired turns.

    ``ids`` names conversations to report even if none of their turns is left.
    ``gaps`` counts the numbers missing between the first and last turn, ``illegal`` the
    neighbours whose roles do not follow each other.  ``repaired_sha256`` is taken over
    ``role:text`` of the repaired turns, one per line.
    """
    columns = ["key", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def judge(one: Conversation) -> tuple:
        cost, audit = one.finish()
        written, between = sha256(), ""
        for _, own_role, own_text in one.repaired(audit):
            written.update(f"{between}{own_role}:{own_text}".encode("utf-8", "surrogatepass"))
            between = "\n"
        return one.key, one.gaps(), *(one.counts[c] for c in columns[2:6]), cost, audit, written.hexdigest()

    found = _sorted_turns(turns, ids, conv, turn, role, text).mapInPandas(
        lambda batches: _frames(map(judge, conversations(batches)), columns),
        "key string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string, repaired_sha256 string",
    )
    return found.select(_id(turns, conv), *columns[1:])
