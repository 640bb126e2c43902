"""Cheapest repair of chat transcripts to an optional system turn and alternating user and assistant turns.

Spark brings each conversation's turns together in order, and one pass over them carries the cheapest edits so far for each
of the few places where a well-formed conversation can stand. So neither texts nor turns of a conversation pile up in
memory: only a byte per place and turn remains, to tell the edits afterwards, and goes to a temporary file if there are many.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.schemas import with_id

_SPACE = " \t\n\v\f\r"
#: Where a conversation can stand: at its start, after a system turn, a user's or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The turns that may follow each place, by the first letter of their role, and where they lead.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {"u": "user", "a": "assistant"}
#: What edits cost: keep a turn, change its role, delete it, insert an empty one, and leave a truncated text.
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Empty turns that can be worth inserting before a turn: none, or what is missing to the place where it fits.
_INSERTS = 2
_REPORT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)
#: Bytes of edits that stay in memory for one conversation.
_IN_MEMORY = 1 << 22


def _fill(place: int, inserts: int) -> tuple[int, list[str]]:
    """The place after so many inserted turns, and their roles. Only a user or an assistant can be inserted."""
    roles = []
    for _ in range(inserts):
        role = next(r for r in FOLLOWS[place] if r != "s")
        roles.append(NAMES[role])
        place = FOLLOWS[place][role]
    return place, roles


#: (place, inserted turns) to the place after them and their roles.
_FILLED = {(place, n): _fill(place, n) for place in range(4) for n in range(_INSERTS + 1)}


class _Text:
    """The repaired turns so far, as a running hash."""

    __slots__ = ("hash", "empty")

    def __init__(self, hash, empty: bool) -> None:
        self.hash, self.empty = hash, empty

    def with_turns(self, turns: list[tuple[str, str]]) -> _Text:
        if not turns:
            return self
        text = "\n".join(f"{role}:{text}" for role, text in turns)
        hash = self.hash.copy()
        hash.update((text if self.empty else "\n" + text).encode("utf-8", "surrogatepass"))
        return _Text(hash, False)


class Repair:
    """The cheapest edits of one conversation whose turns come one by one."""

    def __init__(self) -> None:
        #: For each place: cost, rank of its edits in the order of their letters, and repaired text.
        self.best = {START: (0, 0, _Text(hashlib.sha256(), True))}
        self.steps = tempfile.SpooledTemporaryFile(_IN_MEMORY)
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.before = None

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        content = text.rstrip(_SPACE)
        blank, initial = not content, role[:1]
        if blank:
            self.blank += 1
        elif again:
            self.duplicate += 1
        cut = not blank and not again and content[-1] not in ".!?"
        self.truncated += cut
        if self.turns:
            self.illegal += self.before + initial not in ("su", "ua", "au")
        self.turns, self.before = self.turns + 1, initial
        if turn is not None:
            if turn != self.last:
                self.numbers += 1
            self.first = turn if self.first is None else self.first
            self.last = turn

        options: dict[int, tuple] = {}

        def offer(cost: int, rank: int, place: int, inserts: int, edit: str, to: int, role: str | None) -> None:
            # Edits compare by their letters; those of different places differ before this turn already.
            option = (cost, rank, "I" * inserts + edit, place, inserts, role)
            if to not in options or option[:3] < options[to][:3]:
                options[to] = option

        for place, (cost, rank, _) in self.best.items():
            offer(cost + DELETE, rank, place, 0, "D", place, None)
            if blank or again:
                continue
            for inserts in range(_INSERTS + 1):
                stand, _ = _FILLED[place, inserts]
                for letter, to in FOLLOWS[stand].items():
                    price = cost + inserts * INSERT + cut * TRUNCATED
                    if letter == initial:
                        offer(price + KEEP, rank, place, inserts, "K", to, role)
                    elif letter in NAMES:
                        offer(price + REROLE, rank, place, inserts, "R", to, NAMES[letter])
        ranks = {to: i for i, to in enumerate(sorted(options, key=lambda to: options[to][1:3]))}
        best, step = {}, bytearray(4)
        for to, (cost, _, letters, place, inserts, role) in options.items():
            turns = [(r, "") for r in _FILLED[place, inserts][1]]
            best[to] = (cost, ranks[to], self.best[place][2].with_turns(turns + [(role, text)] if role is not None else []))
            step[to] = place | inserts << 2 | "DKR".index(letters[-1]) << 4
        self.best = best
        self.steps.write(step)

    def report(self) -> tuple:
        """The columns of the report, in their order."""
        ends = []
        for place, (cost, rank, text) in self.best.items():
            for inserts in range(_INSERTS + 1):
                end, roles = _FILLED[place, inserts]
                if end in (START, ASSISTANT):
                    ends.append((cost + inserts * INSERT, rank, "I" * inserts, place, roles, text))
        cost, _, letters, place, roles, text = min(ends, key=lambda e: e[:3])
        digest = text.with_turns([(r, "") for r in roles]).hash.hexdigest()
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, self._edits(place) + letters, digest

    def _edits(self, place: int) -> str:
        """The letters of the edits that lead to a place, read from the last turn to the first."""
        letters, end = bytearray(), self.turns * 4
        while end:
            begin = max(0, end - (1 << 20))
            self.steps.seek(begin)
            steps = self.steps.read(end - begin)
            for at in range(len(steps) - 4, -1, -4):
                step = steps[at + place]
                letters += b"DKR"[step >> 4 : (step >> 4) + 1] + b"I" * (step >> 2 & 3)
                place = step & 3
            end = begin
        self.steps.close()
        letters.reverse()
        return letters.decode()


def in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """id, turn, role, text and again (whether role and text came earlier in the conversation), with each conversation in
    one partition and in order. Null roles and texts are one space. Equal turns are ordered by role and text."""
    space = F.lit(" ")
    role, text = (F.coalesce(F.col(c).cast("string"), space) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The window and both sorts work within the partitions of this one shuffle, and spill.
    rows = rows.withColumn("key", F.sha2(F.concat_ws("\n", "role", "text"), 256)).repartition("id")
    earlier = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.asc_nulls_first("turn")))
    return rows.withColumn("again", earlier > 1).drop("key").sortWithinPartitions("id", F.asc_nulls_first("turn"), "role", "text", "again")


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    A repaired conversation is empty, or has a system turn at most, and then a user's and an assistant's in turn, as often
    as needed. Blank turns and those whose role and text came earlier must go. Returns one row for each conversation:

    * gaps: numbers missing between the smallest and largest turn. blank, duplicate, truncated (no `.`, `!` or `?` at the
      end): turns by their first fault. illegal: neighbours whose roles can't follow each other.
    * cost, and audit, the edits in order: K keeps a turn, R gives it the role that fits, D deletes it, I inserts an empty
      one. Of equally cheap edits, those first in ASCII order count.
    * repaired_sha256: the checksum of the repaired turns, as lines `role:text`.

    Null roles and texts are one space, rows without a turn come first, equal turns are ordered by role and text. Rows with
    a null id are one conversation. Other columns are not read. An empty table gives an empty result.
    """
    rows = in_order(turns, id_col, turn_col, role_col, text_col)
    schema = with_id(rows, _REPORT)
    return rows.mapInArrow(_reports(schema), schema).withColumnRenamed("id", id_col)


def _reports(schema: StructType):
    names = [f.name for f in schema]
    types = [pa.int64()] * 6 + [pa.string()] * 2

    def table(ids: list[pa.Scalar], reports: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*reports, strict=True) if reports else [[]] * len(types)
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array([i.as_py() for i in ids], kind), *arrays], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, kind = None, None, None
        for batch in batches:
            ids, reports = [], []
            kind = batch.schema.field("id").type
            columns = [batch.column(c).to_pylist() for c in ("turn", "role", "text", "again")]
            for id, *row in zip(batch.column("id"), *columns, strict=True):
                if repair is None or not id.equals(current):
                    if repair:
                        ids.append(current)
                        reports.append(repair.report())
                    current, repair = id, Repair()
                repair.add(*row)
            yield table(ids, reports, kind)
        if repair:
            yield table([current], [repair.report()], kind)

    return run


def repaired_turns(
    turns: DataFrame, repairs: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: id (as `id_col`), place (from 0), role and text.

    `repairs` is the result of :func:`repair_conversations` for the same turns. Conversations without a repair are left out.
    """
    # A conversation's edits travel with its turns and come first.
    ordered = in_order(turns, id_col, turn_col, role_col, text_col).select("id", F.lit(1).alias("kind"), "turn", "role", "text", "again")
    edits = repairs.select(F.col(id_col).alias("id"), F.lit(0).alias("kind"), F.lit(None).cast("long"), F.lit(""), F.col("audit"), F.lit(False))
    rows = ordered.union(edits).repartition("id").sortWithinPartitions("id", "kind", F.asc_nulls_first("turn"), "role", "text", "again")
    schema = with_id(rows, "place long, role string, text string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, stand, place = iter(()), START, 0
        for batch in batches:
            found = []
            for row, (kind, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kind", "role", "text")), strict=True)):
                if kind == 0:
                    # The edits up to each turn; the last one also has what is inserted at the end.
                    steps, stand, place = re.finditer(r"I*[KRD](?:I+$)?", text), START, 0
                    continue
                for edit in next(steps, [""])[0]:
                    if edit == "D":
                        continue
                    fits = role[:1] if edit == "K" else next(r for r in FOLLOWS[stand] if r != "s")
                    found.append((row, place, role if edit == "K" else NAMES[fits], "" if edit == "I" else text))
                    stand, place = FOLLOWS[stand][fits], place + 1
            columns = [list(c) for c in zip(*found, strict=True)] or [[]] * 4
            arrays = [batch.column("id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()), *(pa.array(c, pa.string()) for c in columns[2:])]
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in schema])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
