"""Repair of damaged conversations by generalised LR parsing of their roles.

A conversation may open with a system turn and then holds pairs of a user and an assistant turn. The parser
reads the turns in order and tries every edit at once: keep a turn, delete it, give it another role, or
insert an empty one. What it has read stands on stacks that share their lower parts; two stacks with the
same top accept the same rest, so only the cheaper one lives on, and of equally cheap ones the one whose
edits come first in ASCII order. A complete pair is reduced at once, so there are four tops at most and the
work grows with the number of turns alone.

Edits are K (keep), R (another role), D (delete) and I (insert). Blank and repeated turns must go. A turn
that breaks off may stay at a price.

Turns are sorted by Spark and read as a stream. As soon as all stacks share their first edits, these are
given out and their texts forgotten, so a very long conversation doesn't fill the memory.

Defined results: null roles and texts count as empty; null turns come first; turns of equal number are put
in order by role, then text; rows without an id are one conversation; columns other than those named are
not read; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Top of the stack after reading a role on another top. An assistant's turn completes a pair.
SHIFT = {("start", "system"): "opened", ("start", "user"): "asked", ("opened", "user"): "asked",
         ("asked", "assistant"): "answered", ("answered", "user"): "asked"}
COMPLETE = ("start", "answered")
REROLE, DELETE, INSERT, BREAKS_OFF = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
#: Turns read between two looks at what all stacks share.
LOOK = 256
#: Characters of text in one batch of results, about.
BATCH_CHARS = 4_000_000
EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()),
                   ("fault", pa.string()), ("edit", pa.string()), ("repaired_role", pa.string())])
SUMMARY = pa.schema([*((name, pa.int64()) for name in (
    "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()), ("repaired_sha256", pa.string())])


def inserted(top: str) -> dict[str, tuple[str, ...]]:
    """The fewest inserted roles that lead from one top to each other one."""
    found, new = {top: ()}, [top]
    for here in new:
        for (before, role), after in SHIFT.items():
            if before == here and role != "system" and after not in found:
                found[after] = (*found[here], role)
                new.append(after)
    return found


INSERTED = {top: inserted(top) for top in ("start", "opened", "asked", "answered")}


class Parser:
    """Stacks of one conversation. Each step maps a top to the top below it and the edits between."""

    def __init__(self):
        self.tops = {"start": (0, 0)}                    # cost, and place among all by ASCII order
        self.steps: list[dict[str, tuple[str, str, tuple[str, ...]]]] = []

    def advance(self, ways: Iterator[tuple[str, str, int, str, tuple[str, ...]]]) -> None:
        """Take a step: (top, next top, price, edits, roles) of each way to do it."""
        best = {}
        for top, after, price, edits, roles in ways:
            cost, place = self.tops[top]
            way = (cost + price, place, edits), (top, edits, roles)
            if after not in best or way[0] < best[after][0]:
                best[after] = way
        order = sorted({key[1:] for key, _ in best.values()})
        self.tops = {after: (key[0], order.index(key[1:])) for after, (key, _) in best.items()}
        self.steps.append({after: step for after, (_, step) in best.items()})

    def read(self, role: str, fault: str | None) -> None:
        price = BREAKS_OFF if fault == "truncated" else 0

        def ways():
            for top in self.tops:
                yield top, top, DELETE, "D", ("",)
                if fault in ("blank", "duplicate"):
                    continue
                for middle, roles in INSERTED[top].items():
                    for new in ("system", "user", "assistant"):
                        after, kept = SHIFT.get((middle, new)), role[:1] == new[0]
                        if after and (kept or new != "system"):
                            yield (top, after, len(roles) * INSERT + price + (not kept) * REROLE,
                                   "I" * len(roles) + "RK"[kept], (*roles, role if kept else new))

        self.advance(ways())

    def end(self) -> list[tuple[str, tuple[str, ...]]]:
        """Complete the conversation and give out all edits left."""
        self.advance((top, "end", len(roles) * INSERT, "I" * len(roles), roles) for top in self.tops
                     for after, roles in INSERTED[top].items() if after in COMPLETE)
        return self.take(len(self.steps), "end")

    def shared(self) -> list[tuple[str, tuple[str, ...]]]:
        """Give out the first edits as far as all stacks share them."""
        tops = set(self.tops)
        for n in range(len(self.steps), 0, -1):
            if len(tops) == 1:
                return self.take(n, tops.pop())
            tops = {self.steps[n - 1][top][0] for top in tops}
        return []

    def take(self, n: int, top: str) -> list[tuple[str, tuple[str, ...]]]:
        """Edits and roles of the first ``n`` steps of the stack with this top after them."""
        found = []
        for step in reversed(self.steps[:n]):
            top, edits, roles = step[top]
            found.append((edits, roles))
        del self.steps[:n]
        return found[::-1]


def faults(turns: Iterator[tuple[str, str]]) -> Iterator[str | None]:
    """The first fault of each (role, text): blank, duplicate, truncated or none."""
    seen = set()
    for role, text in turns:
        known, size = xxhash.xxh3_128_intdigest(f"{len(role)}:{role}{text}"), len(seen)
        seen.add(known)
        text = text.rstrip(SPACE)
        yield ("blank" if not text else "duplicate" if len(seen) == size
               else None if text[-1] in ".!?" else "truncated")


def repair_turns(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(turn, role, text, fault, edit, repaired role) for each (turn, role, text) of one conversation, in
    order, and for each inserted turn."""
    parser, waiting = Parser(), []

    def settled(steps):
        for row, (edits, roles) in zip([*waiting, None], steps):
            for edit, role in zip(edits, roles, strict=True):
                yield (None, None, "", None, "I", role) if edit == "I" else (*row, edit, role or None)
        del waiting[:len(steps)]

    def read():
        for turn, role, text in turns:
            waiting.append([turn, role, text])
            yield role, text

    for fault in faults(read()):
        waiting[-1].append(fault)
        parser.read(waiting[-1][1], fault)
        if len(waiting) % LOOK == 0:
            yield from settled(parser.shared())
    yield from settled(parser.end())


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Id and rows of each conversation, from batches in which its rows follow one another."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    following = next(rows, None)
    while following is not None:
        conv_id = following[0]

        def members():
            nonlocal following
            while following is not None and following[0] == conv_id:
                row, following = following, None
                yield row[1:]
                following = next(rows, None)

        yield conv_id, members()


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def repair(rows: DataFrame) -> DataFrame:
    """Every turn of every conversation (``conv_id``, ``turn``, ``role``, ``text``) with its ``fault``,
    ``edit`` and ``repaired_role`` (null where deleted), and the inserted turns with null ``role``.

    The rows of a conversation follow one another in their repaired order.
    """
    def run(batches):
        found, size = [], 0
        for conv_id, turns in conversations(batches):
            for row in repair_turns(turns):
                found.append((conv_id, *row))
                size += len(row[2]) + 50
                if size > BATCH_CHARS:
                    yield record_batch(found, EDITS)
                    found, size = [], 0
        if found:
            yield record_batch(found, EDITS)

    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        run, from_arrow_schema(EDITS))


def summary(turns: Iterator[tuple]) -> tuple:
    """The row of one conversation in ``repair_summary``, without its id."""
    count = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    audit, text_hash, last, first, before, distinct = [], hashlib.sha256(), None, None, None, 0
    written = False
    for turn, role, text, fault, edit, repaired in turns:
        audit.append(edit)
        count["cost"] += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault:
            count[fault] += 1
            count["cost"] += BREAKS_OFF * (fault == "truncated" and edit != "D")
        if edit != "I":
            if before is not None:
                count["illegal"] += before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if turn is not None:
                first, distinct = turn if first is None else first, distinct + (turn != last)
                last = turn
        if edit != "D":
            text_hash.update(f"{chr(10) * written}{repaired}:{text}".encode())
            written = True
    if first is not None:
        count["gaps"] = last - first + 1 - distinct
    return *count.values(), "".join(audit), text_hash.hexdigest()


def repair_summary(rows: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers (``gaps``), turns by fault, neighbours whose roles
    don't follow each other (``illegal``), the ``cost`` of the repair, its edits in order (``audit``) and a
    digest of the repaired conversation."""
    def run(batches):
        found = []
        for conv_id, turns in conversations(batches):
            found.append((conv_id, *summary(turns)))
            if len(found) == 1000:
                yield record_batch(found, SUMMARY)
                found = []
        if found:
            yield record_batch(found, SUMMARY)

    # The turns arrive from the same task in the order in which the repair gave them out.
    return repair(rows).mapInArrow(run, from_arrow_schema(SUMMARY))
