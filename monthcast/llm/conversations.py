"""Repair of the turn structure of conversations by the cheapest edits.

A sound conversation is one optional system turn and then pairs of a user and an
assistant turn. Which edits reach that at the lowest cost follows from a table of
costs: for every row and every place in the pattern, what the rest will cost. The
rows are read backward first and only the costs at the ends of blocks are kept,
with about as many blocks as the longest block has rows. Walking forward, the costs
within each block are computed again from its end and followed. So a conversation
takes memory for the square root of its rows, while its texts pass by once.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.storage import text_or_empty
from monthcast.session import ship_package

#: Places in the pattern: at the start, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a role's first letter leads from each place that it fits.
FITS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The user or assistant turn that continues the pattern from each place, and where it leads.
WANTED = ("user", "user", "assistant", "user")
NEXT = (USER, USER, ASSISTANT, USER)

RENAME, REMOVE, ADD, CUT_SHORT = 2, 3, 2, 1
#: Costs after the last row: what the pattern still lacks at each place.
LAST = (0, 2 * ADD, ADD, 0)
#: Faults by the letter for them in a row's code. The first two mean that the row has to go.
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
#: Rows of a conversation's last block; each block before it has one more than the next.
LAST_BLOCK = 32

EDITS = "place long, edit string, turn long, role string, text string, old_role string, fault string, cost int"
SUMMARY = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


@lru_cache(maxsize=4096)
def _step(code: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Costs before a row from those after it, and from each place the edits at this row and where they lead.

    A row's code is the first letter of its role and the letter of its fault, or a
    space. Costs are given less the lowest one: edits depend on differences alone,
    of which there are few. Of equally cheap edits the first by letter is taken:
    D (delete), I (insert a turn before), K (keep), R (rename).
    """
    role, fault = code
    extra = CUT_SHORT if fault == "t" else 0
    ways = []
    for at in range(4):
        found = [(REMOVE + after[at], "D", at)]
        if fault not in "bd":
            found.append((RENAME + extra + after[NEXT[at]], "R", NEXT[at]))
            kept = FITS.get(role, {}).get(at)
            if kept is not None:
                found.append((extra + after[kept], "K", kept))
        ways.append(min(found))
    for _ in range(2):  # a third added turn would lead to a place seen before
        ways = [min(way, (ADD + ways[NEXT[at]][0], "I" + ways[NEXT[at]][1], ways[NEXT[at]][2])) for at, way in enumerate(ways)]
    lowest = min(way[0] for way in ways)
    return tuple(way[0] - lowest for way in ways), tuple(way[1:] for way in ways)


def _backward(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The blocks of every conversation, the last one first.

    ``rows`` are (conversation, key, code), the last row first. Yields the
    conversation, the key of the block's first row, its codes, the costs after it
    and its number from the end.
    """
    now, key, codes, costs, end, number = None, (), [], LAST, LAST, 0
    for conv_id, row_key, code in rows:
        other = conv_id != now
        if codes and (other or len(codes) == LAST_BLOCK + number):
            yield now, *key, "".join(reversed(codes)), end, number
            codes, end, number = [], costs, number + 1
        if other:
            now, codes, costs, end, number = conv_id, [], LAST, LAST, 0
        key = row_key
        codes.append(code)
        costs, _ = _step(code, costs)
    if codes:
        yield now, *key, "".join(reversed(codes)), end, number


def _forward(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The edits of every conversation in order.

    ``rows`` are (conversation, turn, role, text, codes, costs, number) in order; a
    block comes before its first row, without a text.
    """
    now, at, place, blocks, ways, number = None, START, 0, deque(), deque(), 0
    for conv_id, turn, role, text, codes, costs, block in rows:
        if codes is not None:
            if conv_id != now or (not blocks and not ways and number == 0):
                now, at, place = conv_id, START, 0
            blocks.append((codes, tuple(costs), block))
            number = block
            continue
        if not ways:
            codes, costs, block = blocks.popleft()
            for i in range(len(codes) - 2, -1, -2):
                costs, moves = _step(codes[i : i + 2], costs)
                ways.appendleft((codes[i + 1], moves))
        fault, moves = ways.popleft()
        edits, after = moves[at]
        if not ways and not blocks and number == 0:
            edits += "I" * (LAST[after] // ADD)
        for edit in edits:
            wanted = WANTED[at]
            if edit == "I":
                yield conv_id, place, edit, None, wanted, "", None, None, ADD
                at = NEXT[at]
            else:
                cost = {"D": REMOVE, "K": 0, "R": RENAME}[edit] + (CUT_SHORT if fault == "t" and edit != "D" else 0)
                yield conv_id, place, edit, turn, wanted if edit == "R" else role, text, role, FAULTS.get(fault), cost
                at = at if edit == "D" else NEXT[at] if edit == "R" else FITS[role[0]][at]
            place += 1


def _summaries(rows: Iterable[tuple]) -> Iterator[tuple]:
    """A row for each conversation from its edits in order."""
    now, open_ = None, False
    for conv_id, place, edit, turn, role, text, old_role, fault, cost in rows:
        if place == 0:
            if open_:
                yield now, *_closed(counts, turns, audit, digest)
            now, open_ = conv_id, True
            counts = dict.fromkeys([*FAULTS.values(), "illegal", "cost"], 0)
            turns, audit, digest, before, written = [None, None, 0], [], hashlib.sha256(), None, False
        audit.append(edit)
        counts["cost"] += cost
        if edit != "I":
            if fault:
                counts[fault] += 1
            if before is not None and before + old_role[:1] not in ("su", "ua", "au"):
                counts["illegal"] += 1
            before = old_role[:1]
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
        if edit != "D":
            digest.update((("\n" if written else "") + f"{role}:{text}").encode())
            written = True
    if open_:
        yield now, *_closed(counts, turns, audit, digest)


def _closed(counts: dict[str, int], turns: list, audit: list[str], digest) -> tuple:
    first, last, distinct = turns
    return (0 if first is None else last - first + 1 - distinct, *counts.values(), "".join(audit), digest.hexdigest())


def _streamed(rows: DataFrame, columns: list[str], work, schema: str) -> DataFrame:
    """``work`` applied to all rows of a partition as one stream of tuples; its first column is ``conv_id``.

    Batches are bounded by rows and by length of text on both sides.
    """
    id_type = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *(part.split()[0] for part in schema.split(", "))]
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        types = [first.schema.field("conv_id").type, *(kinds[part.split()[1]] for part in schema.split(", "))]

        def tuples() -> Iterator[tuple]:
            for batch in chain([first], batches):
                yield from zip(*[batch[c].to_pylist() for c in columns])

        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*held), types)], names)

        held, size = [], 0
        for row in work(tuples()):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(held) == 2000 or size > 1 << 22:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return rows.mapInArrow(run, f"conv_id {id_type}, {schema}")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give every conversation of ``turns`` its pattern, in order.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out.
    A row for each edit: ``conv_id``, its ``place`` from 0, ``edit`` (D delete, I
    insert, K keep, R rename), ``turn``, the ``role`` and ``text`` that it leaves or,
    for D, deletes, ``old_role``, ``fault`` and ``cost``. The repaired conversation is
    every row but D.

    Faults are ``blank`` (white space alone), ``duplicate`` (an earlier row has the
    same role and text) and ``truncated`` (no full stop, exclamation or question mark
    at the end); the first that applies counts. Blank and duplicate rows are deleted.
    A delete costs 3, an insert or a new role 2, a truncated row that stays 1. Of
    equally cheap edits the first in letters is taken.

    Rows follow their turn, those without one first; rows of one turn follow their
    role and then a digest of the text. A null role or text is empty. Rows without
    ``conv_id`` are one conversation. A conversation is read by one task, as a stream.
    """
    ship_package(turns.sparkSession)
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256))

    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy(F.asc_nulls_first("turn")))
    filled, ended = F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("text").rlike(ENDED)
    short = rows.select("conv_id", "turn", "role", "digest", filled.alias("filled"), ended.alias("ended"))
    short = short.repartition("conv_id").withColumn("copy", copy)
    fault = F.when(~F.col("filled"), "b").when(F.col("copy") > 1, "d").when(~F.col("ended"), "t").otherwise(" ")
    initial = F.when(F.substring("role", 1, 1).isin(*FITS), F.substring("role", 1, 1)).otherwise("?")
    last_first = [F.desc("conv_id"), F.desc_nulls_last("turn"), F.desc("role"), F.desc("digest"), F.desc("copy")]
    coded = short.withColumn("code", F.concat(initial, fault)).sortWithinPartitions(*last_first)
    blocks = _streamed(
        coded, ["conv_id", "turn", "role", "digest", "code"], lambda found: _backward((i, (t, r, d), c) for i, t, r, d, c in found),
        "turn long, role string, digest string, codes string, costs array<int>, number int",
    )

    both = rows.unionByName(blocks, allowMissingColumns=True).repartition("conv_id")
    in_order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest", F.col("codes").isNull(), F.desc("number")]
    return _streamed(both.sortWithinPartitions(*in_order), ["conv_id", "turn", "role", "text", "codes", "costs", "number"], _forward, EDITS)


def summarize_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, and its repair as by :func:`repair_turns`.

    ``gaps`` counts the turns missing between the first and the last; ``blank``,
    ``duplicate`` and ``truncated`` the faults; ``illegal`` the neighbours whose roles
    don't follow each other; ``cost`` the edits, whose letters ``audit`` lists.
    ``repaired_sha256`` is the digest of the repaired turns, each as ``role:text`` on a
    line of its own.
    """
    edits = repair_turns(turns)
    return _streamed(edits, edits.columns, _summaries, SUMMARY)
