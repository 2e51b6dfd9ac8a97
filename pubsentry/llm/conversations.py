"""Repair damaged conversations with the cheapest possible edits.

A sound conversation is empty, or has an optional system turn and then one or
more user and assistant turns in alternation.  Blank and repeated turns go,
and the others are kept, given another role or dropped, and missing turns are
inserted, at least total cost.  Of equally cheap repairs that with the least
audit text (one letter an edit) is chosen.

Turns are put in one global order and cut into blocks of a bounded number of
turns, so that a very long conversation is worked on by many tasks.  A block
yields the cheapest edits from each state that a conversation can enter it
with; these short rows are then chained for each conversation.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3

# What a conversation ends with so far: nothing, a system, a user or an
# assistant turn.  After each, one role may be given to a turn.
NOTHING, LED, ASKED, ANSWERED = range(4)
NEXT = (ASKED, ASKED, ANSWERED, ASKED)
ROLE = ("user", "user", "assistant", "user")
# Letter of a kept turn and the state it leads to; L is a leading system turn
# (shown as K), which no later step could tell from the letters alone.
KEPT = {
    (NOTHING, "s"): ("L", LED),
    (NOTHING, "u"): ("K", ASKED),
    (LED, "u"): ("K", ASKED),
    (ASKED, "a"): ("K", ANSWERED),
    (ANSWERED, "u"): ("K", ASKED),
}

BLOCK_BITS = 14  # turns that one step looks at, as a power of two

PATHS = "array<struct<start:int,end:int,cost:bigint,edits:string>>"


class Audits:
    """Edit texts that share their beginnings as linked nodes.

    Each node holds its last letter, its ancestors 1, 2, 4, ... letters back
    and a rolling hash of its whole text; node 0 is the empty text."""

    MODULUS, BASE = (1 << 61) - 1, 1_000_003

    def __init__(self) -> None:
        self.letter, self.depth, self.digest, self.up = [""], [0], [0], [()]

    def add(self, node: int, letter: str) -> int:
        """The text of ``node`` with one more letter."""
        up, at, k = [node], node, 0
        while len(self.up[at]) > k:
            at = self.up[at][k]
            up.append(at)
            k += 1
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.digest.append((self.digest[node] * self.BASE + ord(letter)) % self.MODULUS)
        self.up.append(tuple(up))
        return len(self.letter) - 1

    def cut(self, node: int, depth: int) -> int:
        """The first ``depth`` letters of a node's text."""
        back = self.depth[node] - depth
        while back > 0:
            k = back.bit_length() - 1
            node = self.up[node][k]
            back -= 1 << k
        return node

    def less(self, a: int, b: int) -> bool:
        """Whether the text of ``a`` sorts before that of ``b``."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.cut(a, depth), self.cut(b, depth)
        if self.digest[x] != self.digest[y]:
            for k in reversed(range(len(self.up[x]))):
                if k < len(self.up[x]) and self.digest[self.up[x][k]] != self.digest[self.up[y][k]]:
                    x, y = self.up[x][k], self.up[y][k]
            differ = (self.letter[x], self.letter[y])
            x, y = self.up[x][0], self.up[y][0]
        else:
            differ = (self.depth[a], self.depth[b])
        # Equal hashes are checked: walk back to where both share a node.
        while x != y:
            if self.letter[x] != self.letter[y]:
                differ = (self.letter[x], self.letter[y])
            x, y = self.up[x][0], self.up[y][0]
        return differ[0] < differ[1]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))


def cheapest_edits(turns: list[tuple[str, str | None]], start: int) -> list[tuple[int, int, str]]:
    """``(end state, cost, edits)`` of the cheapest way from state ``start``
    over ``turns``, given as (role initial, fault), to each end state."""
    audits = Audits()
    cells: list[tuple[int, int] | None] = [None] * 4

    def offer(cells: list, to: int, cost: int, node: int, letter: str) -> None:
        old = cells[to]
        if old is None or cost < old[0]:
            cells[to] = (cost, audits.add(node, letter))
        elif cost == old[0]:
            new = audits.add(node, letter)
            if audits.less(new, old[1]):
                cells[to] = (cost, new)

    def insert(cells: list) -> None:
        for at in (NOTHING, LED, ANSWERED, ASKED):
            if cells[at]:
                offer(cells, NEXT[at], cells[at][0] + INSERT, cells[at][1], "I")

    cells[start] = (0, 0)
    insert(cells)
    for initial, fault in turns:
        new: list[tuple[int, int] | None] = [None] * 4
        extra = TRUNCATED if fault == "truncated" else 0
        for at, cell in enumerate(cells):
            if cell is None:
                continue
            cost, node = cell
            offer(new, at, cost + DELETE, node, "D")
            if fault not in ("blank", "duplicate"):
                if (at, initial) in KEPT:
                    letter, to = KEPT[at, initial]
                    offer(new, to, cost + KEEP + extra, node, letter)
                offer(new, NEXT[at], cost + REROLE + extra, node, "R")
        insert(new)
        cells = new
    return [(end, cell[0], audits.text(cell[1])) for end, cell in enumerate(cells) if cell]


def illegal(initials: Iterable[str]) -> int:
    """Neighbouring turns whose roles may not follow each other."""
    roles = list(initials)
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for part in range(0, batch.num_rows, 4096):
            yield from batch.slice(part, 4096).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, 4096)):
        yield pa.RecordBatch.from_pylist(part, schema)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in each block of ordered turns."""
    first = next(batches, None)
    if first is None:
        return
    path = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
    schema = pa.schema(
        [("conv", first.schema.field("conv").type), ("at", pa.int64()), ("illegal", pa.int64()),
         ("opening", pa.string()), ("closing", pa.string()), ("paths", pa.list_(path))]
    )

    def solved() -> Iterator[dict]:
        block = None
        for (here, conv), group in groupby(_rows(_chain(first, batches)), itemgetter("block", "conv")):
            turns = list(group)
            edits = [(t["initial"], t["fault"]) for t in turns]
            # Only the first conversation of a block can have begun before it.
            starts = range(4) if here != block else (NOTHING,)
            block = here
            yield {
                "conv": conv, "at": turns[0]["at"], "illegal": illegal(t["initial"] for t in turns),
                "opening": turns[0]["initial"], "closing": turns[-1]["initial"],
                "paths": [
                    {"start": s, "end": end, "cost": cost, "edits": text}
                    for s in starts for end, cost, text in cheapest_edits(edits, s)
                ],
            }

    yield from _batches(solved(), schema)


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def _before(a: tuple | None, b: tuple | None) -> bool:
    """Whether chained edits ``a`` read before ``b``.  Both are (previous
    link, state, edits) and have equally many links."""
    x, y = [], []
    while a is not b:
        x.append(a[2])
        y.append(b[2])
        a, b = a[0], b[0]
    return "".join(reversed(x)).replace("L", "K") < "".join(reversed(y)).replace("L", "K")


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose each conversation's cheapest way through its blocks."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema(
        [("conv", first.schema.field("conv").type), ("at", pa.int64()), ("state", pa.int32()),
         ("position", pa.int64()), ("edits", pa.string()), ("cost", pa.int64()), ("illegal", pa.int64())]
    )

    def linked() -> Iterator[dict]:
        for conv, group in groupby(_rows(_chain(first, batches)), itemgetter("conv")):
            best: dict[int, tuple[int, tuple | None]] = {NOTHING: (0, None)}
            starts, faults, closing = [], 0, None
            for part in group:
                new: dict[int, tuple[int, tuple | None]] = {}
                for p in part["paths"]:
                    if p["start"] not in best:
                        continue
                    cost, link = best[p["start"]]
                    found = (cost + p["cost"], (link, p["start"], p["edits"]))
                    old = new.get(p["end"])
                    if old is None or found[0] < old[0] or (found[0] == old[0] and _before(found[1], old[1])):
                        new[p["end"]] = found
                best = new
                faults += part["illegal"] + (illegal((closing, part["opening"])) if closing is not None else 0)
                closing = part["closing"]
                starts.append(part["at"])
            cost, link = min((best[s] for s in (NOTHING, ANSWERED) if s in best), key=itemgetter(0))
            for s in (NOTHING, ANSWERED):
                if s in best and best[s][0] == cost and _before(best[s][1], link):
                    link = best[s][1]
            links = []
            while link is not None:
                links.append(link)
                link = link[0]
            position = 0
            for at, (_, state, edits) in zip(starts, reversed(links), strict=True):
                yield {
                    "conv": conv, "at": at, "state": state, "position": position, "edits": edits,
                    "cost": cost if at == starts[0] else 0, "illegal": faults if at == starts[0] else 0,
                }
                position += len(edits) - edits.count("D")

    yield from _batches(linked(), schema)


def _write_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of the repaired conversations: where each comes from, or its
    role where the repair gives it one."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema(
        [("conv", first.schema.field("conv").type), ("position", pa.int64()), ("edit", pa.string()),
         ("at", pa.int64()), ("new_role", pa.string())]
    )

    def turns() -> Iterator[dict]:
        for part in _rows(_chain(first, batches)):
            at, state, position = part["at"], part["state"], part["position"]
            for letter in part["edits"]:
                if letter != "D":
                    given = ROLE[state] if letter in "RI" else None
                    source = at if letter != "I" else None
                    edit = letter.replace("L", "K")
                    yield {"conv": part["conv"], "position": position, "edit": edit, "at": source, "new_role": given}
                    position += 1
                    state = LED if letter == "L" else NEXT[state]
                at += letter != "I"

    yield from _batches(turns(), schema)


def repair_conversations(
    turns: DataFrame,
    *,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find faults in conversations and repair them.

    Returns two tables.  The first has one row per conversation: the id,
    ``gaps`` (turn numbers missing between the least and the greatest),
    ``blank``, ``duplicate`` and ``truncated`` turns (the first that holds
    counts), ``illegal`` neighbours, the repair's ``cost`` and its ``audit``
    (K keep, R give another role, D delete, I insert).  The second has the
    repaired turns: the id, ``position`` from 0, ``edit``, role and text.

    Turns are taken in the order of their number, null first; those of one
    number by role, then in a fixed order.  Null roles and texts count as
    empty, a null id as a conversation of its own.  Other columns are not
    read.  An empty table gives two empty tables."""
    conv_type = turns.schema[id_col].dataType
    role, text = (F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(f"`{id_col}`").alias("conv"), F.col(f"`{turn_col}`").alias("turn"), role.alias("role"), text.alias("text"))
    # Two hashes name a conversation's turns of equal role and text.
    same = [F.xxhash64("conv", "role", "text").alias("h1"), F.xxhash64(F.lit(1), "conv", "role", "text").alias("h2")]
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated")
    order = ["conv", "turn", "role", "h1", "h2"]
    ordered = materialize(
        rows.select("conv", "turn", "role", *same, fault.alias("fault"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()),
        "conversation-order",
    )
    originals = materialize(ordered.groupBy("h1", "h2").agg(F.min("at").alias("at")), "conversation-turns")
    marked = materialize(
        ordered.join(originals.select("at", F.lit(True).alias("new")), "at", "left").select(
            "conv", "turn", "at", F.substring("role", 1, 1).alias("initial"),
            F.when((F.col("fault") == "blank") | F.col("new"), F.col("fault")).otherwise("duplicate").alias("fault"),
        ),
        "conversation-faults",
    )

    def table(*columns: tuple[str, str]) -> T.StructType:
        rest = T.StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in columns))
        return T.StructType([T.StructField("conv", conv_type), *rest.fields])

    solved = (
        marked.select("conv", "at", "initial", "fault", F.shiftright("at", BLOCK_BITS).alias("block"))
        .repartition("block")
        .sortWithinPartitions("at")
        .mapInArrow(_solve, table(("at", "long"), ("illegal", "long"), ("opening", "string"), ("closing", "string"), ("paths", PATHS)))
    )
    linked = materialize(
        solved.repartition("conv")
        .sortWithinPartitions("conv", "at")
        .mapInArrow(
            _link,
            table(("at", "long"), ("state", "int"), ("position", "long"), ("edits", "string"), ("cost", "long"), ("illegal", "long")),
        ),
        "conversation-edits",
    )
    counted = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    pieces = F.array_sort(F.collect_list(F.struct("at", "edits")))
    audited = linked.groupBy("conv").agg(
        F.sum("illegal").alias("illegal"),
        F.sum("cost").alias("cost"),
        F.translate(F.array_join(F.transform(pieces, lambda p: p["edits"]), ""), "L", "K").alias("audit"),
    )
    findings = (
        counted.alias("a").join(audited.alias("b"), F.col("a.conv").eqNullSafe(F.col("b.conv")))
        .select(F.col("a.conv").alias(id_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    )
    edited = linked.mapInArrow(
        _write_out, table(("position", "long"), ("edit", "string"), ("at", "long"), ("new_role", "string"))
    )
    # A kept turn is the first of its role and text, so any copy has its text.
    texts = rows.select("role", "text", *same).groupBy("h1", "h2").agg(F.first(F.struct("role", "text")).alias("turn"))
    repaired = edited.join(originals, "at", "left").join(texts, ["h1", "h2"], "left").select(
        F.col("conv").alias(id_col),
        "position",
        "edit",
        F.coalesce("new_role", "turn.role").alias(role_col),
        F.coalesce("turn.text", F.lit("")).alias(text_col),
    )
    return findings, repaired
