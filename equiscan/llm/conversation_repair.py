"""The cheapest repair of conversations whose turns are faulty or out of turn.

A repaired conversation is an optional system turn and then pairs of a user and an
assistant turn.  Each row is kept (``K``), given the other role (``R``), or deleted
(``D``); empty turns can be inserted (``I``) anywhere.  A row that is blank or repeats
an earlier one must go; a truncated row can stay at a cost.

The edits are paths through a lattice with a column for each row and, in each column,
a node for what the last turn was: nothing, system, user or assistant.  An auction
finds the shortest ones.  Every node has a price, never above its distance to the end.
A path grows from a node towards the neighbour that costs least with its price; where
all neighbours cost more than the node's price, the price is raised to the least of
them and the path gives the node up.  Columns are settled from the last row to the
first, so the prices ahead are final and only four nodes compete at a time.  Arcs that
cost exactly the difference of their prices lie on cheapest repairs; among them the
walk from the start takes the letter that comes first.

The lattice is cut into blocks of consecutive rows, so that a conversation with a large
part of all rows is shared by many tasks.  For each block that it crosses, costs between
all states at both ends are found first; chained, they tell in which state the cheapest
repair enters and leaves a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan.llm.numbering import numbered
from equiscan.llm.text import settle, text_chunks

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Rows of a block as a power of two.
BLOCK_BITS = 16

# States: the last turn so far is none, system, user or assistant.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: Turns to insert after the last row, and what they cost.
TAIL = (0, 2, 1, 0)
END = tuple(INSERT * turns for turns in TAIL)
#: More than any two states of a column can differ in their distance to the end.
FAR = 32

Prices = tuple[int, ...]
Batches = Iterator[pa.RecordBatch]


@cache
def settled(kind: int, ahead: Prices) -> tuple[Prices, int, tuple[tuple[str, int], ...]]:
    """Prices before a row, less their smallest; that one; and each state's first cheapest step.

    ``kind`` is the state that the row's own role leads to (0: none) plus 4 if it is
    truncated, or 8 if it must be deleted.  ``ahead`` are the prices after the row.  Both
    come in few combinations, so most rows find theirs here.
    """
    role, fault = kind % 4, kind // 4
    rows: list[list[tuple[int, str, int]]] = []
    for state, follower in enumerate(NEXT):
        arcs = [(DELETE, "D", state)]
        if fault < 2:
            arcs.append((REROLE + TRUNCATED * fault, "R", follower))
            if role == follower or (role == 1 and state == 0):
                arcs.append((TRUNCATED * fault, "K", role))
        rows.append(arcs)
    prices = [min(ahead)] * 4

    for origin in range(4):
        path = [origin]
        while True:
            here = path[-1]
            onward = min(cost + ahead[to] for cost, _, to in rows[here])
            inserted = INSERT + prices[NEXT[here]]
            if prices[here] < min(onward, inserted):
                prices[here] = min(onward, inserted)
                if len(path) > 1:
                    path.pop()
            elif prices[here] == onward:
                break
            else:
                path.append(NEXT[here])

    steps = []
    for state in range(4):
        letters, row = "", None
        while row is None:
            tight = [(letter, to) for cost, letter, to in rows[state] if prices[state] == cost + ahead[to]]
            if prices[state] == INSERT + prices[NEXT[state]]:
                tight.append(("I", NEXT[state]))
            letter, state = min(tight)
            letters += letter
            row = None if letter == "I" else letter
        steps.append((letters, state))
    least = min(prices)
    return tuple(p - least for p in prices), least, tuple(steps)


def cheapest(kinds: bytes, ends: Prices = END, entries: tuple[int, ...] = (0,)) -> list[tuple[int, list[str]]]:
    """From each entry state: the least cost, and each row's letters, inserted turns before it included.

    ``ends`` is what is left to pay in each state after the last row.
    """
    least = min(ends)
    prices, total, steps = tuple(p - least for p in ends), least, []
    for kind in reversed(kinds):
        prices, rise, moves = settled(kind, prices)
        total += rise
        steps.append(moves)
    found = []
    for state in entries:
        cost, letters = total + prices[state], []
        for moves in reversed(steps):
            step, state = moves[state]
            letters.append(step)
        found.append((cost, letters))
    return found


def repair_conversations(turns: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Every edit of the cheapest repairs, conversation by conversation and in order.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left
    out.  Rows are taken by ``turn``, nulls first, then by role and by a hash of the text.
    Returns ``conv_id``, ``turn`` (null if inserted), ``edit``, ``fault`` (blank, duplicate,
    truncated or null), ``old_role``, ``role``, ``text`` and ``cost``.  The repaired
    conversation is what isn't deleted.  Of equally cheap repairs the one whose letters come
    first is taken.  A null role is no role, a null text is blank, and null ids are one
    conversation.  Roles count by their first letter.  The rows of a conversation lie
    together in one partition, in order.
    """
    text = F.coalesce("text", F.lit(""))
    filled = text.rlike(r"[^\x20\x09-\x0D]")
    whole = text.rlike(r"[.!?][\x20\x09-\x0D]*\z")
    first = F.substring("role", 1, 1)
    role = F.when(first == "s", 1).when(first == "u", 2).when(first == "a", 3).otherwise(0)
    place = ["conv_id", "turn", "role", "_a", "_b"]
    hashes = [F.xxhash64(text).alias("_a"), F.xxhash64(text, F.lit(1)).alias("_b")]
    texts = turns.select("conv_id", "turn", "role", "text", *hashes)
    rows, _ = numbered(turns.select("conv_id", "turn", "role", *hashes, filled.alias("_filled"),
                                    (role + F.when(whole, 0).otherwise(4)).alias("_kind")), place)
    earliest = (rows.where("_filled").groupBy("conv_id", "role", "_a", "_b")
                .agg(F.min("_number").alias("_number")).select("_number", F.lit(True).alias("_new")))
    kind = F.when(F.col("_new"), F.col("_kind")).otherwise(8)
    rows = settle(rows.join(earliest, "_number", "left").select(
        F.shiftright("_number", block_bits).alias("_block"), "_number", *place, kind.cast("int").alias("_kind")))

    crossings = _crossings(rows)
    no = F.lit(None).cast("int")
    marked = rows.select("*", no.alias("_entry"), no.alias("_exit")).unionByName(crossings, allowMissingColumns=True)
    key = T.StructType([rows.schema[c] for c in place])
    edits = _by_block(marked).mapInArrow(
        _solve, T.StructType([*key, T.StructField("_letters", T.StringType()),
                              T.StructField("_truncated", T.BooleanType())]))
    # The edits of a row come just before its text; rows without any are deleted.
    both = edits.unionByName(texts, allowMissingColumns=True)
    out = T.StructType([turns.schema["conv_id"], turns.schema["turn"]]).add("edit", "string").add(
        "fault", "string").add("old_role", "string").add("role", "string").add("text", "string").add("cost", "integer")
    return (both.repartition("conv_id").sortWithinPartitions(*place, F.col("_letters").desc_nulls_last())
            .mapInArrow(_apply(out), out))


def _by_block(rows: DataFrame) -> DataFrame:
    return rows.repartition("_block").sortWithinPartitions("_block", "_number", F.col("_entry").desc_nulls_last())


def _blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """The rows of each block together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("_block").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1), len(blocks)]
        for start, end in zip(cuts, cuts[1:]):
            if held and start < end and held[-1].column("_block")[0].as_py() != blocks[start]:
                yield pa.concat_batches(held)
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _runs(values: list) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    start = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] != values[start]:
            yield start, i
            start = i


def _crossings(rows: DataFrame) -> DataFrame:
    """The states at both ends of each block's share of a conversation that crosses blocks."""
    share = T.StructType([T.StructField("_block", T.LongType()), T.StructField("_number", T.LongType()),
                          rows.schema["conv_id"], T.StructField("_costs", T.ArrayType(T.IntegerType()))])

    def shares(batches: Batches) -> Batches:
        for block in _blocks(batches):
            runs = [*_runs(block.column("conv_id").to_pylist())]
            kinds = block.column("_kind").to_numpy().astype(np.uint8).tobytes()
            edge = [runs[0], runs[-1]] if len(runs) > 1 else runs
            at = pa.array([start for start, _ in edge])
            yield pa.record_batch(
                [block.column("_block").take(at), block.column("_number").take(at),
                 block.column("conv_id").take(at),
                 pa.array([_between(kinds[start:end]) for start, end in edge], pa.list_(pa.int32()))],
                ["_block", "_number", "conv_id", "_costs"])

    def chain(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("_number")
        costs = np.array(parts.column("_costs").to_pylist(), np.int64).reshape(-1, 2, 4, 4)
        if len(costs) == 1:
            return parts.select(["_block", "_number", "conv_id"]).slice(0, 0).append_column(
                "_entry", pa.array([], pa.int32())).append_column("_exit", pa.array([], pa.int32()))
        ahead = [np.array(END)]
        for own, _ in costs[:0:-1]:
            ahead.append((own + ahead[-1]).min(axis=1))
        states = [0]
        for own, order in costs:
            total = own[states[-1]] + ahead.pop()
            states.append(int(np.lexsort((order[states[-1]], total))[0]))
        return (parts.select(["_block", "_number", "conv_id"])
                .append_column("_entry", pa.array(states[:-1], pa.int32()))
                .append_column("_exit", pa.array(states[1:], pa.int32())))

    found = rows.select("_block", "_number", "conv_id", "_kind", F.lit(None).alias("_entry"))
    out = T.StructType([*share.fields[:3], T.StructField("_entry", T.IntegerType()),
                        T.StructField("_exit", T.IntegerType())])
    return _by_block(found).mapInArrow(shares, share).groupBy("conv_id").applyInArrow(chain, out)


def _leaving(state: int) -> Prices:
    """Prices that make a repair end in ``state`` wherever that is possible."""
    return tuple(0 if other == state else FAR for other in range(4))


def _between(kinds: bytes) -> list[int]:
    """Costs from each entry to each exit state, then the order of their letters for each entry."""
    found = [cheapest(kinds, _leaving(state), (0, 1, 2, 3)) for state in range(4)]
    costs = [found[leave][enter][0] for enter in range(4) for leave in range(4)]
    order = []
    for enter in range(4):
        letters = ["".join(found[leave][enter][1]) for leave in range(4)]
        order += [sorted(letters).index(own) for own in letters]
    return costs + order


def _solve(batches: Batches) -> Batches:
    """The letters of every row that isn't deleted for being blank or a duplicate."""
    for block in _blocks(batches):
        entry, leave = (block.column(c).to_pylist() for c in ("_entry", "_exit"))
        kinds = block.column("_kind").fill_null(0).to_numpy().astype(np.uint8).tobytes()
        at, letters = [], []
        for start, end in _runs(block.column("conv_id").to_pylist()):
            ends, enter = END, 0
            if entry[start] is not None:
                ends, enter, start = _leaving(leave[start]), entry[start], start + 1
            own = kinds[start:end]
            for i, step in enumerate(cheapest(own, ends, (enter,))[0][1]):
                if own[i] < 8:
                    at.append(start + i)
                    letters.append(step)
        rows = block.take(pa.array(at, pa.int64()))
        truncated = rows.column("_kind").to_numpy() >= 4
        yield pa.record_batch([*(rows.column(c) for c in ("conv_id", "turn", "role", "_a", "_b")),
                               pa.array(letters, pa.string()), pa.array(truncated)],
                              ["conv_id", "turn", "role", "_a", "_b", "_letters", "_truncated"])


def _apply(schema: T.StructType):
    """Follow the letters through the texts."""
    names = schema.names

    def apply(batches: Batches) -> Batches:
        conv, state, plan, out = None, None, None, []

        def inserted(turns: int) -> Iterator[tuple]:
            nonlocal state
            for _ in range(turns):
                state = NEXT[state]
                yield conv, None, "I", None, None, ROLES[state], "", INSERT

        def edited(row: dict) -> Iterator[tuple]:
            nonlocal state
            letters, truncated = plan or ("D", False)
            yield from inserted(len(letters) - 1)
            edit, role, text = letters[-1], row["role"], row["text"] or ""
            fault = "truncated" if truncated else None if plan else \
                "duplicate" if text.strip("\t\n\x0b\x0c\r ") else "blank"
            if edit == "R":
                state = NEXT[state]
                role = ROLES[state]
            elif edit == "K":
                state = {"s": 1, "u": 2, "a": 3}[role[0]]
            cost = DELETE if edit == "D" else REROLE * (edit == "R") + TRUNCATED * truncated
            yield conv, row["turn"], edit, fault, row["role"], role, text, cost

        def batch() -> pa.RecordBatch:
            columns = zip(*out, strict=True)
            made = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            out.clear()
            return pa.record_batch(made, names)

        for rows in batches:
            kinds = [rows.schema.field("conv_id").type, rows.schema.field("turn").type, *[pa.string()] * 5, pa.int32()]
            for chunk in text_chunks(rows):
                for row in chunk.to_pylist():
                    if state is None or row["conv_id"] != conv:
                        if state is not None:
                            out.extend(inserted(TAIL[state]))
                        conv, state = row["conv_id"], 0
                    if row["_letters"] is not None:
                        plan = row["_letters"], row["_truncated"]
                    else:
                        out.extend(edited(row))
                        plan = None
                if out:
                    yield batch()
        if state:
            out.extend(inserted(TAIL[state]))
            if out:
                yield batch()

    return apply


def conversation_report(edits: DataFrame) -> DataFrame:
    """What was wrong with each repaired conversation, what its repair cost, and a checksum of it.

    ``edits`` comes straight from ``repair_conversations``.  ``gaps`` counts the turn
    numbers missing between the smallest and the largest one, ``illegal`` the neighbours
    that may not follow each other.  ``audit`` holds the letters of all edits;
    ``repaired_sha256`` belongs to the ``role:text`` lines that stay.  Texts are read one
    after another, so memory doesn't grow with a conversation, but for one letter a row.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    out = T.StructType([edits.schema["conv_id"], *[T.StructField(c, T.LongType()) for c in counts]]).add(
        "audit", "string").add("repaired_sha256", "string")

    def report(batches: Batches) -> Batches:
        now = None
        for rows in batches:
            done = []
            for chunk in text_chunks(rows):
                for row in chunk.to_pylist():
                    if now is None or row["conv_id"] != now.conv:
                        done += [now.row()] if now else []
                        now = _Report(row["conv_id"])
                    now.add(row)
            kind = rows.schema.field("conv_id").type
            if done:
                yield made(done, kind)
        if now:
            yield made([now.row()], kind)

    def made(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        types = [kind, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return pa.record_batch([pa.array(v, t) for v, t in zip(columns, types, strict=True)], out.names)

    return edits.mapInArrow(report, out)


class _Report:
    """The running sums of one conversation."""

    def __init__(self, conv):
        self.conv, self.letters, self.cost, self.illegal = conv, bytearray(), 0, 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.before = None
        self.turns, self.text, self.empty = 0, hashlib.sha256(), True

    def add(self, row: dict) -> None:
        self.letters += row["edit"].encode()
        self.cost += row["cost"]
        if row["fault"]:
            self.faults[row["fault"]] += 1
        if row["edit"] != "I":
            initial = (row["old_role"] or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if row["turn"] is not None and row["turn"] != self.last:
                self.first = row["turn"] if self.last is None else self.first
                self.last = row["turn"]
                self.turns += 1
        if row["edit"] != "D":
            self.text.update(("" if self.empty else "\n").encode() + f"{row['role']}:{row['text']}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.letters.decode(),
                self.text.hexdigest())
