"""Repair of conversations whose turns got lost, doubled, cut short or mislabelled.

A sound conversation has an optional system turn and then pairs of user and
assistant turns.  The cheapest edits that lead there follow from a dynamic program
over the turns, with one cost for each of four states: nothing kept yet, or the role
of the last turn kept.  As in the method of the Four Russians, costs are normalised
by their minimum, which leaves a small set of cost vectors, and the effect of every
possible block of turns on each of them is tabled in advance.  A conversation is then
one lookup per block, from its end to its start.  To find the edits, each block is
expanded again from the costs behind it, and the first of all cheapest edits in
alphabetical order is taken at every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK = 4
SPACE = "".join(map(chr, (32, *range(9, 14))))
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# States: nothing kept yet, or the initial of the last role.  What may follow each, and the state to which a new turn leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEW = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
# Symbols of turns: role initial (any other role is "-"), the same with a truncated text, a turn to delete, and none at all.
INITIALS = "sua-"
TO_DELETE, NOTHING, SYMBOLS = 8, 9, 10
FAULTS = ("blank", "duplicate", "truncated")


class RepairTables:
    """Cost vectors and what a turn, and a block of turns, makes of them."""

    def __init__(self):
        end = self._with_inserts([0, np.inf, np.inf, 0])
        self.vectors, known = [end], {tuple(end): 0}
        turn_next, turn_cost, self.edits = [], [], []
        for vector in self.vectors:  # grows while it is read
            turn_next.append([])
            turn_cost.append([])
            self.edits.append([])
            for symbol in range(SYMBOLS):
                before = self._before(vector, symbol)
                least = min(before)
                normal = tuple(x - least for x in before)
                if normal not in known:
                    known[normal] = len(self.vectors)
                    self.vectors.append(list(normal))
                turn_next[-1].append(known[normal])
                turn_cost[-1].append(least)
                self.edits[-1].append([self._first_edits(vector, before, symbol, state) for state in range(4)])
        self.turn_next = turn_next
        one_next, one_cost = np.array(turn_next), np.array(turn_cost, np.int64)
        self.next, self.cost = one_next, one_cost
        for _ in range(BLOCK - 1):  # one more turn in front of the block
            self.next, self.cost = (
                one_next[self.next].transpose(0, 2, 1).reshape(len(one_next), -1),
                (one_cost[self.next] + self.cost[:, :, None]).transpose(0, 2, 1).reshape(len(one_next), -1))

    @staticmethod
    def _with_inserts(costs: list[float]) -> list[float]:
        for _ in range(2):
            costs = [min(cost, INSERT + costs[NEW[state]]) for state, cost in enumerate(costs)]
        return costs

    @staticmethod
    def _choices(vector: list[float], symbol: int, state: int) -> Iterator[tuple[str, int, float]]:
        """Edits of one turn in alphabetical order, each with the next state and the cost from here on."""
        if symbol == NOTHING:
            yield "", state, vector[state]
            return
        yield "D", state, DELETE + vector[state]
        if symbol != TO_DELETE:
            extra = TRUNCATED * (symbol // len(INITIALS))
            kept = FOLLOWS[state].get(INITIALS[symbol % len(INITIALS)])
            if kept is not None:
                yield "K", kept, extra + vector[kept]
            yield "R", NEW[state], REROLE + extra + vector[NEW[state]]

    def _before(self, vector: list[float], symbol: int) -> list[float]:
        """Costs before a turn, given those behind it."""
        return self._with_inserts([min(cost for *_, cost in self._choices(vector, symbol, state)) for state in range(4)])

    def _first_edits(self, vector: list[float], before: list[float], symbol: int, state: int) -> tuple[str, int]:
        """The alphabetically first of the cheapest edits up to and with one turn, and the state they lead to."""
        edits = ""
        while True:
            cheapest = {edit: after for edit, after, cost in self._choices(vector, symbol, state) if cost == before[state]}
            insert = symbol != NOTHING and INSERT + before[NEW[state]] == before[state]
            first = min([*cheapest, *["I"] * insert])
            edits += first
            if first != "I":
                return edits, cheapest[first]
            state = NEW[state]

    def repair(self, symbols: bytes) -> tuple[int, list[str]]:
        """The least cost of a conversation, and the edits at each of its turns and at its end."""
        padding = -len(symbols) % BLOCK
        turns = np.frombuffer(bytes([NOTHING]) * padding + symbols, np.uint8).reshape(-1, BLOCK)
        blocks = turns.astype(np.int64) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
        behind, cost = [0], 0
        for block in blocks[::-1].tolist():
            cost += int(self.cost[behind[-1], block])
            behind.append(int(self.next[behind[-1], block]))
        cost += int(self.vectors[behind.pop()][START])
        state, edits = START, []
        for block in turns.tolist():
            vectors = [behind.pop()]
            for symbol in block[:0:-1]:
                vectors.append(self.turn_next[vectors[-1]][symbol])
            for symbol in block:
                edit, state = self.edits[vectors.pop()][symbol][state]
                edits.append(edit)
        return cost, edits[padding:] + ["I" * (self.vectors[0][state] // INSERT)]


@cache
def repair_tables() -> RepairTables:
    """The tables, made once per process."""
    return RepairTables()


class Conversation:
    """What is known of one conversation while its turns, and then its texts, are read."""

    def __init__(self, key):
        self.key, self.symbols, self.counts = key, bytearray(), [0] * len(FAULTS)
        self.illegal, self.initial, self.turns, self.first, self.last = 0, None, 0, None, None
        self.cost, self.edits, self.at, self.state = 0, None, 0, START
        self.digest, self.empty = hashlib.sha256(), True

    def add_turn(self, turn: int | None, initial: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if fault:
            self.counts[fault - 1] += 1
        kind = INITIALS.find(initial) if initial else -1
        self.symbols.append(TO_DELETE if fault in (1, 2) else kind % len(INITIALS) + len(INITIALS) * (fault == 3))

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _apply(self, edits: str, role: str, text: str) -> None:
        for edit in edits:
            if edit == "K":
                self.state = FOLLOWS[self.state][role[0]]
                self._write(role, text)
            elif edit != "D":
                self.state = NEW[self.state]
                self._write(ROLES[self.state], text if edit == "R" else "")

    def solve(self) -> None:
        if self.edits is None:
            self.cost, self.edits = repair_tables().repair(bytes(self.symbols))

    def add_text(self, role: str, text: str) -> None:
        self.solve()
        self._apply(self.edits[self.at], role, text)
        self.at += 1

    def result(self) -> tuple:
        self._apply(self.edits[-1], "", "")
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.counts, self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest())


def _fault(text: Column, again: Column) -> Column:
    """Number of a turn's first fault, from 1, or 0."""
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    return F.when(end == "", 1).when(again, 2).when(~end.isin(".", "!", "?"), 3).otherwise(0)


def repaired(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults, the cheapest repair and a digest of the result.

    Turns go by number, those without one first, and equal numbers by role and text hash.  A null role or
    text counts as a space.  The first fault of a turn counts: ``blank`` text,
    ``duplicate`` (role and text came before), ``truncated`` (the text does not end
    in one of ``.!?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles cannot follow each other.

    A repair may keep turns (K), give them another role (R, 1), delete them (D, 2,
    the only way with blank and duplicate ones) and insert empty ones (I, 5); truncated
    turns that stay cost 5.  ``audit`` has the edits in order, and among equally
    cheap ones those that come first in the alphabet.  ``repaired_sha256`` is that of
    the lines ``role:text`` that remain.

    A conversation of any length is read as a stream, by one task since a digest
    has an order: first the signs of its turns, of which a byte each is kept,
    then its texts.
    """
    kind = turns.schema[key].dataType
    rows = turns.select(F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit(" ")).alias("role"),
                        F.coalesce(F.col(f"`{text}`"), F.lit(" ")).alias("text")).withColumn("hash", F.unhex(F.md5("text")))
    again = F.row_number().over(Window.partitionBy("key", "role", "hash").orderBy("turn")) > 1
    signs = rows.withColumn("fault", _fault(F.col("text"), F.lit(False))).drop("text").withColumn("again", again)
    signs = signs.withColumn("fault", F.when(F.col("again") & (F.col("fault") != 1), 2).otherwise(F.col("fault")))
    both = signs.withColumn("text", F.lit(None).cast("string")).unionByName(
        rows.withColumns({"fault": F.lit(None).cast("int"), "again": F.lit(None).cast("boolean")}))
    columns = ["key", "turn", "role", "fault", "text"]
    sorted_rows = (both.repartition("key").sortWithinPartitions("key", F.col("fault").isNull(), "turn", "role", "hash", "again").select(*columns))
    schema = T.StructType([T.StructField(key, kind), *[T.StructField(name, T.LongType()) for name in ("gaps", *FAULTS, "illegal", "cost")],
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for value, turn, role, fault, text in zip(*(column.to_pylist() for column in batch.columns)):
                if current is None or current.key != value:
                    if current:
                        done.append(current.result())
                    current = Conversation(value)
                if fault is None:
                    current.add_text(role, text)
                else:
                    current.add_turn(turn, role[:1], fault)
            yield from output(done, batch.schema.field(0).type)
        if current:
            yield from output([current.result()], batch.schema.field(0).type)

    def output(done: list[tuple], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        if done:
            types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*done), types)], schema.names)

    return sorted_rows.mapInArrow(read, schema)
