"""Repair of the turn structure of conversations.

A sound conversation is empty, or has an optional system message and then
user and assistant messages in turn, the assistant's last. ``repair`` finds the
cheapest edits that make it so: keep a message, give it another role, delete
it, or insert an empty one.

The search is a dynamic programme over messages, from the last to the first:
for each of four states (nothing yet, or the role before) the least cost of
what is still to come. Only the differences between the four costs matter for
the choice of edits, and few combinations of differences occur. So the change
that a block of four messages brings about is looked up in a table made once
for every combination and every possible block. To read off the edits, each
block is expanded from its end again, and its messages are then edited from
the first on, the alphabetically first edit of equally cheap ones each time.

A conversation of more than 1,024 messages is repaired in parts by several
tasks. The tables tell what each part does to any costs behind it; one short
chain over the parts then fixes the costs and the role at every joint.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import join_spread, number_rows
from ledgerspark.session import materialize, ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
SPACE = " \t\n\x0b\x0c\r"
PART = 1024
BLOCK = 4

#: Message kinds: must go; system, user, assistant or other role; in capitals if cut short.
SYMBOLS = "xsuaoSUAO"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each state besides a first system message.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}


def options(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of one message in a state: initial, cost and the state after it."""
    yield "D", DELETE, state
    if symbol == "x":
        return
    kind, extra = symbol.lower(), TRUNCATED * symbol.isupper()
    if kind == "s" and state == START:
        yield "K", extra, SYSTEM
    if kind == "u" and NEXT[state] == USER or kind == "a" and state == USER:
        yield "K", extra, NEXT[state]
    yield "R", REROLE + extra, NEXT[state]


def before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state in front of a message, given that behind it."""
    cost = [min(c + after[to] for _, c, to in options(symbol, state)) for state in range(4)]
    for _ in range(2):  # messages may be inserted first, at most two
        cost = [min(cost[state], INSERT + cost[NEXT[state]]) for state in range(4)]
    return tuple(cost)


class Tables:
    """The costs are known by number: ``costs[k]`` has the least cost from each state, less the smallest of the four."""

    def __init__(self) -> None:
        end = (0, 2 * INSERT, INSERT, 0)
        self.costs, self.edits, numbers, steps = [end], [], {end: 0}, []
        for after in self.costs:  # grows while it is read
            steps.append([])
            self.edits.append({})
            for symbol in SYMBOLS:
                cost = before(symbol, after)
                lowest = tuple(c - min(cost) for c in cost)
                if lowest not in numbers:
                    numbers[lowest] = len(self.costs)
                    self.costs.append(lowest)
                steps[-1].append(numbers[lowest])
                self.edits[-1][symbol] = [self._cheapest(symbol, state, after, cost) for state in range(4)]
        self.step = np.array(steps, np.uint8)
        # One more message in front at a time; blocks are numbered by their symbols, the first one counting most.
        self.block = self.step
        for _ in range(BLOCK - 1):
            self.block = self.step[self.block].transpose(0, 2, 1).reshape(len(steps), -1)
        self.numbers = {"".join(b): k for k, b in enumerate(itertools.product(SYMBOLS, repeat=BLOCK))}

    @staticmethod
    def _cheapest(symbol: str, state: int, after: tuple[int, ...], cost: tuple[int, ...]) -> tuple[str, int]:
        """Initials of the edits up to and with this message, and the state after it."""
        inserted = ""
        while True:
            found = {edit: to for edit, c, to in options(symbol, state) if c + after[to] == cost[state]}
            if INSERT + cost[NEXT[state]] == cost[state]:
                found["I"] = NEXT[state]
            edit = min(found)
            if edit != "I":
                return inserted + edit, found[edit]
            inserted, state = inserted + edit, found[edit]

    def blocks(self, symbols: str) -> list[str]:
        """The symbols in blocks. The first is filled up with messages that must go, which change no differences."""
        symbols = "x" * (-len(symbols) % BLOCK) + symbols
        return [symbols[k : k + BLOCK] for k in range(0, len(symbols), BLOCK)]

    def through(self, symbols: str) -> bytes:
        """For every number of costs behind ``symbols``, that of those in front."""
        costs = np.arange(len(self.costs), dtype=np.uint8)
        for block in reversed(self.blocks(symbols)):
            costs = self.block[costs, self.numbers[block]]
        return costs.tobytes()

    def trace(self, symbols: str, after: int = 0, state: int = START) -> tuple[list[str], list[int]]:
        """The initials of the edits up to and with each message, and the state in front of those edits; one more
        state at the end."""
        blocks, behind = self.blocks(symbols), [after]
        for block in reversed(blocks[1:]):
            behind.append(int(self.block[behind[-1], self.numbers[block]]))
        edits, states = [], [state]
        for block, costs in zip(blocks, reversed(behind), strict=True) if blocks else ():
            inside = [costs]
            for symbol in block[:0:-1]:
                inside.append(int(self.step[inside[-1], SYMBOLS.index(symbol)]))
            for symbol, costs_behind in zip(block, reversed(inside), strict=True):
                edit, state = self.edits[costs_behind][symbol][state]
                edits.append(edit)
                states.append(state)
        filled = len(edits) - len(symbols)
        return edits[filled:], states[filled:]


@cache
def tables() -> Tables:
    return Tables()


_EDITS = "array<struct<edit:string,item:int,role:string>>"


def _edits(symbols: pa.Array, after: pa.Array, start: pa.Array, last: pa.Array) -> pa.Array:
    """Each part's edits in order, with the message that they concern and the new role."""
    made = []
    for text, costs, state, ends in zip(symbols.to_pylist(), after.to_pylist(), start.to_pylist(), last.to_pylist(), strict=True):
        edits, states = tables().trace(text, costs, state)
        steps = []
        for item, edit in enumerate([*edits, "I" * (tables().costs[0][states[-1]] // INSERT) if ends else ""]):
            state = states[item]
            for e in edit:
                steps.append({"edit": e, "item": None if e == "I" else item, "role": ROLES[NEXT[state]] if e in "IR" else None})
                state = NEXT[state]
        made.append(steps)
    return pa.array(made, pa.list_(pa.struct([("edit", pa.string()), ("item", pa.int32()), ("role", pa.string())])))


def _through(symbols: pa.Array) -> pa.Array:
    return pa.array([tables().through(s) for s in symbols.to_pylist()], pa.binary())


def _costs_behind(through: pa.Array) -> pa.Array:
    """Number of the costs behind each part, from what every part of a conversation does to them."""
    found = []
    for parts in through.to_pylist():
        behind = [0]
        for part in parts[:0:-1]:
            behind.append(part[behind[-1]])
        found.append(behind[::-1])
    return pa.array(found, pa.list_(pa.int32()))


def _ends(symbols: pa.Array, after: pa.Array) -> pa.Array:
    """The state behind a part, for each in front of it."""
    return pa.array([[tables().trace(s, a, state)[1][-1] for state in range(4)] for s, a in zip(symbols.to_pylist(), after.to_pylist(), strict=True)], pa.list_(pa.int32()))


def _joints(parts: DataFrame) -> DataFrame:
    """``conversation, part`` with ``after`` (costs behind it), ``start`` (state in front) and ``last``."""
    whole = parts.select("conversation", F.struct("part", F.arrow_udf(_through, "binary")("symbols").alias("through")).alias("p")).groupBy("conversation").agg(F.array_sort(F.collect_list("p")).alias("p"))
    behind = whole.select("conversation", F.posexplode(F.arrow_udf(_costs_behind, "array<int>")("p.through")).alias("part", "after"))
    ends = parts.select("conversation", "part", "symbols").join(behind, ["conversation", "part"]).select("conversation", F.struct("part", "after", F.arrow_udf(_ends, "array<int>")("symbols", "after").alias("ends")).alias("p"))
    whole = ends.groupBy("conversation").agg(F.array_sort(F.collect_list("p")).alias("p"))
    # The states in front of the parts, one after the other.
    walk = F.aggregate("p", F.array(F.lit(START)), lambda seen, p: F.concat(seen, F.array(F.get(p["ends"], F.element_at(seen, -1)))))
    joints = whole.select("conversation", F.posexplode(F.arrays_zip(F.col("p.after").alias("after"), F.slice(walk, 1, F.size("p")).alias("start"))).alias("part", "j"), (F.size("p") - 1).alias("n"))
    return joints.select("conversation", "part", "j.after", "j.start", (F.col("part") == F.col("n")).alias("last"))


def repair(rows: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every conversation repaired, in parts of up to 1,024 messages: ``id``, ``part`` (from 0), ``items`` (the messages
    as found, each with its ``fault``), ``edits`` (``edit``: K keep, R new role, D delete, I insert; ``item``: the
    message's place in ``items``; ``role``: the new role), ``cost`` and ``messages`` (``role`` and ``text`` after repair).

    Faults, the first of which counts: ``blank`` (no text but white space, or null), ``duplicate`` (role and text came
    before), ``truncated`` (doesn't end in a full stop, exclamation or question mark). Blank messages and duplicates
    are always deleted. A truncated one may stay, at a price. Of equally cheap repairs the one whose initials come first
    in ASCII order is chosen.

    Messages stand in the order of ``turn``, nulls first; ties by role and text. Repeated rows are duplicates. A null
    or unknown role can't be kept. An id may be null. An empty table stays empty. Other columns are not looked at.
    """
    ship_package(rows.sparkSession)
    found = rows.select(F.col(id).alias("conversation"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    long = materialize(found.groupBy("conversation").agg(F.count("*").alias("n")).where(F.col("n") > PART).select(F.col("conversation").alias("of")), "long")
    is_long = F.col("conversation").eqNullSafe(F.col("of"))
    same = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    short = found.join(long, is_long, "left_anti").repartition("conversation").withColumn("again", F.row_number().over(same) > 1)
    parts = _parts(short.withColumn("part", F.lit(0)))
    joints = [F.lit(0).alias("after"), F.lit(START).alias("start"), F.lit(True).alias("last")]
    repaired = _repaired(parts.select("*", *joints))
    if not long.isEmpty():
        digest = F.sha2(F.to_json(F.struct("role", "text")), 256)
        numbered = materialize(number_rows(found.join(long, is_long, "left_semi").withColumn("digest", digest), ["conversation"], ["turn", "role", "text"]), "numbered")
        firsts = numbered.groupBy(F.struct("conversation").alias("key"), "digest").agg(F.min("at").alias("first"))
        numbered = join_spread(numbered.withColumn("key", F.struct("conversation")), firsts, ["key", "digest"]).withColumn("again", F.col("at") > F.col("first"))
        parts = materialize(_parts(numbered.withColumn("part", (F.col("at") / PART).cast("int"))), "parts")
        joints = _joints(parts.withColumn("conversation", F.struct("conversation")))
        parts = parts.withColumn("key", F.struct("conversation")).join(joints.withColumnRenamed("conversation", "key"), ["key", "part"]).drop("key")
        repaired = repaired.unionByName(_repaired(parts))
    return repaired.withColumnRenamed("conversation", id)


def _parts(rows: DataFrame) -> DataFrame:
    """The messages of each part in order, with their faults and symbols."""
    end = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    fault = F.when(F.coalesce(end, F.lit("")) == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    kind = F.substring("role", 1, 1)
    kind = F.when(kind.isin("s", "u", "a"), kind).otherwise("o")
    item = F.struct(F.col("turn").isNotNull().alias("dated"), "turn", "role", "text", "again", fault.alias("fault"), kind.alias("kind"))
    parts = rows.groupBy("conversation", "part").agg(F.sort_array(F.collect_list(item)).alias("items"))
    symbol = lambda i: F.when(i["fault"].isin("blank", "duplicate"), "x").when(i["fault"] == "truncated", F.upper(i["kind"])).otherwise(i["kind"])
    return parts.withColumn("symbols", F.array_join(F.transform("items", symbol), ""))


def _repaired(parts: DataFrame) -> DataFrame:
    edited = parts.withColumn("edits", F.arrow_udf(_edits, _EDITS).asNondeterministic()("symbols", "after", "start", "last"))
    item = lambda e: F.get(F.col("items"), e["item"])
    price = lambda e: F.when(e["edit"] == "D", DELETE).when(e["edit"] == "I", INSERT).otherwise(F.when(e["edit"] == "R", REROLE).otherwise(0) + F.when(item(e)["fault"] == "truncated", TRUNCATED).otherwise(0))
    message = lambda e: F.struct(F.coalesce(e["role"], item(e)["role"]).alias("role"), F.when(e["edit"] == "I", "").otherwise(item(e)["text"]).alias("text"))
    return edited.select(
        "conversation", "part", F.transform("items", lambda i: i.dropFields("dated", "again")).alias("items"), "edits",
        F.aggregate("edits", F.lit(0).cast("long"), lambda sum, e: sum + price(e)).alias("cost"),
        F.transform(F.filter("edits", lambda e: e["edit"] != "D"), message).alias("messages"),
    )


def summarise(repaired: DataFrame, id: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``repair``: ``gaps`` (turn numbers left out between the first and the last),
    the number of ``blank``, ``duplicate`` and ``truncated`` messages, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost``, ``audit`` (the edits' initials) and all ``messages``."""
    count = lambda fault: F.size(F.filter("items", lambda i: i["fault"] == fault)).cast("long").alias(fault)
    turns = F.filter("items.turn", lambda t: t.isNotNull())
    own = F.struct(
        "part", "cost", "messages", count("blank"), count("duplicate"), count("truncated"),
        F.array_join("items.kind", "").alias("kinds"), F.array_join("edits.edit", "").alias("audit"),
        F.array_min(turns).alias("low"), F.array_max(turns).alias("high"), F.size(F.array_distinct(turns)).cast("long").alias("turns"),
    )
    whole = repaired.groupBy(id).agg(F.sort_array(F.collect_list(own)).alias("p"))
    total = lambda field: F.aggregate(f"p.{field}", F.lit(0).cast("long"), lambda sum, n: sum + n)
    # A turn whose messages lie in two parts was counted in both.
    shared = F.aggregate("p", F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("high")), lambda s, p: F.struct(
        (s["n"] + F.when(s["high"] == p["low"], 1).otherwise(0)).alias("n"), F.coalesce(p["high"], s["high"]).cast("long").alias("high")))["n"]
    kinds = F.array_join("p.kinds", "")
    return whole.select(
        id,
        F.coalesce(F.array_max("p.high") - F.array_min("p.low") + 1 - total("turns") + shared, F.lit(0)).cast("long").alias("gaps"),
        *(total(f).alias(f) for f in ("blank", "duplicate", "truncated")),
        (F.length(kinds) - 1 - F.regexp_count(kinds, F.lit("(?=su|ua|au)"))).cast("long").alias("illegal"),
        total("cost").alias("cost"), F.array_join("p.audit", "").alias("audit"), F.flatten("p.messages").alias("messages"),
    )
