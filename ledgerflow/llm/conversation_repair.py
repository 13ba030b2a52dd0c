"""Conversations brought into the order system, user, assistant, user, ... at the lowest cost.

Every row is kept, given another role or deleted, and missing turns are
inserted.  The cheapest edits are found by iterative-deepening A*.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import inf
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# A state is the initial of the last role so far. What may follow it:
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ACCEPTED = ("", "a")
SPAN = 64

OUTPUT = "conv_id long, position long, turn long, edit string, fault string, illegal boolean, cost long, role string, text string"


def cheapest_edits(rows: list[tuple[str, str | None]], state: str, ends: tuple[str, ...], last: bool = True) -> tuple[int, str]:
    """Cost and initials of the cheapest edits that lead from ``state`` to one of ``ends``, which must be reachable.

    ``rows`` holds each row's role initial and fault.  Of several cheapest ways
    the first in ASCII order is returned.  Rows can be inserted after the last
    one only with ``last``.

    The search goes depth first, in ASCII order, through all ways within a
    bound, and raises the bound to the next possible cost until a way is found.
    ``left`` keeps what is known of the cost from each row and state to the end,
    so that no state that has failed within some cost is entered with it again.
    """
    sure = [0] * (len(rows) + 1)
    for i in range(len(rows) - 1, -1, -1):
        initial, fault = rows[i]
        sure[i] = sure[i + 1] + (DELETE_COST if fault in ("blank", "duplicate") else
                                 TRUNCATED_COST if fault else 0 if initial in ("s", "u", "a") else REROLE_COST)
    left: dict[tuple[int, str], float] = {}

    def steps(i: int, state: str) -> Iterator[tuple[str, int, int, str]]:
        turn = NEXT[state][-1]
        if i < len(rows):
            yield DELETE, DELETE_COST, i + 1, state
        if i < len(rows) or last:
            yield INSERT, INSERT_COST, i, turn
        if i < len(rows) and rows[i][1] not in ("blank", "duplicate"):
            initial, more = rows[i][0], TRUNCATED_COST if rows[i][1] else 0
            if initial and initial in NEXT[state]:
                yield KEEP, more, i + 1, initial
            yield REROLE, REROLE_COST + more, i + 1, turn

    def search(i: int, state: str, budget: float) -> str | None:
        if i == len(rows) and state in ends:
            return ""
        least = inf
        for edit, cost, j, after in steps(i, state):
            if cost + left.get((j, after), sure[j]) <= budget:
                rest = search(j, after, budget - cost)
                if rest is not None:
                    return edit + rest
            least = min(least, cost + left.get((j, after), sure[j]))
        left[i, state] = max(least, left.get((i, state), sure[i]))
        return None

    bound = sure[0]
    while (edits := search(0, state, bound)) is None:
        bound = left[0, state]
    return int(bound), edits


def reachable(rows: list[tuple[str, str | None]], state: str) -> set[str]:
    """The states in which edits of ``rows``, one at least, can end: only a row that is kept leads to a system turn."""
    system = state == "" and any(initial == "s" and fault in (None, "truncated") for initial, fault in rows)
    return {state, "u", "a"} | ({"s"} if system else set())


class Conversation:
    """One conversation, read and edited in spans of ``SPAN`` rows.

    ``ways`` holds, for each state that the rows so far can end in, the
    cheapest edits to get there.  What all of them have in common is settled
    and written, so only the rows after it are held.
    """

    def __init__(self, conv_id: int | None):
        self.conv_id, self.ways, self.rows, self.unread = conv_id, {"": (0, "")}, [], []
        self.state, self.position, self.previous = "", 0, None

    def add(self, row: dict) -> list[tuple]:
        written = self.read(False) if len(self.unread) == SPAN else []
        initial = row["role"][:1]
        row["illegal"] = self.previous is not None and self.previous + initial not in ("su", "ua", "au")
        self.previous = initial
        if row["fault"] in ("blank", "duplicate"):
            row["text"] = None
        self.unread.append(row)
        return written

    def read(self, last: bool) -> list[tuple]:
        """Search the span and return the rows that are settled by it, all of them if it is the ``last``."""
        codes = [(r["role"][:1], r["fault"]) for r in self.unread]
        ways = {}
        for state, (cost, edits) in self.ways.items():
            for ends in [ACCEPTED] if last else [(s,) for s in reachable(codes, state)]:
                more, rest = cheapest_edits(codes, state, ends, last)
                ways[ends] = min(ways.get(ends, (inf, "")), (cost + more, edits + rest))
        settled = commonprefix([edits for _, edits in ways.values()])
        self.ways = {ends[0]: (cost, edits[len(settled):]) for ends, (cost, edits) in ways.items()}
        self.rows, self.unread = self.rows + self.unread, []
        return self.edited(settled)

    def edited(self, edits: str) -> list[tuple]:
        out, used = [], 0
        for edit in edits:
            row = {"turn": None, "fault": None, "illegal": False, "role": None, "text": ""}
            if edit != INSERT:
                row = self.rows[used]
                used += 1
            cost = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
            role, text = row["role"], row["text"]
            if edit == DELETE:
                role = text = None
            else:
                cost += TRUNCATED_COST if row["fault"] else 0
                role = role if edit == KEEP else ROLES[NEXT[self.state][-1]]
                self.state = role[0]
            out.append((self.conv_id, self.position, row["turn"], edit, row["fault"], row["illegal"], cost, role, text))
            self.position += 1
        self.rows = self.rows[used:]
        return out


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in OUTPUT.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(n, types[c.split()[1]]) for n, c in zip(names, OUTPUT.split(", "))])
    written = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
    current = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if current is None or current.conv_id != row["conv_id"]:
                out += current.read(True) if current else []
                current = Conversation(row["conv_id"])
            out += current.add(row)
        if out:
            yield written(out)
    if current and (out := current.read(True)):
        yield written(out)


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The rows of every conversation with the edits that put it in order.

    A conversation is in order if its roles are user, assistant, user,
    assistant and so on, with or without a system turn first; or if it is
    empty.  A role counts by its initial.  A row's ``fault`` is the first that
    applies: ``blank`` (no text), ``duplicate`` (role and text occur earlier) or
    ``truncated`` (the text doesn't end in a full stop, an exclamation mark or a
    question mark).  Blank rows and duplicates are deleted.

    Returns a row per edit, numbered by ``position``: ``edit`` is K (kept), R
    (has another role now), D (deleted) or I (inserted, with an empty text);
    ``role`` and ``text`` are those after the edit, null if deleted; ``turn``
    is null if inserted.  ``illegal`` says that role and preceding role don't
    follow each other in a conversation in order, before any edit.

    A null role or text counts as one space, a null key as a key of its own.
    Rows are read by turn, nulls first; rows of one turn by role and text.
    An empty table gives an empty result.

    A conversation is read as a stream, in which only the rows whose edits are
    still open are held, so its length is not bounded by memory.
    """
    words = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(key).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        words(role).alias("role"), words(text).alias("text"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.repartition("conv_id").withColumn("copy", earlier)
    visible = F.rtrim("text", F.lit(BLANKS))
    fault = (F.when(visible == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "truncated"))
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    return ordered.drop("copy").mapInArrow(_repaired, OUTPUT)
