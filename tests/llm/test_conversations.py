"""Conversation repair against a search through all edits. All chat turns are made up for the tests."""

import heapq
import itertools
import random
import re

from ledgerflow.llm import conversation_repair as repair

IN_ORDER = re.compile("(s?(ua)+)?")


def every_way(rows):
    """Cheapest cost and first audit by trying all edits, cheapest and smallest first."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, i, roles = heapq.heappop(queue)
        if i == len(rows) and IN_ORDER.fullmatch(roles):
            return cost, audit
        if (i, roles, audit) in seen or len(roles) > len(rows) + 3:
            continue
        seen.add((i, roles, audit))
        for r in "ua":
            heapq.heappush(queue, (cost + 3, audit + "I", i, roles + r))
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, roles))
            initial, fault = rows[i]
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + initial))
                for r in "ua":
                    heapq.heappush(queue, (cost + 3 + more, audit + "R", i + 1, roles + r))


def test_cheapest_edits_are_those_of_a_full_search():
    for n in range(4):
        for roles in itertools.product("sua ", repeat=n):
            rows = [(r, None) for r in roles]
            assert repair.cheapest_edits(rows, "", repair.ACCEPTED) == every_way(rows), rows
    rng = random.Random(3)
    for _ in range(150):
        rows = [(rng.choice("suax"), rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(4)]
        assert repair.cheapest_edits(rows, "", repair.ACCEPTED) == every_way(rows), rows


def _edits(rows, span):
    repair.SPAN, kept = span, repair.SPAN
    try:
        talk, out = repair.Conversation(1), []
        for i, (role, fault) in enumerate(rows):
            out += talk.add({"turn": i, "role": role, "text": f"{i}.", "fault": fault})
        return out + talk.read(True)
    finally:
        repair.SPAN = kept


def test_long_conversations_are_edited_alike_in_spans_of_any_length():
    rng = random.Random(5)
    for _ in range(40):
        rows = [(rng.choice(["system", "user", "assistant", "tool"]),
                 rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(40)]
        whole = _edits(rows, 100)
        assert _edits(rows, 7) == whole == _edits(rows, 1)
        assert IN_ORDER.fullmatch("".join(r[7][0] for r in whole if r[7]))


def test_repair_of_odd_rows(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 1, "assistant", "Yes?"), (1, 2, None, "So!"),
            (2, None, "assistant", "Well. \n"), (2, 5, "user", None), (3, 1, "user", "no end"), (None, 1, "system", "Be kind."),
            (4, 1, "system", " \t"), (5, 2, "user", "a." * 100_000), (5, 3, "assistant", "b!")]
    df = spark.createDataFrame([(*r, 7, "x") for r in rows],
                               "conv_id long, turn int, role string, text string, position int, fault string")
    out = repair.repair_conversations(df).collect()
    audit = {}
    for r in sorted(out, key=lambda r: r.position):
        audit[r.conv_id] = audit.get(r.conv_id, "") + r.edit
    assert audit == {1: "KKDD", 2: "IKD", 3: "D", None: "D", 4: "D", 5: "KK"}
    assert sum(r.cost for r in out if r.conv_id == 2) == 7
    assert {(r.fault, r.text) for r in out if r.conv_id == 3} == {("truncated", None)}
    assert repair.repair_conversations(df.limit(0)).count() == 0
