"""Conversation repair against a search of all edits.  All turns here are made up for the tests."""

import random
from functools import cache

from pitchside.llm.conversation_repair import cheapest_edits, repair_conversations


def all_edits(kinds):
    """The least (cost, edits) over every way to repair turns of these kinds."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserted):
        ways = [(0, "")] if i == len(kinds) and last in ("", "a") else []
        add = lambda cost, edit, way: ways.append((cost + way[0], edit + way[1])) if way else None
        if inserted < 3:
            add(3, "I", rest(i, follows[last], inserted + 1))
        if i < len(kinds):
            add(4, "D", rest(i + 1, last, 0))
            if kinds[i]:
                role, more = "sua?"[(kinds[i] - 1) // 2], 3 * ((kinds[i] - 1) % 2)
                if role == follows[last] or (role == "s" and last == ""):
                    add(more, "K", rest(i + 1, role, 0))
                add(3 + more, "R", rest(i + 1, follows[last], 0))
        return min(ways, default=None)

    return rest(0, "", 0)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(1)
    for _ in range(5000):
        kinds = bytes(draw.choice([0, 1, 2, 3, 3, 3, 4, 5, 5, 5, 6, 7, 8]) for _ in range(draw.randrange(14)))
        cost, edits = all_edits(kinds)
        assert cheapest_edits(kinds) == (edits, cost)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 3, "assistant", " "),
        (2, 5, "assistant", "Yes."), (2, None, "user", "Well?"), (2, 7, "user", "And"), (2, 8, "assistant", "So."),
        (3, 0, None, None), (4, 1, "tool", "42."), (4, 2, "assistant", "It is 42."), (None, 0, "user", "Who?"), (None, 1, "assistant", "Me."),
    ]
    turns = spark.createDataFrame([(*r, 9, "x") for r in rows], "conv_id long, turn long, role string, text string, step int, fault string").repartition(3)
    got = {}
    for r in sorted(repair_conversations(turns).collect(), key=lambda r: r.step):
        got.setdefault(r.conv_id, []).append((r.edit, r.role, r.text, r.fault))
    assert got[1] == [("K", "system", "Be kind.", None), ("K", "user", "Hello?", None), ("K", "assistant", "Hi.", None),
                      ("D", None, "Hi.", "duplicate"), ("D", None, " ", "blank")]
    assert got[2] == [("K", "user", "Well?", None), ("K", "assistant", "Yes.", None), ("K", "user", "And", "truncated"), ("K", "assistant", "So.", None)]
    assert got[3] == [("D", None, " ", "blank")]
    assert got[4] == [("R", "user", "42.", None), ("K", "assistant", "It is 42.", None)]
    assert [x[0] for x in got[None]] == ["K", "K"]
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_long_conversation(spark):
    turns = spark.range(30_001).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    edits = repair_conversations(turns.repartition(5)).orderBy("step").collect()
    assert [r.edit for r in edits] == ["K"] * 30_001 + ["I"] and [r.turn for r in edits[:-1]] == list(range(30_001))
