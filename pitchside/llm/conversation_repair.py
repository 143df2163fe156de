"""Cheapest repair of conversations whose turns are out of order, missing, empty or repeated.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn.  Four edits lead there: keep a turn, give it the other role, delete it, or insert an
empty one.  What the rest of a conversation costs depends only on where in that pattern the
repaired turns before it stopped: four places, so four costs.

These costs follow from those one turn later, and, less their least value, take few forms.
So the step over every possible block of turns is worked out once and looked up afterwards
(the method of the Four Russians).  Blocks are looked up from a conversation's end to its
start.  Then each is opened again, from the start on, to choose its edits; among equally
cheap ones the first in alphabetical order wins.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.llm.words import WORD

#: What an edit costs.  An unfinished turn that stays costs more.
DELETE, INSERT, REROLE, UNFINISHED = 4, 3, 3, 3
#: Turns in a block.
BLOCK = 4

# Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # where a new user or assistant turn leads
_AT_END = (0, 2 * INSERT, INSERT, 0)
# Kinds of turns: 0 has to go; the others are 1 + twice the role's number here, plus 1 if unfinished.
_ROLES = "sua"  # initials of roles that can be kept; any other role has the number 3
_KINDS = 1 + 2 * (len(_ROLES) + 1)


def _options(kind: int, place: int) -> list[tuple[str, int, int]]:
    """The edits of a turn at a place in the pattern: initial, cost, and the place they lead to."""
    out = [("D", DELETE, place)]
    if kind:
        role, more = (kind - 1) // 2, UNFINISHED * ((kind - 1) % 2)
        kept = {(0, _START): _SYSTEM, (1, _START): _USER, (1, _SYSTEM): _USER, (1, _ASSISTANT): _USER, (2, _USER): _ASSISTANT}.get((role, place))
        if kept is not None:
            out.append(("K", more, kept))
        out.append(("R", REROLE + more, _NEXT[place]))
    return out


def _before(kind: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each place before a turn of this kind, given those after it."""
    costs = [min(cost + after[to] for _, cost, to in _options(kind, place)) for place in range(4)]
    for _ in range(2):  # at most two inserted turns in a row can pay
        costs = [min(costs[place], INSERT + costs[_NEXT[place]]) for place in range(4)]
    return tuple(costs)


@cache
def _block_table() -> tuple[dict, dict]:
    """For every form that costs can take, and every block: the form before the block, and what to add.

    Forms are numbered in the order found.  Returns the numbers of the forms and the table,
    whose keys join a form's number and the kinds of the block's turns.
    """
    single, numbers, waiting = {}, {_AT_END: 0}, [_AT_END]
    while waiting:
        form = waiting.pop()
        for kind in range(_KINDS):
            costs = _before(kind, form)
            least = min(costs)
            other = tuple(c - least for c in costs)
            if other not in numbers:
                numbers[other] = len(numbers)
                waiting.append(other)
            single[numbers[form], kind] = numbers[other], least
    table = {}
    for form in numbers.values():
        for block in itertools.product(range(_KINDS), repeat=BLOCK):
            at, added = form, 0
            for kind in reversed(block):
                at, more = single[at, kind]
                added += more
            table[form, bytes(block)] = at, added
    return numbers, table


def cheapest_edits(kinds: bytes) -> tuple[str, int]:
    """Initials of the cheapest edits of a conversation (``K``, ``R``, ``D``, ``I``), and their cost."""
    numbers, table = _block_table()
    forms = list(numbers)
    first = len(kinds) % BLOCK  # an incomplete block comes first
    form, total, after = 0, 0, []
    for end in range(len(kinds), first, -BLOCK):
        after.append(form)
        form, added = table[form, kinds[end - BLOCK:end]]
        total += added
    after.append(form)
    blocks = [kinds[:first], *(kinds[at:at + BLOCK] for at in range(first, len(kinds), BLOCK))]
    edits, place, cost = [], _START, 0
    for block, form in zip(blocks, reversed(after)):
        costs = [forms[form]]
        for kind in reversed(block):
            costs.append(_before(kind, costs[-1]))
        for kind in block:
            here, then = costs.pop(), costs[-1]
            while True:
                insert = [("I", INSERT, _NEXT[place])] if here[_NEXT[place]] + INSERT == here[place] else []
                keep = [x for x in _options(kind, place) if x[1] + then[x[2]] == here[place]]
                edit, price, place = min(keep + insert)
                edits.append(edit)
                cost += price
                if edit != "I":
                    break
    while place not in (_START, _ASSISTANT):
        edits.append("I")
        cost, place = cost + INSERT, _NEXT[place]
    return "".join(edits), cost


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and faults of each conversation, one letter each, from rows in order of turns."""
    conv, faults, kinds, done = None, [], bytearray(), []

    def close():
        if kinds:
            done.append((conv, cheapest_edits(bytes(kinds))[0], "".join(faults)))

    for batch in batches:
        key_type = batch.schema.field("conv").type
        for key, fault, kind in zip(*(batch.column(c).to_pylist() for c in ("conv", "fault", "kind"))):
            if key != conv:
                close()
                conv, faults, kinds = key, [], bytearray()
            faults.append(fault[0] if fault else " ")
            kinds.append(kind)
        yield _batch(done, [key_type, pa.string(), pa.string()], ["conv", "edits", "faults"])
        done = []
    close()
    if done:
        yield _batch(done, [key_type, pa.string(), pa.string()], ["conv", "edits", "faults"])


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, types)], names)


_FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
_OUT = ["conv", "step", "edit", "turn", "old_role", "role", "text", "fault"]


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit, from turns in order; a row with its edits comes before each conversation."""
    for batch in batches:
        out: list[tuple] = []
        types = [batch.schema.field("conv").type, pa.int64(), pa.string(), batch.schema.field("turn").type, *[pa.string()] * 4]
        for conv, plan, own_faults, turn, old, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "edits", "faults", "turn", "role", "text"))):
            if plan is not None:
                edits, faults, at, place = plan, iter(own_faults), 0, _START
            else:
                edit, role = edits[at], old
                if edit == "K" and old[0] == "s":
                    place = _SYSTEM
                elif edit != "D":
                    place = _NEXT[place]
                if edit == "R":
                    role = "user" if place == _USER else "assistant"
                out.append((conv, at, edit, turn, old, None if edit == "D" else role, text, _FAULTS.get(next(faults))))
                at += 1
            while edits[at:at + 1] == "I":
                place = _NEXT[place]
                out.append((conv, at, "I", None, None, "user" if place == _USER else "assistant", "", None))
                at += 1
        yield _batch(out, types, _OUT)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits that make every conversation sound at the least cost, one row each.

    Turns are taken by ``turn``, nulls first; those that share a number, by role and text
    hash.  A turn's ``fault`` is its first of: ``blank`` (no words), ``duplicate`` (its role
    and text came earlier), ``truncated`` (does not end in ``.``, ``!`` or ``?``), or null.
    Blank and duplicate turns are always deleted.

    Returns ``conv_id``, ``step`` (the order of edits), ``edit`` (``K`` keep, ``R`` new role,
    ``D`` delete, ``I`` insert), ``turn``, ``old_role``, ``role`` (null if deleted), ``text``
    and ``fault``.  Rows without ``D`` are the repaired conversation.

    A null role or text is read as one space.  A null ``conv_id`` is a conversation like any
    other, and repeated rows are duplicates.  Other columns are ignored; no rows give no rows.
    Turns pass through their task one by one: of a whole conversation, only two letters for
    each turn are ever held.
    """
    space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), space(role).alias("role"), space(text).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    order = ["turn", "role", "digest"]
    unfinished = ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    small = rows.select("conv", *order, F.col("text").rlike(WORD).alias("said"), unfinished.alias("unfinished"))
    again = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn")) > 1
    fault = F.when(~F.col("said"), "blank").when(F.col("again"), "duplicate").when(F.col("unfinished"), "truncated")
    number = F.coalesce(F.nullif(F.instr(F.lit(_ROLES), F.substring("role", 1, 1)), F.lit(0)) - 1, F.lit(len(_ROLES)))
    number = F.when(F.length("role") > 0, number).otherwise(len(_ROLES))
    kind = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(1 + 2 * number + F.col("unfinished").cast("int"))
    judged = small.withColumn("again", again).withColumn("fault", fault).withColumn("kind", kind)

    key = rows.schema["conv"].dataType.simpleString()
    plans = judged.repartition("conv").sortWithinPartitions("conv", *order).select("conv", "fault", "kind").mapInArrow(
        _plan, f"conv {key}, edits string, faults string")
    stream = plans.unionByName(rows, allowMissingColumns=True).repartition("conv").sortWithinPartitions("conv", F.col("edits").isNull(), *order)
    number_type = rows.schema["turn"].dataType.simpleString()
    done = stream.select("conv", "edits", "faults", "turn", "role", "text").mapInArrow(
        _apply, f"conv {key}, step long, edit string, turn {number_type}, old_role string, role string, text string, fault string")
    return done.withColumnRenamed("conv", conv_id)
