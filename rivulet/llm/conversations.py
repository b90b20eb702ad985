"""Repair conversations whose turns are lost, repeated, cut off or given the wrong role.

A sound conversation may open with a system turn, and then user and assistant alternate, the user first and the
assistant last. Four edits lead there: keep a turn, give it another role, delete it, or insert an empty one. Blank
and repeated turns have to go. Wanted is the cheapest series of edits, and of equally cheap ones the first by its
letters (``D``, ``I``, ``K``, ``R``).

A depth-first branch-and-bound search finds it. A pass from the last turn to the first gives the least cost of
finishing from every turn and role, with no regard for letters. The search tries edits in the order of their
letters from an explicit stack, and drops a branch that cannot get below the cheapest result so far, or that
comes to a place that was reached before at the same cost or less. Branches come in the order of their letters, so
the earlier one also wins ties; when the stack is empty, the result is proved.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"
ENDS = (".", "!", "?")
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1

# Where a conversation stands: nothing yet, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# What a turn with a new role, or an inserted one, becomes there.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL = {"su", "ua", "au"}


def find_faults(turns: list[tuple[str, str]]) -> list[int]:
    """The first fault of each turn (role, text): blank, an earlier turn again, or cut off before its sentence ends."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(SPACES)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text.endswith(ENDS) else TRUNCATED)
        seen.add(turn)
    return faults


def _edits(state: int, initial: str, fault: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost and the state after it, in the order of the letters."""
    edits = [("D", DELETE, state)]
    if fault in (SOUND, TRUNCATED):
        extra = CUT_OFF * (fault == TRUNCATED)
        if (state, initial) in KEPT:
            edits.append(("K", KEEP + extra, KEPT[state, initial]))
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


def least_costs(initials: list[str], faults: list[int]) -> list[list[int]]:
    """For every turn and state, the least cost of all edits from there to a sound end."""
    last = [0, 2 * INSERT, INSERT, 0]
    costs = [last]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        now = [min(cost + last[after] for _, cost, after in _edits(state, initial, fault)) for state in range(4)]
        now[USER], now[ASSISTANT] = min(now[USER], INSERT + now[ASSISTANT]), min(now[ASSISTANT], INSERT + now[USER])
        last = [min(now[START], INSERT + now[USER]), min(now[SYSTEM], INSERT + now[USER]), now[USER], now[ASSISTANT]]
        costs.append(last)
    return costs[::-1]


def cheapest_edits(initials: list[str], faults: list[int]) -> tuple[int, str]:
    """The cost and the letters of the best series of edits, for turns given by the initial of their role and their fault."""
    bounds = least_costs(initials, faults)
    # A result with the cost of the first bound exists, so nothing dearer is followed.
    best_cost, best, letters = bounds[0][START] + 1, "", []
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, 0, "")]
    while stack:
        turn, state, cost, depth, letter = stack.pop()
        if cost + bounds[turn][state] >= best_cost or reached.get((turn, state), best_cost) <= cost:
            continue
        reached[turn, state] = cost
        letters[depth:] = letter
        if turn == len(initials) and state in (START, ASSISTANT):
            best_cost, best = cost, "".join(letters)
            continue
        options = [(turn + 1, after, cost + price, len(letters), edit)
                   for edit, price, after in (_edits(state, initials[turn], faults[turn]) if turn < len(initials) else [])]
        options.append((turn, NEXT[state], cost + INSERT, len(letters), "I"))
        stack += sorted(options, key=lambda option: option[-1], reverse=True)
    return best_cost, best


def apply_edits(turns: list[tuple[str, str]], letters: str) -> list[tuple[str, str]]:
    """The turns (role, text) after a series of edits."""
    state, rest, repaired = START, iter(turns), []
    for letter in letters:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "K":
            state = KEPT[state, role[:1]]
        elif letter != "D":
            state = NEXT[state]
            role = ROLES[state]
        if letter != "D":
            repaired.append((role, text))
    return repaired


def _repair(turns: list[dict]) -> dict:
    spoken = [(t["role"] or "", t["text"] or "") for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    initials, faults = [role[:1] for role, _ in spoken], find_faults(spoken)
    cost, letters = cheapest_edits(initials, faults)
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE), "truncated": faults.count(TRUNCATED),
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), "cost": cost, "audit": letters,
            "repaired": [{"role": role, "text": text} for role, text in apply_edits(spoken, letters)]}


TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
COLUMNS = {name: pa.int64() for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")} | {"audit": pa.string(), "repaired": TURNS}


def repair_conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Repair every conversation of ``turns`` (``id_column``, ``turn``, ``role``, ``text``), one row for each.

    Returns ``id_column``; ``gaps`` (numbers missing between the first and the last turn); ``blank``, ``duplicate``
    and ``truncated`` turns; ``illegal`` (neighbouring turns whose roles can't follow each other); ``cost`` and
    ``audit`` of the edits; and ``repaired``, the turns after them. Turns are taken by number, a null first, and
    equal numbers by role and text. A null role or text is empty, and a turn without text is blank. Rows without
    an id form one conversation. Only one conversation at a time is taken apart in Python; its turns arrive
    as one row, as its repaired turns leave. Other columns are not carried along.
    """
    whole = turns.groupBy(F.col(id_column).alias("id")).agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text")))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_repair(one.as_py()) for one in batch.column("turns")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array([f[name] for f in found], kind) for name, kind in COLUMNS.items())],
                                             names=["id", *COLUMNS])

    schema = (f"id {whole.schema['id'].dataType.simpleString()}, gaps long, blank long, duplicate long, truncated long, illegal long, "
              "cost long, audit string, repaired array<struct<role: string, text: string>>")
    return whole.mapInArrow(run, schema).withColumnRenamed("id", id_column)
