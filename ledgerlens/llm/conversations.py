"""Repair the turn structure of chat conversations at the least cost.

A well-formed conversation is empty, or an optional system turn and then pairs of a user turn
and an assistant turn. Turns may be kept, given another role or deleted, and empty turns may be
inserted; each edit has a cost, and the cheapest series of edits is found exactly.

Spark finds the faults of all turns and applies the edits. The search itself sees one letter per
turn, so of a conversation only these letters are ever gathered in one row, never its texts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ledgerlens.llm.staging import stage

#: Costs of the edits, and of a turn that stays though its text breaks off.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5
SPACES = " \t\n\x0b\x0c\r"

#: What a conversation may be at: its beginning, after the system turn, after a user's, after an answer.
START, OPENED, ASKED, ANSWERED = range(4)
_DONE = (START, ANSWERED)
_ALTERNATE = {START: ("user", ASKED), OPENED: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}

_TURN = T.StructType([T.StructField("place", T.IntegerType()), T.StructField("role", T.StringType())])
EDITS = [T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()), T.StructField("turns", T.ArrayType(_TURN))]


def _edits(letter: str, state: int) -> list[tuple[str, int, int, str | None]]:
    """Ways to deal with a turn: the edit's initial, its cost, the next state and the turn's new role, if any."""
    found = [("D", DELETE, state, None)]
    if letter != "-":
        role, after = _ALTERNATE[state]
        broken = BROKEN * letter.isupper()
        if letter.lower() == role[0]:
            found.append(("K", broken, after, None))
        elif letter.lower() == "s" and state == START:
            found.append(("K", broken, OPENED, None))
        found.append(("R", REROLE + broken, after, role))
    return found


def suffix_bounds(letters: str) -> list[list[int]]:
    """For each turn and state, the least that the turns from there on can cost."""
    bounds = [[0, 2 * INSERT, INSERT, 0]]
    for letter in reversed(letters):
        rest = bounds[-1]
        here = [min(cost + rest[after] for _, cost, after, _ in _edits(letter, state)) for state in range(4)]
        asked, answered = here[ASKED], here[ANSWERED]
        here[ASKED], here[ANSWERED] = min(asked, INSERT + answered), min(answered, INSERT + asked)
        here[START], here[OPENED] = (min(here[s], INSERT + here[ASKED]) for s in (START, OPENED))
        bounds.append(here)
    return bounds[::-1]


def cheapest_repair(letters: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and remaining turns of the cheapest repair, by depth-first branch and bound.

    ``letters`` has one letter per turn: the initial of its role (s, u, a, or x for any other), a
    capital where its text breaks off, or ``-`` where the turn has to go. Edits are K (keep), R (give
    another role), D (delete) and I (insert); of equally cheap repairs the first in ASCII order is
    taken. A remaining turn is its place in ``letters`` (None if inserted) and its new role (None if kept).

    Branches with the lowest bound are followed first, equal ones in the order of their letters, so
    of equally cheap repairs the first one found is the least.
    """
    bounds, size = suffix_bounds(letters), len(letters)
    best_cost, best = DELETE * size + 1, None
    reached: dict[tuple[int, int], int] = {}
    stack = [(0, START, 0, None)]
    while stack:
        at, state, cost, trail = stack.pop()
        if cost + bounds[at][state] >= best_cost or reached.get((at, state), best_cost) <= cost:
            continue
        reached[at, state] = cost
        if at == size and state in _DONE:
            best_cost, best = cost, trail
            continue
        role, after = _ALTERNATE[state]
        branches = [("I", INSERT, after, role, at)]
        if at < size:
            branches += [(*edit, at + 1) for edit in _edits(letters[at], state)]
        branches.sort(key=lambda b: (b[1] + bounds[b[4]][b[2]], b[0]), reverse=True)
        stack += [(then, after, cost + more, (edit, role, at, trail)) for edit, more, after, role, then in branches]
    audit, turns = [], []
    while best:
        edit, role, at, best = best
        audit.append(edit)
        if edit != "D":
            turns.append((None if edit == "I" else at, role))
    return best_cost, "".join(reversed(audit)), turns[::-1]


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns_type = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))
    for batch in batches:
        found = [cheapest_repair(letters) for letters in batch.column("letters").to_pylist()]
        turns = [[{"place": place, "role": role} for place, role in f[2]] for f in found]
        columns = [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.string())]
        names = [*batch.schema.names, "cost", "audit", "turns"]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns, pa.array(turns, turns_type)], names=names)


def turn_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order (``place`` from 0 within each conversation), each with its first fault.

    ``turns`` has conv_id, turn, role and text; other columns are left out, as are rows without
    conv_id. Null roles and texts are read as one space. Turns are ordered by number, those without one
    first, then by role and text. ``fault`` is blank (no text), duplicate (the same role and text came
    before), truncated (the text does not end in a full stop, question or exclamation mark) or null.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), *filled)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(alike))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "copy")
    ends = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = F.when(ends == "", "blank").when(F.col("copy") > 1, "duplicate").when(~ends.isin(".", "?", "!"), "truncated")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(in_order), initial)
    return rows.select(
        "conv_id",
        "turn",
        "role",
        "text",
        (F.row_number().over(in_order) - 1).alias("place"),
        fault.alias("fault"),
        F.coalesce(F.col("turn") != F.lag("turn").over(in_order), F.col("turn").isNotNull()).alias("new_turn"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
    )


def repair_plans(faults: DataFrame) -> DataFrame:
    """For each conversation of ``turn_faults``: counts of its faults, and its cheapest repair.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbouring
    turns whose roles can't follow each other; ``cost``, ``audit`` and ``turns`` are as in ``cheapest_repair``.
    """
    initial = F.left("role", F.lit(1))
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).when(F.col("fault").isNotNull(), "-").otherwise(letter)
    in_order = F.array_sort(F.collect_list(F.struct("place", letter.alias("letter"))))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    plans = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"),
        F.array_join(in_order["letter"], "").alias("letters"),
    )
    return plans.mapInArrow(_repair, T.StructType([*plans.schema, *EDITS])).drop("letters")


def repaired_turns(faults: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: conv_id, position (from 0), turn, role and text.

    Inserted turns have no turn number and an empty text. A conversation left empty has no rows.
    """
    kept = plans.select("conv_id", F.posexplode("turns").alias("position", "kept"))
    kept = kept.select("conv_id", "position", "kept.place", F.col("kept.role").alias("new_role"))
    return kept.join(faults.select("conv_id", "place", "turn", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id",
        "position",
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What was wrong with each conversation and what its repair took, and the turns of the repaired ones."""
    faults = stage(turn_faults(turns), "conversation_faults")
    plans = stage(repair_plans(faults), "conversation_repairs")
    return plans.drop("turns"), repaired_turns(faults, plans)
