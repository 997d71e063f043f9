"""Finds faults in the turns of conversations and the cheapest repair.

A sound conversation is empty, or an optional system turn and then user and
assistant turns in pairs. Turns are kept, deleted, given another role, or new
empty ones inserted. The cheapest edits come from a depth-first search with
branch and bound: it takes a turn at a time, gives up when the cost so far and
what the remaining turns cost at least exceed the best repair known, or when it
has reached the same turn after the same role as cheaply before.

Turns are put in order by a range partitioning, so that a conversation of any
length is spread over tasks. What the search needs of a turn is one letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.rows import groups_of, record_batch, to_arrow

DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
SPACE = " \t\n\v\f\r"
#: What the last turn was: none yet, system, user, assistant. The role that must follow, and its state.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (("u", USER), ("u", USER), ("a", ASSISTANT), ("u", USER))
SOUND_ENDS = (NOTHING, ASSISTANT)
ORDER = ["turn", "role", "__head", "__digest"]


def _moves(state: int, letter: str) -> list[tuple[str, int, int, int]]:
    """Edits before or of a turn: name, cost, turns used and the state after,
    by name. The letter is the role's first, a capital if the turn is
    truncated; ``x`` must go, and the end of the conversation has none."""
    role, after = FOLLOWS[state]
    found = [("I", INSERT_COST, 0, after)]
    if letter:
        found.append(("D", DELETE_COST, 1, state))
    if letter and letter != "x":
        cut = TRUNCATED_COST if letter.isupper() else 0
        if letter.lower() == role:
            found.append(("K", cut, 1, after))
        else:
            found.append(("R", REROLE_COST + cut, 1, after))
        if letter.lower() == "s" and state == NOTHING:
            found.append(("K", cut, 1, SYSTEM))
    return sorted(found)


MOVES = {letter: [_moves(state, letter) for state in range(4)] for letter in ("", *"xsuaoSUAO")}


def least_rest(letters: str) -> list[int]:
    """For each turn, what it and the later ones cost at least, whatever role comes before them."""
    rest = [0 if state in SOUND_ENDS else 2 * INSERT_COST for state in range(4)]
    least = [0] * (len(letters) + 1)
    for i in range(len(letters), -1, -1):
        if i < len(letters):
            rest = [min(cost + rest[after] for _, cost, used, after in moves if used) for moves in MOVES[letters[i]]]
        for _ in range(2):  # up to two insertions lead to any role
            rest = [min(rest[state], INSERT_COST + rest[FOLLOWS[state][1]]) for state in range(4)]
        least[i] = min(rest)
    return least


def cheapest_edits(letters: str) -> tuple[int, str]:
    """The least cost of a repair and its edits: K(eep), D(elete), R(erole),
    I(nsert), of equally cheap ones the first in ASCII order.

    Branches are taken in that order, so a later one must be cheaper to count.
    The bound is at most two insertions below the true cost, so each turn is
    met after the same role a few times at most, and time grows with length."""
    rest, end = least_rest(letters), len(letters)
    best_cost, best = rest[0] + 2 * INSERT_COST + 1, -1
    reached: dict[tuple[int, int], int] = {}
    steps: list[tuple[int, str]] = []  # the step before, and the edit
    stack = [(0, NOTHING, 0, -1, "")]
    while stack:
        at, state, cost, before, edit = stack.pop()
        if cost + rest[at] >= best_cost or reached.get((at, state), best_cost) <= cost:
            continue
        reached[at, state] = cost
        steps.append((before, edit))
        here = len(steps) - 1
        if at == end and state in SOUND_ENDS:
            best_cost, best = cost, here
            continue
        for name, more, used, after in reversed(MOVES[letters[at] if at < end else ""][state]):
            stack.append((at + used, after, cost + more, here, name))
    edits = []
    while best >= 0:
        best, edit = steps[best]
        edits.append(edit)
    return best_cost, "".join(reversed(edits))


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text, a null role or text as one space, with the
    columns that put the turns in order."""
    text = F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                        text.alias("text"), F.substring(text, 1, 40).alias("__head"), F.unhex(F.md5(text)).alias("__digest"))


def _summary(group: dict[str, list]) -> dict:
    """Counts and letters of the turns of a conversation that one task holds."""
    letters, last, previous = [], None, None
    found = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "turns": 0, "first_turn": None, "last_turn": None}
    keys = zip(group["turn"], group["role"], group["__digest"], strict=True)
    for key, ending, again, listed in zip(keys, group["ending"], group["again"], group["listed"], strict=True):
        if not listed:
            continue
        turn, initial = key[0], key[1][:1]
        if turn is not None and turn != found["last_turn"]:
            found["turns"] += 1
            found["last_turn"] = turn
            found["first_turn"] = turn if found["first_turn"] is None else found["first_turn"]
        found["illegal"] += last is not None and last + initial not in ("su", "ua", "au")
        letter = initial if initial and initial in "sua" else "o"
        fault = "blank" if not ending else "duplicate" if again or key == previous else "" if ending in ".!?" else "truncated"
        if fault:
            found[fault] += 1
            letter = letter.upper() if fault == "truncated" else "x"
        letters.append(letter)
        found.setdefault("first_role", initial)
        last, previous = initial, key
    return {"first_role": None, **found, "last_role": last, "letters": "".join(letters)}


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``gaps`` in its turn numbers, ``blank``,
    ``duplicate`` and ``truncated`` turns (each counts for its first fault),
    ``illegal`` neighbours, and the ``cost`` and edits (``audit``) of the
    cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are not read.
    Turns go by number, those without one first, equal numbers by role and
    text. ``conversations`` (a conv_id column) may name conversations that have
    no turns left; they get zeros and no edits. Null ids are one conversation."""
    spark = turns.sparkSession
    rows = in_order(turns)
    ending = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    rows = rows.select("conv_id", *ORDER, ending.alias("ending"), F.lit(True).alias("listed"))
    number = F.struct(F.col("turn").isNotNull().alias("a"), F.col("turn").alias("b"))
    repeated = rows.groupBy("conv_id", "role", "__digest").agg(F.min(number).alias("first"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("__digest").alias("d"), "first")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("role") == F.col("r")) & (F.col("__digest") == F.col("d"))
    rows = rows.join(repeated, same, "left").withColumn("again", F.coalesce(number > F.col("first"), F.lit(False))).drop(
        "c", "r", "d", "first")
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(False).alias("listed")).distinct(), allowMissingColumns=True)
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = "blank bigint, duplicate bigint, truncated bigint, illegal bigint"
    parts = (f"conv_id {kind}, part int, {counts}, turns bigint, first_turn bigint, last_turn bigint, "
             "first_role string, last_role string, letters string")
    repairs = f"conv_id {kind}, gaps bigint, {counts}, cost bigint, audit string"
    part_schema, repair_schema = to_arrow(spark, parts), to_arrow(spark, repairs)

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for group in groups_of(batches, ["conv_id"]):
            found = {"conv_id": group["conv_id"][0], "part": part, **_summary(group)}
            yield record_batch({name: [value] for name, value in found.items()}, part_schema)

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lru_cache(10_000)(cheapest_edits)
        for group in groups_of(batches, ["conv_id"]):
            found = {name: sum(group[name]) for name in ("blank", "duplicate", "truncated", "illegal")}
            distinct, first, turn, role = sum(group["turns"]), None, None, None
            for k in range(len(group["part"])):
                if group["first_turn"][k] is not None:
                    distinct -= turn == group["first_turn"][k]  # a turn number that two parts share
                    first, turn = group["first_turn"][k] if first is None else first, group["last_turn"][k]
                if group["first_role"][k] is not None:
                    found["illegal"] += role is not None and role + group["first_role"][k] not in ("su", "ua", "au")
                    role = group["last_role"][k]
            letters = "".join(group["letters"])
            cost, audit = (short if len(letters) < 50 else cheapest_edits)(letters)
            gaps = 0 if first is None else turn - first + 1 - distinct
            found |= {"conv_id": group["conv_id"][0], "gaps": gaps, "cost": cost, "audit": audit}
            yield record_batch({name: [value] for name, value in found.items()}, repair_schema)

    keys = ["conv_id", *ORDER]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(summarise, parts)
    return spread.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(repair, repairs)


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict | None, str, str]]:
    """The repaired turns of each conversation in order. Each conversation
    begins with its plan, in place of which its turns have None."""
    edits, at, last = "", 0, ""

    def inserted() -> Iterator[tuple[None, str, str]]:
        nonlocal at, last
        while at < len(edits) and edits[at] == "I":
            at, last = at + 1, "assistant" if last == "u" else "user"
            yield None, last, ""
            last = last[0]
    for batch in batches:
        for row in batch.to_pylist():
            if row["audit"] is not None:
                edits, at, last = row["audit"], 0, ""
                yield row, "", ""
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    role = row["role"] if edit == "K" else "assistant" if last == "u" else "user"
                    last = role[0]
                    yield None, role, row["text"]
            yield from inserted()


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, then its turns in order, in one task."""
    return in_order(turns).unionByName(plans, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *ORDER).drop("__head", "__digest", "turn")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, turn (from 0), role and text after the repairs of ``plan_repairs``."""
    columns = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, turn bigint, role string, text string"
    schema = to_arrow(turns.sparkSession, columns)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, turn, held = None, 0, []
        for plan, role, text in _edited(batches):
            if plan:
                conv_id, turn = plan["conv_id"], 0
                continue
            held.append((conv_id, turn, role, text))
            turn += 1
            if len(held) == 1000:
                yield record_batch(dict(zip(schema.names, zip(*held, strict=True), strict=True)), schema)
                held = []
        if held:
            yield record_batch(dict(zip(schema.names, zip(*held, strict=True), strict=True)), schema)
    return _with_plans(turns, plans).mapInArrow(run, columns)


def repair_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``plans`` with ``repaired_sha256``, the SHA-256 of the repaired
    conversation: ``role:text`` of each turn, joined by line ends. A long
    conversation passes through its task turn by turn and is never held whole."""
    columns = [*((f.name, f.dataType.simpleString()) for f in plans.schema), ("repaired_sha256", "string")]
    ddl = ", ".join(f"{name} {kind}" for name, kind in columns)
    schema = to_arrow(turns.sparkSession, ddl)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, begun = None, hashlib.sha256(), False

        def finished() -> pa.RecordBatch:
            return record_batch({n: [digest.hexdigest() if n == "repaired_sha256" else now[n]] for n in schema.names}, schema)
        for plan, role, text in _edited(batches):
            if plan:
                if now:
                    yield finished()
                now, digest, begun = plan, hashlib.sha256(), False
                continue
            digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            begun = True
        if now:
            yield finished()
    return _with_plans(turns, plans).mapInArrow(run, ddl)
