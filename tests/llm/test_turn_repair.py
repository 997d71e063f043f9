"""Repairs of conversations against every possible repair. All turns are made up."""

import hashlib
import itertools
import random
import re

from examflow.llm.turn_repair import cheapest_edits, plan_repairs, repair_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest_of_all(letters):
    """The least (cost, edits) among all edits that lead to a sound conversation."""
    best = None
    for chosen in itertools.product("DKR", repeat=len(letters)):
        for gaps in itertools.product(range(3), repeat=len(letters) + 1):
            cost, roles, edits = 3 * sum(gaps), "", "I" * gaps[0]
            roles += "ua"[: gaps[0]] if gaps[0] else ""
            for letter, edit, more in zip(letters, chosen, gaps[1:], strict=True):
                if letter == "x" and edit != "D":
                    break
                follows = "a" if roles.endswith("u") else "u"
                if edit == "D":
                    cost += 4
                else:
                    cost += 3 * letter.isupper() + 3 * (edit == "R")
                    roles += follows if edit == "R" else letter.lower()
                for _ in range(more):
                    roles += "a" if roles.endswith("u") else "u"
                edits += edit + "I" * more
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, edits) < best):
                    best = cost, edits
    return best


def test_no_repair_is_cheaper():
    for length in range(4):
        for letters in itertools.product("xsuaoUA", repeat=length):
            assert cheapest_edits("".join(letters)) == cheapest_of_all("".join(letters)), letters


def test_time_grows_with_length():
    draw = random.Random(5)
    cost, edits = cheapest_edits("".join(draw.choice("xsuauauaoUA") for _ in range(20_000)))
    assert cost > 20_000 and len(edits) > 20_000


def conversations(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hello.", "x"), (1, 2, "assistant", "Hi!", "x"),
        (2, 5, "user", "What is it?", None), (2, 5, "user", "What is it?", None), (2, 8, "assistant", "A cat", None),
        (3, None, None, None, "x"), (3, 1, "user", " \n", "x"),
        (None, 2, "assistant", "Good.", "x"), (None, 1, "assistant", "Fine.", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_faults_and_repairs_of_odd_conversations(spark):
    turns = conversations(spark)
    plans = plan_repairs(turns, spark.createDataFrame([(1,), (7,), (7,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {  # gaps, blank, duplicate, truncated, illegal, cost, edits
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 2, 0, 0, 1, 8, "DD"),
        7: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 1, 3, "RK")}
    repaired = {}
    for r in sorted(repaired_turns(turns, plans).collect(), key=lambda r: (r["conv_id"] or 0, r["turn"])):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert repaired[2] == ["user:What is it?", "assistant:A cat"] and 3 not in repaired and 7 not in repaired
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(turns, plans).collect()}
    assert digests == {c: hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() for c in found}


def test_a_long_conversation_is_spread_over_tasks(spark):
    draw = random.Random(8)
    rows = [(4, t, draw.choice(["user", "assistant"]), draw.choice(["Yes.", "No", "", f"Turn {t}."]), None)
            for t in draw.sample(range(9_000), 3_000)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(6)
    seen, letters, faults = set(), "", {"x": 0, "cut": 0}
    for _, turn, role, text, _ in sorted(rows, key=lambda r: r[1]):
        gone = not text or (role, text) in seen
        seen.add((role, text))
        letters += "x" if gone else role[0] if text.endswith(".") else role[0].upper()
        faults["x"] += gone
    got = plan_repairs(turns).first()
    numbers = [r[1] for r in rows]
    assert (got["cost"], got["audit"]) == cheapest_edits(letters)
    assert got["blank"] + got["duplicate"] == faults["x"] and got["gaps"] == max(numbers) - min(numbers) + 1 - 3_000


def test_an_empty_table_has_no_repairs(spark):
    none = conversations(spark).limit(0)
    assert plan_repairs(none).count() == 0 and repair_digests(none, plan_repairs(none)).count() == 0
