"""Runs of repeated words against a search of every stretch. All texts are made up."""

import random

import numpy as np

from examflow.llm.periodic_runs import COVER, CYCLE, find_runs, periodic_runs
from examflow.llm.queries import repeated_passages


def all_runs(words):
    """Every run, from the definition: for each period, the longest stretches that keep it."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_the_cover_holds_every_difference():
    assert {(a - b) % CYCLE for a in COVER.tolist() for b in COVER.tolist()} == set(range(CYCLE))


def test_runs_equal_those_of_the_definition():
    draw = random.Random(3)
    for _ in range(150):
        texts = []
        for _ in range(draw.randint(1, 5)):
            words = [draw.randint(1, draw.choice([1, 2, 40])) for _ in range(draw.choice([0, 5, 6, 9, 80, 300]))]
            if words and draw.random() < 0.6:  # a repeated end
                start = draw.randrange(len(words))
                period = 1 + draw.randrange(1 + (len(words) - start) // 3)
                words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
            texts.append(words)
        found = find_runs([np.array(words, np.uint64) for words in texts])
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [all_runs(words) for words in texts]


def test_one_period_is_left_and_odd_rows_are_kept(spark):
    long = " ".join(f"w{i}" for i in range(60_000)) + " again and" * 5_000
    rows = [(1, "say  no no no\nno no no more", "x"), (2, None, "x"), (None, "", "x"), (3, "a b\ta b a b a b a", "x"),
            (3, "a b\ta b a b a b a", "x"), (4, long, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, starts string")
    got = sorted(((r["doc_id"] or 0, r["starts"], r["lengths"], r["periods"], r["strongest"], r["collapsed"])
                  for r in periodic_runs(docs).collect()), key=lambda r: r[0])
    assert got[0] == (0, [], [], [], None, "")
    assert got[1] == (1, [1], [6], [1], 0, "say no more")
    assert got[2] == (2, [], [], [], None, "")
    assert got[3] == got[4] == (3, [0], [9], [2], 0, "a b")
    assert got[5][:4] == (4, [60_000], [10_000], [2]) and got[5][5].endswith("w59999 again and")
    best = repeated_passages(docs.where("doc_id = 3")).first()
    assert (best["n_runs"], best["start"], best["length"], best["period"], best["exponent_milli"]) == (1, 0, 9, 2, 4500)
    assert periodic_runs(docs.limit(0)).count() == 0
