"""Near copies by register sketches against a comparison of all pairs. All texts are made up."""

import random

import numpy as np
import pytest

from examflow.llm.register_dedup import (
    BLOCK_NGRAMS, REGISTERS, band_keys, chance_agreement, near_copies, registers_of)


def numbers(seed, n):
    return np.sort(np.random.default_rng(seed).integers(0, 2**63, n).astype(np.uint64))


@pytest.mark.parametrize("size", [5, 40, 600, 20_000])
def test_registers_agree_as_often_as_sets_overlap(size):
    agreed, bands = [], []
    for seed in range(60):
        both = numbers(seed, size)  # one in five is missing on one side
        a, b = registers_of([both, np.sort(both[: size - size // 5])])
        agreed.append((a == b).mean())
        bands.append((band_keys(a[None]) == band_keys(b[None])).any())
    assert abs(np.mean(agreed) - 0.8) < 0.05 and all(bands)


def test_chance_agreement_is_what_unrelated_sets_show():
    for n, m in ((300, 300), (4_000, 900)):
        seen = np.mean([(x == y).mean() for s in range(0, 600, 2) for x, y in [registers_of([numbers(s, n), numbers(s + 1, m)])]])
        expected = chance_agreement(np.array([n]), np.array([m]))[0]
        assert abs(seen - expected) < 5 * (expected / (300 * REGISTERS)) ** 0.5


def odd_and_copied_rows():
    draw = random.Random(4)
    rows = [(500, None, "x"), (501, "", "x"), (502, " \n", "x"), (503, "Two words", "x"), (503, "Two words", "x"),
            (504, "two WORDS", "x"), (None, "Two words", "x"), (None, "nobody else says this", "x")]
    shared = [f"s{i}" for i in range(60)]  # a passage that many texts hold
    for family in range(5):
        words = [f"f{family}w{draw.randrange(400)}" for _ in range(draw.choice([12, 150, 900]))] + shared
        for copy in range(40):
            changed = list(words)
            for _ in range(draw.randrange(1 + len(words) // 12)):
                changed[draw.randrange(len(changed))] = f"edit{draw.randrange(99)}"
            rows.append((family * 50 + copy, " ".join(changed), "x"))
    return rows


@pytest.mark.parametrize("block", [BLOCK_NGRAMS, 3_000])
def test_classes_equal_those_of_all_pairs(spark, block):
    rows = odd_and_copied_rows()
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, band string"), n=4, percent=80, block_ngrams=block)
    sets = {}
    for doc_id, text, _ in rows:
        words = (text or "").lower().split()
        if doc_id is not None:
            sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    least = {doc_id: doc_id for doc_id in sets}
    for _ in range(len(sets)):
        before = dict(least)
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
        if before == least:
            break
    got = sorted((r["doc_id"], r["n_shingles"], r["component_id"], r["kept"]) for r in found.collect() if r["doc_id"] is not None)
    assert got == sorted((i, len(sets[i]), least[i], least[i] == i) for i, _, _ in rows if i is not None)
    unnamed = sorted((r["component_id"] or 0, r["kept"]) for r in found.where("doc_id is null").collect())
    assert unnamed == [(0, True), (503, False)]


def test_an_empty_table_has_no_classes(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
