"""Finds passages that repeat themselves, such as a phrase pasted many times.

A run is a stretch of words with period q: words q apart are equal. To find
every run without comparing all stretches, words q apart are compared only on a
grid 3q wide, which no run of four periods can slip through. From each hit the
run extends as far as the words stay equal. That length comes from sorted
suffixes: only those that begin at places of a difference cover are sorted. Any
two places are a few words before two such suffixes, whose common prefix is a
minimum over a sparse table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from examflow.llm.rows import WordHashes, map_batches, words_of

#: A difference cover: every number is the difference of two of these places, modulo ``CYCLE``.
COVER, CYCLE = np.array([0, 1, 3, 13, 32, 36, 43, 52]), 57
#: A run has this many words at least, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def _steps_to_cover() -> np.ndarray:
    """For two places modulo ``CYCLE``: how many words on both are in the cover."""
    inside = np.isin(np.arange(2 * CYCLE) % CYCLE, COVER)
    after = np.array([inside[k : k + CYCLE] for k in range(CYCLE)])
    return np.array([[np.argmax(after[a] & after[b]) for b in range(CYCLE)] for a in range(CYCLE)])


STEPS = _steps_to_cover()


def equal_words(symbols: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray | int, step: int = 1) -> np.ndarray:
    """How many symbols are equal from places ``a`` and ``b`` on, ``most`` at most."""
    found, most = np.zeros(len(a), np.int64), np.broadcast_to(most, len(a))
    going = np.flatnonzero(most > 0)
    done = 0
    while len(going):
        going = going[symbols[a[going] + done * step] == symbols[b[going] + done * step]]
        done += 1
        found[going] = done
        going = going[most[going] > done]
    return found


class CommonPrefixes:
    """Lengths of common prefixes of suffixes of ``symbols``, whose last one is unique."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        past = np.arange(2 * CYCLE) + int(symbols.max()) + 1  # all different, so that nothing is equal there
        self.symbols = np.concatenate([symbols, past]).astype(">u4")
        places = (np.arange(0, n, CYCLE)[:, None] + COVER).ravel()
        self.slot = np.zeros(CYCLE, np.int64)
        self.slot[COVER] = np.arange(len(COVER))
        words = np.lib.stride_tricks.sliding_window_view(self.symbols, CYCLE)[places]
        levels = [np.unique(np.ascontiguousarray(words).view(f"V{4 * CYCLE}").ravel(), return_inverse=True)[1]]
        while levels[-1].max() < len(places) - 1:  # names of twice as many words, from those of both halves
            left, shift = levels[-1], len(COVER) << (len(levels) - 1)
            right = np.full(len(left), -1)
            right[: len(left) - shift] = left[shift:]
            levels.append(np.unique(left * (len(left) + 1) + right + 1, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b, length = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, np.int64)
        for k in range(len(levels) - 2, -1, -1):
            last = np.maximum(a, b)
            same = (last < len(order)) & (levels[k][np.minimum(a, len(order) - 1)] == levels[k][np.minimum(b, len(order) - 1)])
            for moved, by in ((a, len(COVER) << k), (b, len(COVER) << k), (length, CYCLE << k)):
                moved[same] += by
        start = places[order]
        length += equal_words(self.symbols, start[:-1] + length, start[1:] + length, CYCLE)
        self.least = [length]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half, above = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(above[:-half], above[half:]))

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many words from there on are equal."""
        steps = STEPS[a % CYCLE, b % CYCLE]
        found = equal_words(self.symbols, a, b, steps)
        more = np.flatnonzero(found == steps)
        x, y = ((p[more] + steps[more]) // CYCLE * len(COVER) + self.slot[(p[more] + steps[more]) % CYCLE] for p in (a, b))
        low, high = np.minimum(self.rank[x], self.rank[y]), np.maximum(self.rank[x], self.rank[y])
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            table = self.least[k]
            found[more[at]] += np.minimum(table[low[at]], table[high[at] - (1 << int(k))])
        return found


def grid_hits(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods q such that the words at the place and q further are
    equal. Each run of ``texts`` (longest first, each followed by a unique
    symbol) holds one such place at least."""
    places, periods = [], []
    ends = np.cumsum(sizes + 1)
    for q in range(1, int(sizes[0]) // LEAST_PERIODS + 1):
        least = max(LEAST_WORDS, LEAST_PERIODS * q)
        stop = ends[np.searchsorted(-sizes, -least, side="right") - 1] if sizes[0] >= least else 0
        width = least - q
        hit = np.flatnonzero(symbols[: max(0, stop - q) : width] == symbols[q:stop:width])
        if len(hit):
            places.append(hit * width)
            periods.append(np.full(len(hit), q))
    return (np.concatenate(places), np.concatenate(periods)) if places else (np.zeros(0, np.int64),) * 2


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """For each text (as numbers standing for words): its runs as rows of start,
    length and smallest period, by start, then period."""
    found = [np.zeros((0, 3), np.int64) for _ in texts]
    order = sorted((i for i in range(len(texts)) if len(texts[i]) >= LEAST_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(texts[i]) for i in chosen])
        _, numbers = np.unique(np.concatenate([texts[i] for i in chosen]), return_inverse=True)
        symbols = np.insert(numbers, np.cumsum(sizes), len(numbers) + np.arange(len(sizes)))
        return symbols, sizes, np.cumsum(sizes + 1) - sizes - 1

    symbols, sizes, starts = joined(order)
    places, periods = grid_hits(symbols, sizes)
    # Most hits are chance. A text in which none extends over a few words holds no run.
    few = LEAST_WORDS - 1
    edged = np.concatenate([-1 - np.arange(few), symbols, -1 - few - np.arange(few)])
    near = equal_words(edged, places + few, places + periods + few, few)
    near += equal_words(edged, places + few - 1, places + periods + few - 1, few, -1)
    chosen = [order[k] for k in np.unique(np.searchsorted(starts, places[near >= few], side="right") - 1)]
    if not chosen:
        return found

    symbols, sizes, starts = joined(chosen)
    places, periods = grid_hits(symbols, sizes)
    forward = CommonPrefixes(symbols).of(places, places + periods)
    mirrored = np.append(symbols[-2::-1], symbols[-1])  # the unique last symbol stays last
    last = len(symbols) - 2
    inner = np.flatnonzero((places > 0) & (forward > 0))
    backward = np.zeros(len(places), np.int64)
    backward[inner] = CommonPrefixes(mirrored).of(last - places[inner] + 1, last - places[inner] - periods[inner] + 1)
    length = forward + backward + periods
    runs = np.stack([places - backward, length, periods], 1)[length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)  # a stretch has its period's multiples as periods, too
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    owner = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for k in np.unique(owner):
        found[chosen[k]] = runs[owner == k] - [starts[k], 0, 0]
    return found


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    if len(runs):
        gone = np.zeros(len(words) + 1, np.int64)
        np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
        np.add.at(gone, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
    return b" ".join(words)


def strongest(runs: np.ndarray) -> int | None:
    """Which run has the most periods; of equal ones the first."""
    best = None
    for k, (_, length, period) in enumerate(runs.tolist()):
        if best is None or length * runs[best, 2] > runs[best, 1] * period:
            best = k
    return best


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``starts``, ``lengths`` and ``periods``
    of its runs (in words, by start, then period), ``strongest`` (which of them,
    from 0, has the most periods) and ``collapsed``, the text with one period
    left of each run.

    Words end at ASCII white space. Runs have at least six words and four
    periods. A null or empty text has no runs and collapses to an empty one;
    repeated rows each get their own result, null ids too; other columns are
    not read. An empty table gives no rows."""
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        hashes = WordHashes()

        def search(batch: pa.RecordBatch) -> dict:
            texts = [words_of(t) for t in batch.column(1).to_pylist()]
            runs = find_runs([hashes.of(words) for words in texts])
            return {id_col: batch.column(0), "starts": [r[:, 0] for r in runs], "lengths": [r[:, 1] for r in runs],
                    "periods": [r[:, 2] for r in runs], "strongest": [strongest(r) for r in runs],
                    "collapsed": [without_repeats(w, r).decode("utf-8", "replace") for w, r in zip(texts, runs, strict=True)]}
        return search
    return map_batches(docs.select(id_col, text_col), make,
                       f"{id_col} {kind}, starts array<bigint>, lengths array<bigint>, periods array<bigint>, "
                       "strongest int, collapsed string", rows=500)
