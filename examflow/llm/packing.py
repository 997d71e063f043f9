"""Packing tokenised texts into training sequences of a fixed length.

A text is cut only where it is longer than a sequence. How the pieces share
sequences is decided on the histogram of their lengths, which has at most as
many entries as a sequence has tokens, however large the corpus:

1. a configuration linear program over groups of similar lengths asks for the
   fewest sequences; multiplicative weights solve it, and a knapsack dynamic
   program prices the best filling in each round;
2. the fillings are rounded to whole numbers of sequences;
3. short pieces and what rounding left over go where they fit best.

The plan says, for each length, which of its pieces go where. The pieces are
numbered within their length by a distributed count and look up their place.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.rows import map_batches, stored
from examflow.llm.subwords import subword_reader

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per piece of each text: id, ``piece`` number, ``start`` and
    ``length`` in tokens and the CRC-32 of its ids. ``end_id`` closes each
    text; a null text is empty and has this id alone."""
    end = np.array([end_id], "<u4").tobytes()

    def make():
        reader = subword_reader(tokenizer)

        def cut(batch):
            rows, source, first = defaultdict(list), [], 0
            ids, sizes = reader.read(batch.column(1))
            raw = memoryview(ids).cast("B")
            for i, size in enumerate(sizes.tolist()):
                for k, start in enumerate(range(0, size + 1, capacity)):
                    stop = min(start + capacity, size + 1)
                    check = zlib.crc32(raw[4 * (first + start) : 4 * (first + min(stop, size))])
                    source.append(i)
                    for name, value in (("piece", k), ("start", start), ("length", stop - start),
                                        ("ids_crc32", zlib.crc32(end, check) if stop > size else check)):
                        rows[name].append(value)
                first += size
            return {id_col: batch.column(0).take(source_array(source)), **rows}
        return cut
    return map_batches(docs.select(id_col, text_col), make, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {PIECES}")


def source_array(numbers: list[int]):
    import pyarrow as pa
    return pa.array(numbers, pa.int64())


def best_filling(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fill ``capacity`` with the greatest value, by the
    dynamic program of the unbounded knapsack. Sizes ascend."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fits = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for c in range(int(sizes[0]), capacity + 1):
        total = best[c - sizes[: fits[c]]] + values[: fits[c]]
        k = int(total.argmax())
        if total[k] > best[c - 1]:
            best[c], choice[c] = total[k], k
        else:
            best[c] = best[c - 1]
    used, c = np.zeros(len(sizes), np.int64), capacity
    while c >= sizes[0]:
        if choice[c] < 0:
            c -= 1
        else:
            used[choice[c]] += 1
            c -= int(sizes[choice[c]])
    return used


def fractional_fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int, rounds: int,
                        step: float = 0.1) -> dict[tuple[int, ...], float]:
    """Fillings and how often to use each, to cover ``demand`` with few
    sequences: multiplicative weights. A size's weight falls as it is covered,
    and each round adds the filling of the greatest weight."""
    covered, uses = np.zeros(len(sizes)), defaultdict(float)
    for _ in range(rounds):
        weights = np.exp(-(covered / demand - (covered / demand).min()) / step) / demand
        filling = best_filling(sizes, weights, capacity)
        amount = step * float((demand[filling > 0] / filling[filling > 0]).min())
        uses[tuple(filling)] += amount
        covered += amount * filling
    least = float((covered / demand).min())
    return {f: n / least for f, n in uses.items()} if least > 0 else {}


@dataclass
class PackingPlan:
    """Runs of pieces: ``count`` pieces of a length, from the number ``rank``
    on, go to sequences from ``sequence`` on, each at ``offset``."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted((self.length << 44) + self.rank, (length << 44) + rank, "right") - 1
        return self.sequence[run] + rank - self.rank[run], self.offset[run]


def plan_packing(histogram: dict[int, int], capacity: int, groups: int = 96, rounds: int = 400,
                 unit: int = 4) -> PackingPlan:
    """A plan for ``histogram`` (pieces by length). Lengths above a sixteenth
    of the capacity enter the linear program, in at most ``groups`` groups of
    about equal token counts and rounded up to whole ``unit`` tokens."""
    left = {k: n for k, n in histogram.items() if n > 0}
    packed: list[tuple[tuple[int, ...], int]] = []  # lengths in one sequence, and in how many
    long = np.array(sorted(k for k in left if capacity // 16 < k < capacity), np.int64)
    if len(long):
        mass = np.cumsum([k * left[k] for k in long.tolist()], dtype=np.float64)
        group = np.unique(np.minimum(groups - 1, (groups * (mass - mass[0] / 2) / mass[-1]).astype(int)), return_inverse=True)[1]
        members = [long[group == g].tolist() for g in range(group.max() + 1)]
        sizes = np.array([-(-m[-1] // unit) for m in members])
        demand = np.array([sum(left[k] for k in m) for m in members], np.float64)
        found = fractional_fillings(sizes, demand, capacity // unit, rounds)
        stock = sorted(left)
        for filling, uses in sorted(found.items(), key=lambda x: -x[1]):
            slots = np.repeat(np.arange(len(members)), filling)[::-1].tolist()  # of the longest group first
            times = int(uses)
            while times > 0 and (lengths := actual_lengths(slots, members, left, stock, capacity)):
                n = min(times, *(left[k] // m for k, m in lengths.items()))
                packed.append((tuple(k for k, m in lengths.items() for _ in range(m)), n))
                for k, m in lengths.items():
                    left[k] -= m * n
                    if not left[k]:
                        stock.remove(k)
                times -= n
    packed = best_fit(packed, left, capacity)
    return numbered_runs(packed)


def actual_lengths(slots: list[int], members: list[list[int]], left: dict[int, int], stock: list[int],
                   capacity: int) -> dict[int, int]:
    """Lengths in stock for a filling: for each slot but the last the longest
    left of its group, then whatever fits best until nothing fits. Empty if a
    group is used up."""
    found: dict[int, int] = defaultdict(int)
    room = capacity
    for g in slots[:-1]:
        length = next((k for k in reversed(members[g]) if left[k] > found.get(k, 0)), None)
        if length is None:
            return {}
        found[length] += 1
        room -= length
    at = bisect_left(stock, room + 1) - 1
    while at >= 0:
        length = stock[at]
        if left[length] > found.get(length, 0) and length <= room:
            found[length] += 1
            room -= length
            at = min(at, bisect_left(stock, room + 1) - 1)
        else:
            at -= 1
    return found


def best_fit(packed: list[tuple[tuple[int, ...], int]], left: dict[int, int],
             capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Adds the pieces ``left``, longest first, each to the fullest sequences
    that can still take it, or to new ones."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, n in packed:
        room[capacity - sum(lengths)].append((lengths, n))
    gaps = sorted(room)
    for length in sorted((k for k, n in left.items() if n), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            lengths, there = room[gap].pop() if at < len(gaps) else ((), 0)
            if at < len(gaps) and not room[gap]:
                del room[gap], gaps[at]
            fit = gap // length  # of this length in one sequence
            if not there:
                there = max(1, n // fit)
            many = min(fit, n)
            used = min(there, n // many)
            if lengths and used < there:
                if not room[gap]:
                    insort(gaps, gap)
                room[gap].append((lengths, there - used))
            rest = gap - many * length
            if not room[rest]:
                insort(gaps, rest)
            room[rest].append((lengths + (length,) * many, used))
            n -= many * used
    return [x for gap in gaps for x in room[gap]]


def numbered_runs(packed: list[tuple[tuple[int, ...], int]]) -> PackingPlan:
    given: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for lengths, n in packed:
        offset = 0
        for length in lengths:
            runs.append((length, given[length], sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)
    return PackingPlan(*table.T, sequence)


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", salts: int = 256) -> DataFrame:
    """One row per piece of each text of ``docs``: id, ``piece``, ``start``,
    ``length``, ``ids_crc32``, and its place: ``sequence_id`` and ``offset``.

    ``tokenizer`` is the path of a tokenizer file on every machine (default:
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names). Null texts
    are empty; repeated rows are packed each for itself; an empty table gives
    no rows. Pieces of one length are numbered in ``salts`` parts, so that a
    length which very many pieces share is spread."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(token_pieces(docs, path, capacity, end_id, id_col, text_col).withColumn(
        "salt", F.pmod(F.xxhash64(id_col, "piece"), F.lit(salts))), "token_pieces")
    counts = pieces.groupBy("length", "salt").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_packing(histogram, capacity))

    before = F.sum("n").over(Window.partitionBy("length").orderBy("salt")) - F.col("n")
    firsts = counts.select("length", "salt", before.alias("first"))
    number = F.row_number().over(Window.partitionBy("length", "salt").orderBy(id_col, "piece"))
    ranked = pieces.withColumn("number", number - 1).join(firsts, ["length", "salt"]).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("first")).alias("rank"))

    def make():
        def place(batch):
            length, rank = (batch.column(i).to_numpy() for i in (3, 5))
            sequence, offset = plan.value.place(length, rank)
            return dict(zip(batch.schema.names, batch.columns, strict=True)) | {"sequence_id": sequence, "offset": offset}
        return place
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(ranked, make, f"{id_col} {kind}, {PIECES}, sequence_id bigint, offset bigint")
