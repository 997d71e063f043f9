"""Jaccard self-join of texts on word n-grams, by T-occurrence search.

Two texts link when their sets of n-grams overlap enough. The job runs in
four steps, none of which lists the pairs of a group of copies:

1. every text becomes a set of hashed n-grams; equal sets are one set from
   here on, however many copies it has;
2. the least n-grams of a set under several hash functions make a band. Sets
   that agree in a band form a group. Single n-grams that many texts share by
   chance join nothing, so groups stay small in a large corpus;
3. inside a group, each set searches the inverted lists of the smaller ones:
   short lists are merged with a heap, long ones probed by binary search
   (DivideSkip), and sets that reach the required overlap are linked unless
   earlier links already join them;
4. the links' connected components are the classes.

Links are confirmed on full sets. There are so many bands that two sets which
just link share none of them in one of 10^12 cases.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.llm.components import connected_components
from examflow.llm.rows import (
    WordHashes,
    distinct_sorted,
    groups_of,
    map_batches,
    record_batch,
    split_by_ids,
    stored,
    to_arrow,
    words_of,
)

#: A search task holds at most about this many n-grams of one group, or two blocks of it.
BLOCK_NGRAMS = 600_000
#: Hash functions in a band, and how often two sets that just link may share no band.
BAND_WIDTH, MISSED = 5, 1e-12


def ngram_set(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """The distinct hashed n-grams of a text, ascending. A to Z are
    lower-cased; fewer than ``n`` words form one n-gram, no words none."""
    ids = hashes.of(words_of(text, lower=True))
    if not len(ids):
        return np.zeros(0, np.uint64)
    width = min(n, len(ids))
    mixed = np.full(len(ids) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ ids[k : k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return distinct_sorted(mixed)


def needed_overlap(a: int, b: int, percent: int) -> int:
    """The smallest intersection for which 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


def bands_needed(percent: int) -> int:
    """How many bands make it all but sure that linked sets share one."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(0.999, (percent / 100) ** BAND_WIDTH)))


def band_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """A row of ``bands`` keys for each set: one for the least values of its
    n-grams under the ``BAND_WIDTH`` hash functions of each band."""
    factor, shift = np.random.default_rng(11).integers(0, 2**32, (2, bands * BAND_WIDTH, 1), dtype=np.uint32)
    factor |= np.uint32(1)
    least = np.full((len(sets), bands * BAND_WIDTH), 2**32 - 1, np.uint32)
    room = np.empty((bands * BAND_WIDTH, 256), np.uint32)
    for row, grams in zip(least, sets, strict=True):
        short = (grams >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 256):  # a part at a time stays in the processor's cache
            part = short[start : start + 256]
            values = np.multiply(factor, part, out=room[:, : len(part)])
            values += shift
            np.minimum(row, values.min(1), out=row)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sets), bands))
    for k in range(BAND_WIDTH):
        keys = (keys ^ least[:, k::BAND_WIDTH]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def banded_sets(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """Per text: id, ``n_shingles``, ``set_key`` (a 128-bit digest of its set) and ``bands``."""
    bands = bands_needed(percent)

    def make():
        hashes = WordHashes()

        def describe(batch):
            sets = [ngram_set(t, n, hashes) for t in batch.column(1).to_pylist()]
            return {id_col: batch.column(0), "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "bands": list(band_keys(sets, bands))}
        return describe
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), make,
                       f"{id_col} {kind}, n_shingles bigint, set_key binary, bands array<bigint>", rows=300)


def merge_short(lists: list[list[int]], need: int) -> Iterator[tuple[int, int]]:
    """Members of at least ``need`` of the ascending lists, with how many hold
    them. Heads are merged with a heap; lists that cannot take part in the
    next match jump ahead by binary search."""
    at = [0] * len(lists)
    heap = [(x[0], k) for k, x in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= need:
        head, moved = heap[0][0], []
        while heap and heap[0][0] == head:
            moved.append(heapq.heappop(heap)[1])
        if len(moved) >= need:
            yield head, len(moved)
            goal = head + 1
        else:
            while heap and len(moved) < need - 1:
                moved.append(heapq.heappop(heap)[1])
            goal = max(head + 1, heap[0][0]) if heap else head + 1
        for k in moved:
            at[k] = bisect_left(lists[k], goal, at[k])
            if at[k] < len(lists[k]):
                heapq.heappush(heap, (lists[k][at[k]], k))


def search_links(sets: list[np.ndarray], percent: int, parts: list[int] | None = None) -> list[int]:
    """For each set, the number of a set that stands for its class under the
    links among ``sets``. With ``parts`` (0 or 1 each), only sets of different
    parts are compared."""
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    _, numbers, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    ends = np.cumsum([len(s) for s in sets])
    lists: dict[int, tuple[list[int], list[int]]] = defaultdict(lambda: ([], []))
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))  # so that each set meets smaller ones only
    for rank, i in enumerate(order):
        size, own = len(sets[i]), numbers[ends[i] - len(sets[i]) : ends[i]]
        own = own[times[own] > 1].tolist()  # the others are in no other set
        into, other = (0, 0) if parts is None else (parts[i], 1 - parts[i])
        found = sorted((x for g in own if (x := lists[g][other])), key=len)
        least = -(-percent * size // 100)
        if size and len(found) >= least:
            aside = min(least - 1, int(least / (0.0085 * math.log(len(found[-1]) + 1) + 1)))
            short, long = found[: len(found) - aside], found[len(found) - aside :]
            for hit, overlap in merge_short(short, least - aside):
                j = order[hit]
                if find(i) == find(j):
                    continue
                need = needed_overlap(size, len(sets[j]), percent)
                for left, x in zip(range(len(long), 0, -1), long, strict=True):
                    if not need - left <= overlap < need:
                        break
                    at = bisect_left(x, hit)
                    overlap += at < len(x) and x[at] == hit
                if overlap >= need:
                    root[find(j)] = find(i)
        for g in own:
            lists[g][into].append(rank)
    return [find(i) for i in range(len(sets))]


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node, component``: sets that may link. Each is joined to the first
    one that agrees with it in a band, so no list of pairs is made."""
    first = F.first("rep").over(Window.partitionBy("band").orderBy("rep"))
    joined = sets.select("rep", F.explode("bands").alias("band")).select(F.col("rep").alias("a"), first.alias("b"))
    return connected_components(joined, "ngram_groups")


def similar_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                    block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that it reaches over links.

    Texts link when 100 * intersection >= ``percent`` * union of their sets of
    word ``n``-grams. A text without words links with nothing and is its own
    component. Repeated rows and equal texts share a component; a row without
    an id takes its text's component, null if no equal text has an id. A group
    beyond ``block_ngrams`` is searched in pairs of blocks, so no task holds
    all of it."""
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    described = stored(banded_sets(docs, id_col, text_col, n, percent), "banded_ngram_sets")
    sets = described.where((F.col("n_shingles") > 0) & F.col(id_col).isNotNull()).groupBy("set_key").agg(
        F.min(id_col).alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    sized = stored(candidate_groups(sets).join(sets.select(F.col("rep").alias("node"), "n_shingles"), "node"),
                   "sized_ngram_groups")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_ngrams).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = sized.join(blocks, "component").withColumn("block", block).select(
        "node", "component", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    task = [F.col("component"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    grouped, _ = split_by_ids(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")), "node",
                              sized.select("node"))
    texts = grouped.join(dealt, "node").select(
        *task, (F.col("block") > F.col("other")).cast("int").alias("part"), "node", "text")
    keys = ["component", "low", "high"]
    schema = to_arrow(spark, f"a {kind}, b {kind}")

    def search(batches):
        hashes = WordHashes()
        for group in groups_of(batches, keys):
            inside = group["low"][0] == group["high"][0]
            nodes = group["node"]
            found = search_links([ngram_set(t, n, hashes) for t in group["text"]], percent,
                                 None if inside else group["part"])
            links = [(x, nodes[r]) for x, r in zip(nodes, found, strict=True) if x != nodes[r]]
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                    zip(*links, strict=True), schema, strict=True)], schema=schema)
    links = texts.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, f"a {kind}, b {kind}")
    classes = connected_components(links, "ngram_links")
    named = sets.select("set_key", "rep").join(classes, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id"))
    return described.select(id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        named, "set_key", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                 percent: int = 80) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest id.
    Rows that repeat this id, and rows without an id, stay."""
    found = similar_classes(docs, id_col, text_col, n, percent)
    gone = found.where(F.col("component_id") != F.col(id_col)).select(id_col).distinct()
    some, others = split_by_ids(docs, id_col, gone)
    return others.unionByName(some.join(gone, id_col, "left_anti").select(docs.columns))
