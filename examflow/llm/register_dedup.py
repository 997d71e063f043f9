"""Classes of near copies, found by HyperMinHash sketches and confirmed on full sets.

A text's distinct word n-grams are dealt into buckets by a hash. Of the least
second hash in each bucket a register keeps the number of leading zeros and the
next ten bits: two bytes instead of eight. Registers of two texts agree about
as often as their sets' Jaccard similarity says, and a little more by chance,
which the estimate takes off again.

1. Equal sets become one set, however many copies it has.
2. Five registers make a band. Sets that agree in a band are candidates. In a
   small crowd every pair is estimated; the members of a large one are joined to
   its first, so that no list of all pairs is made.
3. Candidates joined in this way are a family. Tasks hold a block of it, or two:
   they compare registers first, and full sets of the pairs that may link.
4. The links' connected components are the classes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.components import connected_components
from examflow.llm.jaccard_join import ngram_set
from examflow.llm.rows import WordHashes, groups_of, map_batches, record_batch, split_by_ids, stored, to_arrow

#: Two sets of similarity 0.8 share no band in 3 of a million cases.
BANDS, BAND_WIDTH = 32, 5
REGISTERS = BANDS * BAND_WIDTH
MANTISSA_BITS = 10
#: In crowds up to this size each pair is estimated.
SMALL_CROWD = 8
#: N-grams that a task holds of one block of a family.
BLOCK_NGRAMS = 600_000
#: A pair is confirmed unless its estimate is lower by this many standard deviations than a link needs.
MARGIN = 5
NONE = np.iinfo(np.uint64).max


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


#: For each register the order in which others lend it their value, should its bucket be empty.
LENDERS = np.argsort(mixed(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS), axis=1)


def registers_of(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``REGISTERS`` numbers of 16 bits for each set; zeros for an empty one."""
    least = np.full((len(sets), REGISTERS), NONE, np.uint64)
    if sets:
        values = mixed(np.concatenate(sets))
        bucket = ((values >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
        owner = np.repeat(np.arange(len(sets)) * REGISTERS, [len(s) for s in sets])
        np.minimum.at(least.reshape(-1), owner + bucket, mixed(values + np.uint64(1)) >> np.uint64(1))
    filled = least.copy()
    row, empty = np.nonzero(least == NONE)
    some = (least != NONE).any(1)[row]
    row, empty = row[some], empty[some]
    for turn in range(REGISTERS):
        if not len(row):
            break
        lent = least[row, LENDERS[empty, turn]]
        filled[row, empty] = lent
        row, empty = row[lent == NONE], empty[lent == NONE]
    filled[filled == NONE] = 0
    high = np.frexp(filled.astype(np.float64))[1]  # the place of the highest bit, from 1
    zeros = np.where(filled > 0, 64 - high, 0).astype(np.uint64)
    shift = np.maximum(high - 1 - MANTISSA_BITS, 0).astype(np.uint64)
    mantissa = (filled >> shift) & np.uint64((1 << MANTISSA_BITS) - 1)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band: registers that agree in it, and only these, have the same."""
    parts = registers.astype(np.uint64).reshape(-1, BANDS, BAND_WIDTH)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(BAND_WIDTH):
        keys = mixed(keys + parts[:, :, k] * np.uint64(0xD6E8FEB86659FD93))
    return keys.view(np.int64)


def chance_agreement(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers that agree by chance for sets of ``n`` and ``m``
    n-grams without a common one: both least values have as many leading zeros
    and the same mantissa."""
    a, b = np.maximum(n, 1) / REGISTERS, np.maximum(m, 1) / REGISTERS
    zeros = np.arange(40)[:, None]
    cell = 2.0 ** -(zeros + 1 + MANTISSA_BITS)
    both = np.exp(-(a + b) * 2.0 ** -(zeros + 1)) - np.exp(-(a + b) * 2.0**-zeros)
    return a * b / (a + b) * (cell * both).sum(0) / (np.expm1(-a) * np.expm1(-b))


def may_link(one: np.ndarray, n: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` may have the similarity to ``one`` that a link needs,
    by their sizes and by the estimate corrected for chance."""
    chance = chance_agreement(np.full(1, n), sizes)
    estimate = ((others == one).mean(1) - chance) / (1 - chance)
    seen = REGISTERS * -np.expm1(-np.minimum(n, sizes) / REGISTERS)  # registers that are not lent
    need = percent / 100
    near = np.minimum(n, sizes) * 100 >= np.maximum(n, sizes) * percent
    return near & (estimate >= need - MARGIN * np.sqrt(need * (1 - need) / seen))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, exactly."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def linked(sets: list[np.ndarray], percent: int, parts: list[int] | None = None) -> list[int]:
    """For each set, the number of one that stands for its class under the links
    among ``sets``. With ``parts``, only sets of different parts are compared."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    part = np.array([parts[i] for i in order]) if parts else np.arange(len(order))
    registers = registers_of([sets[i] for i in order])
    root = np.arange(len(order))
    for i in range(1, len(order)):
        near = int(np.searchsorted(sizes, -(-percent * sizes[i] // 100)))
        others = near + np.flatnonzero((root[near:i] != root[i]) & (part[near:i] != part[i]))
        others = others[may_link(registers[i], sizes[i], registers[others], sizes[others], percent)]
        for j in others[np.argsort(-(registers[others] == registers[i]).sum(1), kind="stable")]:
            if root[j] != root[i] and similar(sets[order[i]], sets[order[j]], percent):
                root[root == root[j]] = root[i]
    found = np.empty(len(order), np.int64)
    found[order] = np.array(order, np.int64)[root]
    return found.tolist()


def sketch_texts(docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Per text: id, ``n_shingles``, ``set_key`` (a digest of its set), ``registers`` and ``bands``."""
    def make():
        hashes = WordHashes()

        def sketch(batch: pa.RecordBatch) -> dict:
            sets = [ngram_set(t, n, hashes) for t in batch.column(1).to_pylist()]
            registers = registers_of(sets)
            return {id_col: batch.column(0), "n_shingles": [len(s) for s in sets],
                    "set_key": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "registers": [r.tobytes() for r in registers], "bands": list(band_keys(registers))}
        return sketch
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), make,
                       f"{id_col} {kind}, n_shingles bigint, set_key binary, registers binary, bands array<bigint>", rows=300)


def candidate_families(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component``: sets joined by bands in which they agree."""
    kind = sets.schema["rep"].dataType.simpleString()
    bands = sets.select("rep", F.explode("bands").alias("band"))
    crowds = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("rep").alias("first")).where("n > 1")
    shared = stored(bands.join(crowds, "band"), "shared_bands")
    large = shared.where((F.col("n") > SMALL_CROWD) & (F.col("rep") != F.col("first"))).select(
        F.col("rep").alias("a"), F.col("first").alias("b"))
    schema = to_arrow(sets.sparkSession, f"a {kind}, b {kind}")

    def estimate(batches):
        for crowd in groups_of(batches, ["band"]):
            ids, sizes = crowd["rep"], np.array(crowd["n_shingles"])
            registers = np.frombuffer(b"".join(crowd["registers"]), np.uint16).reshape(-1, REGISTERS)
            pairs = [(ids[i], ids[j]) for i in range(1, len(ids)) for j in np.flatnonzero(
                may_link(registers[i], sizes[i], registers[:i], sizes[:i], percent))]
            if pairs:
                yield record_batch(dict(zip("ab", zip(*pairs, strict=True), strict=True)), schema)
    small = shared.where(F.col("n") <= SMALL_CROWD).select("band", "rep").join(
        sets.select("rep", "n_shingles", "registers"), "rep")
    pairs = small.repartition("band").sortWithinPartitions("band").mapInArrow(estimate, f"a {kind}, b {kind}")
    return connected_components(large.union(pairs), "sketch_families")


def confirmed_links(docs: DataFrame, families: DataFrame, id_col: str, text_col: str, n: int, percent: int,
                    block_ngrams: int) -> DataFrame:
    """``a, b``: links that join the classes of each family. A family beyond
    ``block_ngrams`` is compared in pairs of blocks, one task each."""
    kind = docs.schema[id_col].dataType.simpleString()
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / block_ngrams).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    dealt = families.join(blocks, "component").withColumn("own", own).select(
        "node", "component", "own", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other"))
    texts, _ = split_by_ids(docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text")), "node",
                            families.select("node"))
    keys = ["component", "low", "high"]
    tasks = texts.join(dealt, "node").select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("part"), "node", "text")
    schema = to_arrow(docs.sparkSession, f"a {kind}, b {kind}")

    def search(batches):
        hashes = WordHashes()
        for group in groups_of(batches, keys):
            nodes = group["node"]
            found = linked([ngram_set(t, n, hashes) for t in group["text"]], percent,
                           None if group["low"][0] == group["high"][0] else group["part"])
            links = [(x, nodes[r]) for x, r in zip(nodes, found, strict=True) if x != nodes[r]]
            if links:
                yield record_batch(dict(zip("ab", zip(*links, strict=True), strict=True)), schema)
    return tasks.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, f"a {kind}, b {kind}")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                block_ngrams: int = BLOCK_NGRAMS) -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` (size of its set of word
    ``n``-grams), ``component_id`` (the smallest id that it reaches over links)
    and ``kept`` (whether that is its own).

    Texts link when 100 * intersection >= ``percent`` * union. A to Z are
    lower-cased; a text of fewer than ``n`` words is one n-gram. A null, empty or
    blank text links with nothing and is kept. Rows that repeat an id and text
    have equal results. A row without an id takes the class of its text, and is
    kept only if that has none, because no equal text has an id. Other columns
    are not read; an empty table gives no rows."""
    sketches = stored(sketch_texts(docs, id_col, text_col, n), "text_sketches")
    sets = sketches.where((F.col("n_shingles") > 0) & F.col(id_col).isNotNull()).groupBy("set_key").agg(
        F.min(id_col).alias("rep"), *[F.first(c).alias(c) for c in ("n_shingles", "registers", "bands")])
    sets = stored(sets, "distinct_sets")
    families = candidate_families(sets, percent).join(sets.select(F.col("rep").alias("node"), "n_shingles"), "node")
    links = confirmed_links(docs, stored(families, "families"), id_col, text_col, n, percent, block_ngrams)
    classes = connected_components(links, "sketch_links")
    named = sets.select("set_key", "rep").join(classes, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("component_id"))
    found = sketches.select(id_col, "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).join(
        named, "set_key", "left").select(id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
    return found.withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))
