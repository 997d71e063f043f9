"""Fingerprints from locally consistent parsing.

A text is cut into phrases where its neighbourhood says so: deterministic coin
tossing gives each symbol a small label that depends on a few symbols to its
left, and a phrase begins at each local minimum of the labels. Phrases get
names, the names are parsed the same way, and so on. Equal passages therefore
have equal names inside, wherever they stand. A fingerprint keeps the smallest
hashes of a text's names, so its likeness estimates how much texts share.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.rows import record_batch, to_arrow

LEVELS = 3        # phrases hold about 3, 9 and 27 bytes
FINEST = 2        # names of this level and those above go into the fingerprint
BINS = 128        # bytes of a fingerprint; 0 stands for an empty bin
SLICE = 2_000_000  # bytes of text that are parsed at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def _toss(size: int) -> np.ndarray:
    """For neighbours (left, own) below ``size``: twice the lowest bit in which
    they differ, plus that bit of the own one."""
    left, own = np.meshgrid(np.arange(size), np.arange(size), indexing="ij")
    different = left ^ own
    bit = np.bitwise_count((different & -different) - 1)
    return np.where(different == 0, 0, 2 * bit + ((own >> np.where(different == 0, 0, bit)) & 1)).astype(np.uint8).ravel()


TOSS_BYTE, TOSS_SMALL = _toss(256), _toss(16)


def phrase_starts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases begin in rows of symbols without equal neighbours. ``first``
    marks the start of each text, where a phrase always begins."""
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[first] = ~symbols[first]
    if symbols.dtype == np.uint8:
        labels = TOSS_BYTE[left.astype(np.uint16) * np.uint16(256) + symbols]
    else:
        different = left ^ symbols
        bit = np.bitwise_count((different & (~different + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        labels = (2 * bit + ((symbols >> bit) & np.uint64(1))).astype(np.uint8)
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[first] = labels[first] ^ 1
        labels = TOSS_BYTE[left.astype(np.uint16) * np.uint16(256) + labels]
    for _ in range(2):  # labels below 16, then 8, then 6
        left = np.empty_like(labels)
        left[1:] = labels[:-1]
        left[first] = labels[first] ^ 1
        labels = TOSS_SMALL[(left << 4) | labels]
    starts = first.copy()
    # The last symbol of a text has no right neighbour, whatever text comes next.
    starts[1:-1] |= (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:]) & ~first[2:]
    return starts


def phrase_names(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names of the next level, and which of them start a text. A run of
    equal symbols counts as one symbol with the run's length."""
    new = first.copy()
    new[1:] |= symbols[1:] != symbols[:-1]
    runs = np.flatnonzero(new)
    symbols, length = symbols[runs], np.diff(runs, append=len(symbols))
    first = first[runs]
    starts = np.flatnonzero(phrase_starts(symbols, first))
    within = np.arange(len(symbols)) - np.repeat(starts, np.diff(starts, append=len(symbols)))
    values = symbols.astype(np.uint64) + (length.astype(np.uint64) << np.uint64(9)) * MIX + within.astype(np.uint64)
    values = mixed(values + (within.astype(np.uint64) << np.uint64(40)))
    return mixed(np.add.reduceat(values, starts)), first[starts]


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of ``BINS`` bytes per text; an empty text has only zeros."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    out = np.zeros((len(raw), BINS), np.uint8)
    start = 0
    while start < len(raw):
        stop, size = start + 1, len(raw[start])
        while stop < len(raw) and size + len(raw[stop]) <= SLICE:
            size += len(raw[stop])
            stop += 1
        rows = np.array([i for i in range(start, stop) if raw[i]], np.int64)
        if len(rows):
            symbols = np.frombuffer(b"".join(raw[start:stop]), np.uint8)
            first = np.zeros(len(symbols), bool)
            first[np.cumsum([0, *(len(raw[i]) for i in rows[:-1])])] = True
            least = np.full(len(rows) * BINS, np.iinfo(np.uint32).max, np.uint32)
            for level in range(1, LEVELS + 1):
                symbols, first = phrase_names(symbols, first)
                if level >= FINEST:
                    bins = (np.cumsum(first) - 1) * BINS + (symbols >> np.uint64(57)).astype(np.int64)
                    np.minimum.at(least, bins, symbols.astype(np.uint32))
            kept = np.where(least == np.iinfo(np.uint32).max, 0, 1 + least % 255).astype(np.uint8)
            out[rows] = kept.reshape(-1, BINS)
        start = stop
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Of the bins that either fingerprint fills, the share that are equal; 1
    for two empty texts."""
    filled = (a > 0) | (b > 0)
    equal = ((a == b) & filled).sum(-1)
    return np.where(filled.any(-1), equal / np.maximum(1, filled.sum(-1)), 1.0)


def with_next_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text, bucket, extra``, sorted within buckets by id, so that each
    row is followed by the next document. Buckets begin at existing ids; the
    document at the start of a bucket also closes the one before (``extra``)."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63)))
    bounds = docs.agg(F.percentile_approx(order, [i / parts for i in range(parts)], 100 * parts).alias("b")).first()["b"]
    bounds = sorted(set(bounds or []))
    width = max(1, int(len(bounds) ** 0.5))  # look among every width-th bound first, then between two of these
    coarse, fine = F.lit(bounds[::width] or [0]), F.lit(bounds or [0])
    block = F.size(F.filter(coarse, lambda b: b <= F.col("__order"))) - 1
    bucket = block * width + F.size(F.filter(F.slice(fine, block * width + 1, width), lambda b: b <= F.col("__order"))) - 1
    rows = docs.select(id_col, text_col, order.alias("__order")).withColumn("__bucket", F.greatest(bucket, F.lit(0)))
    opens = F.element_at(fine, F.col("__bucket") + 1) == F.col("__order")
    before = F.pmod(F.col("__bucket") - 1, F.lit(max(1, len(bounds))))
    own = F.struct(F.col("__bucket").alias("bucket"), F.lit(False).alias("extra"))
    both = F.array(own, F.struct(before.alias("bucket"), F.lit(True).alias("extra")))
    dealt = rows.withColumn("__to", F.explode(F.when(opens, both).otherwise(F.array(own))))
    return dealt.select(id_col, text_col, "__to.bucket", "__to.extra", "__order").repartition(parts, "bucket").sortWithinPartitions(
        "bucket", "extra", "__order").drop("__order")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, whose last quarter is
    replaced by as much from the start of the next document by id (after the
    last: the first).

    Returns id, ``n_chars``, ``edited_sha256``, both fingerprints in hex and
    the likeness of the text's to the edited copy's and to the next document's.
    A null text is empty; a single document follows itself. Ids are whole
    numbers; rows without one come first, repeated ones follow one another."""
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (f"{id_col} {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    target = to_arrow(docs.sparkSession, schema)

    def compare(rows: list[tuple]) -> dict:
        own, after = [x[1] for x in rows[:-1]], [x[1] for x in rows[1:]]
        edited = [t[: len(t) - len(t) // 4] + u[: len(t) // 4] for t, u in zip(own, after, strict=True)]
        found, changed = fingerprints([x[1] for x in rows]), fingerprints(edited)
        out = defaultdict(list)
        near, following = likeness(found[:-1], changed), likeness(found[:-1], found[1:])
        for i, row in enumerate(rows[:-1]):
            if row[3] or row[2] != rows[i + 1][2]:
                continue
            values = (row[0], len(own[i]), hashlib.sha256(edited[i].encode("utf-8", "surrogatepass")).hexdigest(),
                      found[i].tobytes().hex(), changed[i].tobytes().hex(), float(near[i]), float(following[i]))
            for f, value in zip(target, values, strict=True):
                out[f.name].append(value)
        return out

    def run(batches):
        last: list[tuple] = []
        for batch in batches:
            ids, texts, buckets, extra = (c.to_pylist() for c in batch.columns)
            rows = last + list(zip(ids, [t or "" for t in texts], buckets, extra, strict=True))
            if len(rows) > 1 and (out := compare(rows)):
                yield record_batch(out, target)
            last = rows[-1:]
    return with_next_text(docs, id_col, text_col).mapInArrow(run, schema)
