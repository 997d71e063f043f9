"""Quality rules that judge a text by how well it compresses.

Ordinary prose compresses within a narrow band that falls with its length.
Repetitive text compresses far better, random or encoded text hardly at all.
The rule compares the zstandard ratio of the whole text, and of fixed chunks
of it, with limits for its length.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from examflow.llm.rows import map_batches, words_of

#: From this many bytes on: the lowest and highest ratio of compressed to raw bytes that whole texts may have. The
#: lowest ones leave room below licences and other formal prose, which repeats its terms (0.32 to 0.37 from 8 KB on).
WHOLE_LIMITS = (
    (0, 0.00, 9.00), (128, 0.42, 1.10), (256, 0.36, 0.92), (512, 0.32, 0.84), (1024, 0.30, 0.76), (2048, 0.28, 0.70),
    (4096, 0.26, 0.66), (8192, 0.24, 0.64), (16384, 0.22, 0.62), (65536, 0.20, 0.60), (1 << 20, 0.18, 0.60),
    (1 << 24, 0.16, 0.60),
)
#: The band of each full chunk, and the share of chunks that may lie outside it. Encoded data, such as base64, is
#: ASCII and keeps at least 0.75 of its bytes, prose at most 0.70. Scripts of several bytes a letter have their own limit.
CHUNK_BYTES, CHUNK_LOW, CHUNK_HIGH, CHUNK_HIGH_WIDE, CHUNK_SHARE = 512, 0.28, 0.72, 0.92, 0.10
#: White space that separates words, and characters that count as symbols.
SPACES, SYMBOLS = " \t\n\v\f\r", b"#*$%&|<>"
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
VERDICT = "base_failed boolean, kept boolean, whole_ratio double, odd_chunks double"


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a window of ``window`` words that the text holds
    at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    codes = ids[:n]
    for k in range(1, window):
        if k > 1:  # keep the product within 64 bits, whatever the vocabulary
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * len(numbers) + ids[k : k + n]
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k : k + n] |= twice
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words."""
    if not text:
        return 0, 0, 0, 0, 0
    words, raw = words_of(text), text.encode("utf-8", "surrogatepass")
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(raw.count(c) for c in SYMBOLS),
            len(lines) - len(set(lines)), repeated_words(words))


def compression_bands(raw: bytes, compressor) -> tuple[bool, float, float]:
    """Whether a text's bytes lie within the bands, its ratio as a whole, and
    the share of its full chunks that lie outside theirs."""
    if not raw:
        return False, 0.0, 0.0
    ratio = len(compressor.compress(raw)) / len(raw)
    low, high = next((lo, hi) for size, lo, hi in reversed(WHOLE_LIMITS) if len(raw) >= size)
    starts = range(0, len(raw) - CHUNK_BYTES + 1, CHUNK_BYTES)
    chunks = (raw[i : i + CHUNK_BYTES] for i in starts)
    odd = sum(not CHUNK_LOW <= len(compressor.compress(x)) / CHUNK_BYTES <= (CHUNK_HIGH if x.isascii() else CHUNK_HIGH_WIDE)
              for x in chunks) / max(1, len(starts))
    return low <= ratio <= high and odd <= CHUNK_SHARE, ratio, odd


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                  max_repeated_percent: int = 50, level: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, word statistics, ``base_failed``
    (too few words, or too many in repeated windows), ``kept`` (passed both
    the base rules and the compression bands) and the measured ratios.

    A null or empty text has no words and fails. Repeated rows are judged
    alike, each with its own result row; other columns are not read."""
    def make():
        compressor = zstandard.ZstdCompressor(level=level)

        def judge(batch):
            out = defaultdict(list)
            for text in batch.column(1).to_pylist():
                stats = text_statistics(text)
                failed = stats[0] < min_words or 100 * stats[4] > max_repeated_percent * stats[0]
                good, ratio, odd = compression_bands((text or "").encode("utf-8", "surrogatepass"), compressor)
                for name, value in zip(names, (*stats, failed, good and not failed, ratio, odd), strict=True):
                    out[name].append(value)
            return {id_col: batch.column(0), **out}
        return judge
    names = [x.split()[0] for x in f"{STATISTICS}, {VERDICT}".split(", ")]
    rows = docs.select(id_col, text_col)
    return map_batches(rows, make, f"{rows.schema[id_col].name} {rows.schema[id_col].dataType.simpleString()}, "
                                   f"{STATISTICS}, {VERDICT}")


def drop_low_quality(docs: DataFrame, text_col: str = "text", min_words: int = 50, max_repeated_percent: int = 50,
                     level: int = 3) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their
    columns. Rows pass one by one, without a shuffle or a key. Null and empty
    texts go, whatever ``min_words`` is; repeated rows are judged alike."""
    place = docs.columns.index(text_col)

    def run(batches):
        import pyarrow as pa
        compressor = zstandard.ZstdCompressor(level=level)
        for batch in batches:
            keep = []
            for text in batch.column(place).to_pylist():
                words, *_, repeated = text_statistics(text)
                keep.append(words >= min_words and 100 * repeated <= max_repeated_percent * words
                            and compression_bands((text or "").encode("utf-8", "surrogatepass"), compressor)[0])
            yield batch.filter(pa.array(keep, pa.bool_()))
    return docs.mapInArrow(run, docs.schema)
