"""Subword ids of texts, tokenized in bulk.

The tokenizer cuts text into stretches of letters, digits or signs and codes
each for itself, in lower case. A batch of texts has far fewer different
stretches than words, so only these are tokenized, many at a time, and the ids
of the texts are put together from theirs.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words with characters other than ASCII and the letters up to U+00FF. They are tokenized whole.
OTHER_WORDS = r"[^ \t-\r]*[^\t-\r -~À-ÖØ-öø-ÿ][^ \t-\r]*"
#: What stands between letters in all other words, in lower case.
SIGNS = r"'(?:[stmd]|re|ve|ll)|[0-9]|[!-/:-@\[-`{-~]+"


class SubwordReader:
    """Subword ids of texts. Stretches are remembered, up to a fixed number,
    and at most about ``BYTES`` of text are worked on at once."""

    LIMIT, BYTES = 250_000, 4 << 20

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers
        self.whole = Tokenizer.from_file(path)
        self.stretches = Tokenizer(self.whole.model)  # shares the vocabulary in memory
        self.stretches.normalizer = normalizers.Sequence([])  # they are in lower case and cut already
        self.stretches.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocabulary = self.whole.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that end a stretch
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. Nulls are empty."""
        if len(texts) > 1 and texts.nbytes > self.BYTES:
            half = len(texts) // 2
            halves = self.read(texts[:half]), self.read(texts[half:])
            return tuple(map(np.concatenate, zip(*halves, strict=True)))
        texts, others = self.set_aside(pc.fill_null(texts, ""))
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.utf8_lower(texts), SIGNS, r" \0 "))
        coded = parts.flatten().dictionary_encode()
        ids = self.code(coded.dictionary.to_pylist(), others)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        found, lengths = gather(np.frombuffer(b"".join(ids), "<u4"), sizes, coded.indices.to_numpy())
        return found, sums(lengths, parts.offsets.to_numpy())

    def set_aside(self, texts: pa.Array) -> tuple[pa.Array, list[str]]:
        """``texts`` with a mark for each word that is tokenized whole, and these words."""
        at = np.flatnonzero(pc.match_substring_regex(texts, OTHER_WORDS).to_numpy(zero_copy_only=False))
        if not len(at):
            return texts, []
        numbers: dict[str, int] = {}

        def mark(word: re.Match) -> str:
            return f"\x01{chr(0x4E00 + (n := numbers.setdefault(word[0], len(numbers))) // 20000)}{chr(0x4E00 + n % 20000)}"
        rows = texts.to_pylist()
        for i in at.tolist():
            rows[i] = re.sub(OTHER_WORDS, mark, rows[i])
        return pa.array(rows, texts.type), list(numbers)

    def code(self, parts: list[str], others: list[str]) -> list[bytes]:
        """The ids of each of ``parts``: stretches, or marks of ``others``."""
        if len(self.known) > self.LIMIT:
            self.known.clear()
        known = self.known
        if new := [x for x in parts if x not in known and x[:1] != "\x01"]:
            ids = np.array(self.stretches.encode_batch_fast([" ".join(new)], add_special_tokens=False)[0].ids, "<u4")
            raw, stops = ids.tobytes(), (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            new = [x for x in new if x]
            known.update(zip(new, [raw[a:b] for a, b in zip([0, *stops], stops, strict=False)], strict=True))
            known[""] = b""
        if not others:
            return [known[x] for x in parts]
        coded = [np.array(x.ids, "<u4").tobytes() for x in self.whole.encode_batch_fast(others, add_special_tokens=False)]
        return [coded[(ord(x[1]) - 0x4E00) * 20000 + ord(x[2]) - 0x4E00] if x[:1] == "\x01" else known[x] for x in parts]


def gather(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of ``rows`` one after another, where row i has the next
    ``sizes[i]`` of ``values``; and how many each has."""
    lengths = sizes[rows]
    shift = (np.cumsum(sizes) - sizes)[rows] - (np.cumsum(lengths) - lengths)
    return values[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets - offsets[0]])


@cache
def subword_reader(path: str) -> SubwordReader:
    """One for each Python worker, so that later tasks find the stretches known."""
    return SubwordReader(path)
