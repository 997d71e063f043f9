"""SentencePiece encoding and decoding.

Texts are cut wherever two characters stand side by side in no piece, which no
merge can cross. The different segments of a batch of texts meet the piece table
in joins, one for each length: what begins a piece is carried on by one
character. What matches are the edges of the segments' lattices, along which
characters are merged in the order of the pieces' scores (BPE). Texts are
encoded where they are read, so none of them is shuffled.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from examflow.llm.rows import map_batches

#: A prefix of a piece and the next character are one number: the prefix times ``NEXT``, plus the character.
NEXT = 1 << 21
SPACE = "▁"  # stands for the space before a word


def read_pieces(spark: SparkSession, model: str | None = None) -> DataFrame:
    """``piece, id, score, byte`` of a SentencePiece model file (default:
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names); ``byte``
    is set for the pieces that spell single bytes, ``piece`` for the others."""
    import sentencepiece
    known = sentencepiece.SentencePieceProcessor(
        model_file=model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = []
    for i in range(known.get_piece_size()):
        name = known.id_to_piece(i)
        if known.is_byte(i):
            rows.append((None, i, known.get_score(i), int(name[3:5], 16)))
        elif not (known.is_control(i) or known.is_unknown(i) or known.is_unused(i)):
            rows.append((name, i, known.get_score(i), None))
    return spark.createDataFrame(rows, "piece string, id int, score double, byte int")


def merge_symbols(edges: np.ndarray, scores: Sequence[float]) -> list[tuple[int, int]]:
    """The parts of a segment after all merges, by start and end: of the
    neighbours that make a piece, those with the best score join first, of
    equally good ones the leftmost. ``edges`` has the number of the piece of
    each size at each start, or 0; ``scores`` has their scores."""
    length, number = len(edges), memoryview(edges)
    longest = edges.shape[1] - 1
    after, before = list(range(1, length + 1)), list(range(-1, length))  # where the part from here ends, the one up to here starts
    heap: list[tuple[float, int, int, int]] = []

    def offer(left: int, middle: int, right: int) -> None:
        if right - left <= longest and (i := number[left, right - left]):
            heapq.heappush(heap, (-scores[i], left, middle, right))
    for left in range(length - 1):
        offer(left, left + 1, left + 2)
    while heap:
        _, left, middle, right = heapq.heappop(heap)
        if after[left] != middle or after[middle] != right:
            continue  # one of the two has joined another part
        after[left], after[middle], before[right] = right, 0, left
        if left:
            offer(before[left], left, right)
        if right < length:
            offer(left, right, after[right])
    parts = [(0, after[0])]
    while parts[-1][1] < length:
        parts.append((parts[-1][1], after[parts[-1][1]]))
    return parts


def merge_together(edges: np.ndarray, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`merge_symbols`, for many short segments, which begin at
    ``first``. Each of them merges two parts at a time, all of them at once."""
    longest = edges.shape[1] - 1
    start = np.arange(len(edges))
    end, done = start + 1, []
    segment = np.repeat(np.arange(len(first)), np.diff(first, append=len(edges)))
    while len(start):
        size = np.append(end[1:], end[-1]) - start
        size[np.append(segment[1:] != segment[:-1], True)] = 0
        score = scores[edges[start, np.where(size <= longest, size, 0)]]
        heads = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
        counts = np.diff(heads, append=len(start))
        best = np.repeat(np.maximum.reduceat(score, heads), counts)
        going = best > -np.inf
        done.append((start[~going], end[~going]))
        at = np.flatnonzero(going & (score == best))
        at = at[np.append(True, segment[at[1:]] != segment[at[:-1]])[: len(at)]]  # the leftmost of each segment
        end[at] = end[at + 1]
        going[at + 1] = False
        start, end, segment = start[going], end[going], segment[going]
    start, end = map(np.concatenate, zip(*done, strict=True))
    order = np.argsort(start)
    return start[order], end[order]


class Cuts:
    """Cuts texts where no piece holds the two neighbouring characters."""

    def __init__(self, pieces: Iterable[str]):
        pairs = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        characters = sorted({c for pair in pairs for c in pair})
        self.kinds = np.zeros(0x110000, np.uint16)  # 0: stands in no pair
        self.kinds[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        self.joined = np.zeros((len(characters) + 1, len(characters) + 1), bool)
        for a, b in pairs:
            self.joined[self.kinds[ord(a)], self.kinds[ord(b)]] = True

    def segments(self, text: str | None) -> list[str]:
        """The segments of a text with a space before it; none of an empty text."""
        if not text:
            return []
        text = " " + text
        kinds = self.kinds[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        ends = (np.flatnonzero(~self.joined[kinds[:-1], kinds[1:]]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *ends], [*ends, len(text)], strict=True)]


class SegmentEncoder:
    """Piece ids of segments. Those of up to ``SHORT`` characters are merged
    together and remembered, up to ``LIMIT`` of them. Texts are worked on about
    ``CHARACTERS`` at a time."""

    SHORT, LIMIT, CHARACTERS = 32, 300_000, 1 << 20

    def __init__(self, pieces: Sequence[Row]):
        named = {r["piece"].replace(SPACE, " "): r for r in pieces if r["piece"] is not None}
        self.cuts, self.longest = Cuts(named), max(map(len, named))
        self.spelled = {r["byte"]: r["id"] for r in pieces if r["byte"] is not None}
        prefixes = {"": 0}
        for piece in named:
            for size in range(1, len(piece) + 1):
                prefixes.setdefault(piece[:size], len(prefixes))
        steps = sorted((prefixes[x[:-1]] * NEXT + ord(x[-1]), i) for x, i in prefixes.items() if x)
        self.steps, self.reached = np.array(steps, np.int64).T.copy()
        self.ids = np.array([named[x]["id"] if x in named else -1 for x in prefixes], np.int32)
        self.scores = np.array([named[x]["score"] if x in named else -np.inf for x in prefixes])
        self.known: dict[str, bytes] = {}

    def edges(self, segments: list[str], stops: np.ndarray) -> np.ndarray:
        """For each character of the segments, which end at ``stops``, the
        number of the piece of each size that begins there, or 0."""
        letters = np.frombuffer("".join(segments).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        stops = np.repeat(stops, np.diff(stops, prepend=0))
        found = np.zeros((len(letters), self.longest + 1), np.int32)
        start, prefix = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        for size in range(1, self.longest + 1):
            inside = start + size <= stops[start]
            start, prefix = start[inside], prefix[inside]
            wanted = prefix * NEXT + letters[start + size - 1]
            at = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            met = self.steps[at] == wanted
            start, prefix = start[met], self.reached[at[met]]
            found[start, size] = np.where(self.ids[prefix] >= 0, prefix, 0)
        return found

    def encode(self, segments: list[str]) -> list[bytes]:
        """The ids of each segment, as 32-bit numbers. A character that no
        piece spells becomes the pieces of its bytes."""
        if not segments:
            return []
        stops = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)))
        edges = self.edges(segments, stops)
        if len(segments) == 1:
            start, end = np.array(merge_symbols(edges, memoryview(self.scores))).T
        else:
            start, end = merge_together(edges, self.scores, np.append(0, stops[:-1]))
        number = edges[start, end - start]
        ids, cuts = self.ids[number], np.searchsorted(start, np.append(0, stops))
        raw, ends = ids.tobytes(), (4 * cuts).tolist()
        coded = [raw[i:j] for i, j in zip(ends, ends[1:], strict=False)]
        for i in np.unique(np.searchsorted(stops, start[number == 0], "right")).tolist():
            own: list[int] = []
            for at in range(cuts[i], cuts[i + 1]):
                letter = segments[i][start[at] - start[cuts[i]]]
                own += [ids[at]] if number[at] else [self.spelled[x] for x in letter.encode()]
            coded[i] = np.array(own, np.int32).tobytes()
        return coded

    def read(self, texts: list[str | None]) -> pa.Array:
        """The ids of each text."""
        out, held, size = [], [], 0
        for text in texts:
            held.append(self.cuts.segments(text))
            size += len(text or "")
            if size > self.CHARACTERS:
                out += self.look_up(held)
                held, size = [], 0
        out += self.look_up(held)
        ends = np.cumsum([0, *map(len, out)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))

    def look_up(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of texts that are cut into segments, each different one encoded once."""
        if len(self.known) > self.LIMIT:
            self.known.clear()
        new = set().union(*texts).difference(self.known)
        long = {x: self.encode([x])[0] for x in new if len(x) > self.SHORT}
        short = [x for x in new if len(x) <= self.SHORT]
        self.known.update(long)
        self.known.update(zip(short, self.encode(short), strict=True))
        coded = [b"".join(map(self.known.__getitem__, segments)) for segments in texts]
        for segment in long:
            del self.known[segment]
        return coded


def encode_texts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids``: the piece ids of each whole text, as SentencePiece gives
    them for a BPE model that leaves texts as they are. Only a text's own
    characters that look like the space mark differ: they are spelled in bytes,
    so that they are not read back as spaces. Null and empty texts have no ids.
    Each row is encoded for itself, whether or not its id is null or repeated;
    an empty table gives no rows."""
    shared = docs.sparkSession.sparkContext.broadcast(SegmentEncoder(pieces.collect()))  # a vocabulary, which every task needs

    def make():
        encoder = shared.value  # one for each Python worker, so that later tasks find the segments known
        return lambda batch: {id_col: batch.column(0), "ids": encoder.read(batch.column(1).to_pylist())}
    return map_batches(docs.select(id_col, text_col), make, f"{id_col} {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_texts(coded: DataFrame, pieces: DataFrame, id_col: str = "doc_id", others: Sequence[str] = ()) -> DataFrame:
    """``id, text`` from ``id, ids``, the inverse of :func:`encode_texts`, with
    the columns of ``coded`` that ``others`` names between them."""
    raw = {r["id"]: (bytes([r["byte"]]) if r["piece"] is None else r["piece"].replace(SPACE, " ").encode()).hex()
           for r in pieces.collect()}
    spelled = F.split(F.lit(",".join(raw.get(i, "") for i in range(max(raw) + 1))), ",")  # one constant, so no join or shuffle
    text = F.unhex(F.array_join(F.transform("ids", lambda i: F.get(spelled, i)), "")).cast("string")
    return coded.select(id_col, *others, F.substring(text, 2, 2**31 - 1).alias("text"))
