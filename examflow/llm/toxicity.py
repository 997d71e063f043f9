"""Toxicity scores from class-conditional Kneser-Ney models of words.

Two interpolated Kneser-Ney models over the letters of words are counted, one
from toxic and one from ordinary texts. Both back off to continuation counts
that they share, so a rare expression says little unless one class uses it.
A text's evidence is its log-likelihood ratio per word; a logistic curve,
fitted to labelled texts that the models have not counted, turns it into a
score from 0 to 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.llm.rows import map_batches

WORD = re.compile(r"[^\W\d_]+")
ORDER = 6           # letters of a gram, its history included
DISCOUNT = 0.75
TOXIC_SHARE = 0.02  # of the words of a toxic text: most of its words are ordinary
STRONG = 4.0        # log ratio beyond which a word counts as a toxic expression
FLOOR = 0.002       # added to both measures before their logarithm
TEXTS_AT_ONCE = 200


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def gram_keys(text: str) -> list[np.ndarray]:
    """For each length from 0 to ``ORDER``, a 64-bit key of the gram of this
    length that ends at each letter (of no use where the text is too short)."""
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    keys = [np.zeros(len(letters), np.uint64)]
    for back in range(ORDER):
        more = keys[-1].copy()
        more[back:] += _mixed(letters[: len(letters) - back] + np.uint64((back + 1) << 32))
        keys.append(more)
    return keys


class GramTable:
    """Numbers by gram, as two arrays: a twentieth of the memory of a dictionary."""

    def __init__(self, values: dict[str, float]):
        grams = sorted(values, key=len)
        ends = np.cumsum([len(g) for g in grams], dtype=np.int64)
        lengths = np.diff(ends, prepend=0)
        by_length = gram_keys("".join(grams))
        keys = np.zeros(len(grams), np.uint64)
        for length in np.unique(lengths[lengths > 0]):
            keys[lengths == length] = by_length[length][ends[lengths == length] - 1]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = np.array([values[g] for g in grams], np.float32)[order]

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; not a number where there is none."""
        if not len(self.keys):
            return np.full(len(keys), np.nan)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], np.nan)


@dataclass
class ToxicityModel:
    """Log probability ratios of grams, of backing off from histories, and the
    logistic curve's weights."""

    ratios: GramTable = field(default_factory=lambda: GramTable({}))
    backoffs: GramTable = field(default_factory=lambda: GramTable({}))
    weights: tuple[float, float, float] = (-30.0, 0.0, 0.0)

    def word_ratios(self, words: list[str]) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of each word."""
        keys = gram_keys("".join(f"^{w}$" for w in words))
        sizes = np.array([len(w) + 2 for w in words])
        starts = np.cumsum(sizes) - sizes
        within = np.arange(len(keys[0])) - np.repeat(starts, sizes)
        total, left = np.zeros(len(within)), np.flatnonzero(within > 0)
        for length in range(ORDER, 0, -1):
            here = left[within[left] + 1 >= length]
            found = self.ratios.get(keys[length][here])
            missing = np.isnan(found)
            total[here[~missing]] += found[~missing]
            total[here[missing]] += np.nan_to_num(self.backoffs.get(keys[length - 1][here[missing] - 1]))
            left = np.union1d(left[within[left] + 1 < length], here[missing])
        return np.add.reduceat(total, starts)

    def measures(self, texts: list[str | None], known: dict[str, float]) -> list[tuple[float, float]]:
        """Each text's log-likelihood ratio per word, and its share of toxic
        expressions. ``known`` remembers the words' ratios."""
        texts = [WORD.findall((t or "").lower()) for t in texts]
        if len(known) > 100_000:
            known.clear()
        if new := list({w for words in texts for w in words} - known.keys()):
            known.update(zip(new, np.minimum(30.0, self.word_ratios(new)).tolist(), strict=True))
        found = []
        for words in texts:
            ratios = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
            mixed = np.log1p(TOXIC_SHARE * np.expm1(ratios))
            found.append((float(mixed.mean()), float((ratios > STRONG).mean())) if words else (0.0, 0.0))
        return found

    def score(self, measures: tuple[float, float]) -> float:
        a, b, c = self.weights
        z = a + b * math.log(FLOOR + max(0.0, measures[0])) + c * math.log(FLOOR + measures[1])
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def gram_counts(words: Counter) -> Counter:
    """Counts of all grams of up to ``ORDER`` letters that end at a letter or
    at the end of these words."""
    grams: Counter = Counter()
    for word, n in words.items():
        text = f"^{word}$"
        for i in range(2, len(text) + 1):
            for j in range(max(0, i - ORDER), i):
                grams[text[j:i]] += n
    return grams


def kneser_ney_ratios(counts: dict[int, dict[str, int]]) -> tuple[dict[str, float], dict[str, float]]:
    """Gram and backoff log ratios, from the gram counts of class 1 and 0."""
    totals: dict[int, Counter] = {k: Counter() for k in (0, 1)}
    kinds: dict[int, Counter] = {k: Counter() for k in (0, 1)}
    shared: Counter = Counter()
    for k in (0, 1):
        for gram, n in counts[k].items():
            totals[k][gram[:-1]] += n
            kinds[k][gram[:-1]] += 1
            if len(gram) == 2:
                shared[gram[1]] += 1
    every = sum(shared.values())
    chance = {k: {} for k in (0, 1)}
    ratios, backoffs = {}, {}
    for gram in sorted(counts[0].keys() | counts[1].keys(), key=len):
        history = gram[:-1]
        found = []
        for k in (0, 1):
            lower = chance[k].get(gram[1:], 0.0) if history else (shared[gram] + 1) / (every + 1000)
            total = totals[k].get(history, 0)
            found.append((max(counts[k].get(gram, 0) - DISCOUNT, 0) + DISCOUNT * kinds[k].get(history, 0) * lower
                          ) / total if total else lower)
            if len(gram) < ORDER:  # only longer grams ask for it
                chance[k][gram] = found[k]
        ratios[gram] = math.log(found[1] / found[0])
    for history in totals[0].keys() | totals[1].keys():
        weight = [DISCOUNT * kinds[k][history] / totals[k][history] if history in totals[k] else 1.0 for k in (0, 1)]
        backoffs[history] = math.log(weight[1] / weight[0])
    return ratios, backoffs


def logistic_weights(rows: np.ndarray, labels: np.ndarray, counts: np.ndarray,
                     ridge: float = 0.01) -> tuple[float, float, float]:
    """Weights of a logistic regression with intercept, by Newton's method.
    ``counts`` says how many texts each row stands for."""
    x = np.column_stack([np.ones(len(rows)), np.log(FLOOR + np.maximum(rows, 0))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (p - labels)) + ridge * w * [0, 1, 1]
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.diag([1e-9, ridge, ridge]), slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, w))


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", max_texts: int = 4_000) -> ToxicityModel:
    """A model from the labelled rows of ``docs`` for which ``usable`` holds.

    At most ``max_texts`` labelled rows are read, half of them of each label,
    chosen by a hash of their ids; a fifth of them fits the logistic curve and is not counted. Rows with
    a null id or label are left out. If either label is missing the model
    gives every text a score of nearly 0."""
    marked = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).where(
        F.lit(True) if usable is None else usable)
    marked = marked.select(id_col, F.col(label_col).cast("int").alias("__label"), (
        F.pmod(F.xxhash64(F.lit("fit"), id_col), F.lit(5)) == 0).alias("__fit")).dropDuplicates([id_col])
    totals = {r["__label"]: r["count"] for r in marked.groupBy("__label").count().collect()}
    first, second = (marked.where(F.col("__label") == k).orderBy(F.xxhash64(id_col), id_col).limit(max_texts // 2)
                     for k in (0, 1))
    chosen = first.union(second)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select("__label", "__fit", text_col)

    def make():
        def count(batch):
            words = defaultdict(Counter)
            for label, text in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words[label].update(WORD.findall((text or "").lower()))
            rows = [(k, g, n) for k, w in words.items() for g, n in gram_counts(w).items()]
            return dict(zip(("label", "gram", "n"), zip(*rows, strict=True) if rows else ([], [], []), strict=True))
        return count
    counted = map_batches(texts.where("not __fit"), make, "label int, gram string, n bigint").groupBy("gram").agg(
        *[F.sum(F.when(F.col("label") == k, F.col("n")).otherwise(0)).alias(f"n{k}") for k in (0, 1)]).toPandas()
    counts = {k: {g: n for g, n in zip(counted["gram"], counted[f"n{k}"].tolist(), strict=True) if n} for k in (0, 1)}
    del counted
    if not counts[0] or not counts[1]:
        return ToxicityModel()
    model = ToxicityModel(*map(GramTable, kneser_ney_ratios(counts)))
    del counts
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fit = texts.where("__fit").mapInArrow(_measured(shared), "label int, ratio double, share double").toPandas()
    if fit["label"].nunique() == 2:
        stands_for = fit["label"].map({k: max(1.0, 2 * totals[k] / max_texts) for k in totals})
        model.weights = logistic_weights(fit[["ratio", "share"]].to_numpy(), fit["label"].to_numpy(),
                                         stands_for.to_numpy())
    return model


def _in_turn(model: ToxicityModel, texts: pa.Array, known: dict[str, float]) -> list[tuple[float, float]]:
    """Measures of a batch's texts, of which only a few are split into words at once."""
    return [m for start in range(0, len(texts), TEXTS_AT_ONCE)
            for m in model.measures(texts.slice(start, TEXTS_AT_ONCE).to_pylist(), known)]


def _measured(shared):
    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            found = _in_turn(shared.value, batch.column(2), known)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([x[k] for x in found], pa.float64())
                                              for k in (0, 1))], ["label", "ratio", "share"])
    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a last column ``score_col`` (0 to 1) for each whole text; an
    earlier column of that name is replaced. A text without words has no
    evidence of toxicity and gets the least score. Repeated rows are scored alike."""
    rows = docs.drop(score_col)
    place = rows.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = rows.withColumn(score_col, F.lit(0.0)).schema

    def run(batches):
        known: dict[str, float] = {}
        for batch in batches:
            scores = [shared.value.score(m) for m in _in_turn(shared.value, batch.column(place), known)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             [*batch.schema.names, score_col])
    return rows.mapInArrow(run, schema)
