"""A quality classifier whose every part can be read: a generalised additive model with pairwise interactions.

Each feature of a text has a lookup table over its bins, and so have a few pairs of features.  The tables are learned by
cyclic boosting: feature after feature, a shallow tree is fitted to what is still unexplained and added in small steps.
A score is the sum of the entries that a text's bins select.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.quality_rules import RepetitionRules, _measure
from tablegate.llm.texts import Texts, chunks, with_text

# Labelled rows that a model is fitted to at most; the driver holds their features, about 3 MB.
SAMPLE_ROWS = 20_000

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b".,;:'\"()-",
    "shouts": b"!?",
    "bars": b"|",
    "line_feeds": b"\n",
}


def features(texts: list[bytes]) -> np.ndarray:
    """A row of numbers for each text: its length, its characters, its words and its repetition."""
    found = _measure(texts, RepetitionRules())
    n, chars = np.maximum(found["n_words"], 1), np.maximum(found["word_chars"], 1)
    flat = Texts(texts)
    columns = [np.log1p(found["n_words"]), found["word_chars"] / n, found["n_symbols"] / n, found["n_repeat_words"] / n, found["n_dup_lines"] / n]
    columns += [v for k, v in found.items() if "share" in k]
    for members in _CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        upto = np.concatenate([[0], np.cumsum(table[flat.data])])
        columns.append((upto[flat.end] - upto[flat.start]) / chars)
    start, end, first = flat.words()
    short = np.concatenate([[0], np.cumsum(end - start <= 3)])
    columns.append((short[first[1:]] - short[first[:-1]]) / n)
    return np.stack(columns, axis=1)


@dataclass
class AdditiveModel:
    """``edges`` of each feature's bins, a ``tables`` entry for each feature, and ``pairs`` with tables over two features."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        b = self.bins(x)
        total = np.full(len(x), self.start)
        for f, table in enumerate(self.tables):
            total += table[b[f]]
        for (f, g), table in self.pairs.items():
            total += table[b[f], b[g]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Three leaves over the ordered bins: the best cut, then the best cut of either side.  ``g, h``: sums for each bin."""

    def cut(a: int, b: int) -> tuple[float, int]:
        left_g, left_h = np.cumsum(g[a:b])[:-1], np.cumsum(h[a:b])[:-1]
        if not len(left_g):
            return 0.0, a
        gains = _gain(left_g, left_h) + _gain(g[a:b].sum() - left_g, h[a:b].sum() - left_h) - _gain(g[a:b].sum(), h[a:b].sum())
        k = int(np.argmax(gains))
        return float(gains[k]), a + k + 1

    _, middle = cut(0, len(g))
    _, second = max(cut(0, middle), cut(middle, len(g)))
    out = np.empty(len(g))
    edges = sorted({0, middle, second, len(g)})
    for a, b in zip(edges, edges[1:]):
        out[a:b] = g[a:b].sum() / (h[a:b].sum() + 1.0)
    return out


def _cross(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of both features of a pair into four leaves: its gain, and the leaves' values for each pair of bins."""
    sums = []
    for x in (g, h):
        low = x.cumsum(0).cumsum(1)
        rows, columns = low[:, -1:], low[-1:, :]
        sums.append(np.stack([low, rows - low, columns - low, low[-1, -1] - rows - columns + low]))
    gains = _gain(*sums).sum(0)
    i, j = np.unravel_index(np.argmax(gains), gains.shape)
    leaf = sums[0][:, i, j] / (sums[1][:, i, j] + 1.0)
    below_i, below_j = np.arange(g.shape[0])[:, None] <= i, np.arange(g.shape[1])[None, :] <= j
    values = np.where(below_i, np.where(below_j, leaf[0], leaf[1]), np.where(below_j, leaf[2], leaf[3]))
    return float(gains[i, j] - _gain(g.sum(), h.sum())), values


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 80, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Fits the model to rows ``x`` with labels ``y``; without rows it scores 0.5."""
    if not len(x):
        return AdditiveModel()
    share = np.clip(y.mean(), 0.001, 0.999)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    # Cuts between neighbouring values; rare values beyond the quantiles get bins of their own.
    model.edges = [np.unique(np.quantile(c, [*cuts, 0.98, 0.99, 0.995], method="higher")) for c in x.T]
    b = model.bins(x)
    size = [len(e) + 1 for e in model.edges]
    model.tables = [np.zeros(n) for n in size]
    total = np.full(len(x), model.start)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for f in range(x.shape[1]):
            g, h = rest()
            step = rate * _tree(np.bincount(b[f], g, size[f]), np.bincount(b[f], h, size[f]))
            model.tables[f] += step
            total += step[b[f]]

    def crossed(f: int, k: int) -> tuple[float, np.ndarray]:
        g, h = rest()
        both = b[f] * size[k] + b[k]
        return _cross(*(np.bincount(both, v, size[f] * size[k]).reshape(size[f], size[k]) for v in (g, h)))

    gains = {pair: crossed(*pair)[0] for pair in itertools.combinations(range(x.shape[1]), 2)}
    model.pairs = {pair: np.zeros((size[pair[0]], size[pair[1]])) for pair in sorted(gains, key=gains.get)[-n_pairs:]}
    for _ in range(rounds // 2):
        for (f, k), table in model.pairs.items():
            step = rate * crossed(f, k)[1]
            table += step
            total += step[b[f], b[k]]
    return model


def fit_on(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fits a model to ``labels`` (columns ``doc_id, label``), or to ``most`` of them, taken evenly by a hash of the id.

    Ids that are NULL or have no label or no document are left out; of several labels the smallest counts.
    """
    chosen = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` rows of two numbers, under half a megabyte, go to every executor.
    rows = with_text(docs).join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("double").alias("label"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(list(features(texts)), pa.list_(pa.float64()))], ["label", "x"])

    sample = rows.mapInArrow(measured, "label double, x array<double>").limit(most).toArrow()
    if not sample.num_rows:
        return AdditiveModel()
    x, y = np.array(sample.column("x").to_pylist()), sample.column("label").to_numpy()
    order = np.lexsort((*x.T, y))  # the same model, in whatever order the rows arrive
    return fit(x[order], y[order])


def scored(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every row; NULL texts score as empty ones."""
    docs = with_text(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(features(texts)))], ["doc_id", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
