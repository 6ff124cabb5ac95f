"""Text quality by a generalised additive model with pairwise interactions.

Each document is described by a few numbers: its size, its mix of characters
and how much it repeats itself. The model adds one looked-up value per number
and one per pair of chosen numbers. The tables are learned by boosting: shallow
trees on one feature at a time, in turns, each correcting what the others
leave; then the pairs that explain most of the rest are boosted likewise.

Only fitting uses a sample, of at most ``SAMPLE`` labelled documents; every
document is described whole and scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations, pairwise
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import fold, read_table, stored

SAMPLE = 40_000
FOLDS = 5
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
SMOOTH = 2.0
LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
FEATURES = [
    "log_words", "word_length", "upper_share", "digit_share", "symbol_share", "mark_share",
    "repeat_share", "distinct_share", "line_words", "repeated_lines", "capital_starts", "sentence_share",
]


def describe(text: bytes | None) -> tuple[float, ...]:
    """FEATURES of a UTF-8 text; those of an empty text are all 0."""
    text = text or b""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    size, n = len(text), len(words)
    solid = size - text.count(b" ") - text.count(b"\n")
    lines = [x for x in text.split(b"\n") if x.strip()]
    upper = size - len(text.translate(None, bytes(range(65, 91))))
    digits = size - len(text.translate(None, b"0123456789"))
    marks = size - len(text.translate(None, b".,;:'\"!?-()"))
    letters = size - len(text.translate(None, LETTERS))
    return (
        float(np.log(n)), solid / n, upper / solid, digits / solid, max(0, solid - letters - digits - marks) / solid,
        marks / solid, sum(map(eq, words, words[1:])) / n, len(set(words)) / n**0.8, n / len(lines),
        1 - len(set(lines)) / len(lines), sum(65 <= x.lstrip()[0] <= 90 or x.lstrip()[0] > 127 for x in lines) / len(lines),
        text.count(b". ") / n,
    )


def with_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and an array ``features`` for every row."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(describe(t)) for t in texts])

    return docs.select(F.col(id_col).alias("doc_id"), described(F.col(text_col).cast("binary")).alias("features"))


@dataclass
class AdditiveModel:
    """Bin edges and tables of added log-odds per feature and per pair of features."""

    bias: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.bias)
        for k, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        if self.pairs:
            coarse = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(self.pair_edges)]
            for (a, b), table in self.pairs.items():
                total += table[coarse[a], coarse[b]]
        return total

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(x), -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Values per bin of a tree that splits ordered bins where it lowers the loss most."""
    s, w = slope.cumsum(), weight.cumsum()
    flat = s[-1] / (w[-1] + SMOOTH)
    if depth and len(slope) > 1:
        left, right = s[:-1] ** 2 / (w[:-1] + SMOOTH), (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + SMOOTH)
        cut = int(np.argmax(left + right)) + 1
        if left[cut - 1] + right[cut - 1] > s[-1] * flat + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), flat)


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost the tables; without both labels the score is the labels' smoothed share."""
    model = AdditiveModel(bias=float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))))
    if len(np.unique(y)) < 2:
        return model
    n = x.shape[1]
    model.edges = [_edges(x[:, k], BINS) for k in range(n)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    fine = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(model.edges)]
    odds = np.full(len(y), model.bias)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(ROUNDS):
        for k in range(n):
            step = RATE * _tree(*slopes(fine[k], len(model.tables[k])))
            model.tables[k] += step
            odds += step[fine[k]]

    model.pair_edges = [_edges(x[:, k], PAIR_BINS) for k in range(n)]
    coarse = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(model.pair_edges)]
    shape = {(a, b): (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1) for a, b in combinations(range(n), 2)}
    cells = {(a, b): coarse[a] * size[1] + coarse[b] for (a, b), size in shape.items()}

    def gain(pair: tuple[int, int]) -> float:
        s, w = slopes(cells[pair], shape[pair][0] * shape[pair][1])
        return float((s**2 / (w + SMOOTH)).sum())

    for pair in sorted(shape, key=gain, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(shape[pair])
    for _ in range(ROUNDS // 3):
        for pair, table in model.pairs.items():
            s, w = (v.reshape(shape[pair]) for v in slopes(cells[pair], table.size))
            # A split of one feature, then a tree on the other on either side of it.
            along = _tree(s.sum(1), w.sum(1), 1)
            turn = [0, *(i + 1 for i, (p, q) in enumerate(pairwise(along)) if p != q), len(along)]
            step = np.concatenate([
                np.tile(_tree(s[i:j].sum(0), w[i:j].sum(0), 1), (j - i, 1)) for i, j in pairwise(turn)])
            table += RATE * step
            odds += RATE * step.ravel()[cells[pair]]
    return model


def train(features: DataFrame, labels: DataFrame, label_col: str = "quality", sample: int = SAMPLE) -> AdditiveModel:
    """Fit on up to ``sample`` labelled rows of :func:`with_features`, those whose ids hash lowest."""
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label"))
    rows = (
        features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("features", "label")
        .limit(sample).toPandas()
    )
    if rows.empty:
        return AdditiveModel()
    return fit(np.stack(rows.features.to_numpy()), rows.label.to_numpy(float))


def score(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``features`` with ``score``, 0 to 1; null and empty texts are scored by their features of 0."""

    @F.pandas_udf("double")
    def predicted(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in rows:
            yield pd.Series(model.predict(np.stack(x.to_numpy())))

    return features.withColumn("score", predicted("features"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents of four of five folds."""
    features = stored(with_features(read_table(spark, folder, "documents")), "features")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), FOLDS) != 0)
    return score(features, train(features, labels)).select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
