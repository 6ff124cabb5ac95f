"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence scores by a logistic model over its words. A document is toxic if
any of its sentences is, so the model is trained on document labels through
the noisy-or of their sentences, ``1 - prod(1 - sentence score)``, and the
sentences that make a document toxic can then be pointed out.

Every sentence has some small score, and enough of those would make any long
text toxic. So the noisy-or is taken over the sentences above ``DOUBTFUL`` and
the highest of the others, however many those are, in training as in scoring.

Only fitting uses a sample, of at most ``SAMPLE`` labelled documents of either
label; scoring reads every document whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import fold, map_rows, read_table, small_batches

SAMPLE = 1_500
FOLDS = 5
MIN_DOCS = 3
STEPS = 120
RATE = 0.3
DECAY = 1e-4
PRIOR = -7.0
OFFENDING = 0.5
DOUBTFUL = 0.1
IN_DOUBT = float(np.log(DOUBTFUL / (1 - DOUBTFUL)))
SENTENCES = re.compile(r"[^.!?\n]+")
WORDS = re.compile(r"[^\W_]+")


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words."""

    bias: float
    weights: dict[str, float]

    def document(self, text: str) -> tuple[float, list[tuple[int, int]]]:
        """The score of a text and the places of its offending sentences."""
        clean, calm = 0.0, float(np.log1p(np.exp(self.bias)))  # calm: what a text without known words has
        offending = []
        low = text.lower()
        low = low if len(low) == len(text) else text  # places must stay those of the text
        if self.weights.keys().isdisjoint(WORDS.findall(low)):
            return -float(np.expm1(-calm)), []
        for m in SENTENCES.finditer(low):
            known = self.weights.keys() & set(WORDS.findall(m[0]))
            if not known:
                continue
            odds = self.bias + sum(self.weights[w] for w in sorted(known))
            part = float(np.logaddexp(0, odds))
            if odds > IN_DOUBT:
                clean += part
            else:
                calm = max(calm, part)
            if odds > np.log(OFFENDING / (1 - OFFENDING)):
                offending.append(m.span())
        return -float(np.expm1(-clean - calm)), offending


def combined(odds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How much of each sentence its document's noisy-or takes in: all of those in doubt, and the highest of the others.

    Equal ones share, so that before any word has a weight all sentences teach alike.
    """
    taken = (odds > IN_DOUBT).astype(float)
    others = np.where(taken > 0, -np.inf, odds)
    highest = np.maximum.reduceat(others, np.flatnonzero(np.diff(owner, prepend=-1)))  # sentences lie together by document
    top = np.flatnonzero((others == highest[owner]) & (taken == 0))
    taken[top] = 1 / np.bincount(owner[top], minlength=len(highest))[owner[top]]
    return taken


def fit(texts: list[str], labels: list[int]) -> SentenceModel:
    """Train on documents with both labels; without them the score is the constant prior."""
    if len(set(labels)) < 2:
        return SentenceModel(PRIOR, {})
    # Every text counts as having a sentence without known words, as in scoring.
    docs = [[set(), *(set(WORDS.findall(s)) for s in SENTENCES.findall(t.lower()))] for t in texts]
    seen = Counter(w for d in docs for w in set().union(*d))
    vocabulary = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= MIN_DOCS))}
    sentence, word, owner = [], [], []
    for d, parts in enumerate(docs):
        for s in parts:
            known = [vocabulary[w] for w in s if w in vocabulary]
            sentence += [len(owner)] * len(known)
            word += known
            owner.append(d)
    sentence, word, owner = (np.array(x, np.int32) for x in (sentence, word, owner))
    y = np.array(labels, float)
    share = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))  # both labels weigh the same
    weights, bias = np.zeros(len(vocabulary)), PRIOR
    mean, square = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, STEPS + 1):
        odds = bias + np.bincount(sentence, weights[word], len(owner))
        counts = combined(odds, owner)
        clean = np.bincount(owner, counts * np.logaddexp(0, odds), len(y))  # minus the log chance of no toxic sentence
        toxic = np.maximum(-np.expm1(-clean), 1e-12)
        by_doc = share * (np.where(y > 0, 1 - 1 / toxic, 1.0))  # slope of the loss in ``clean``
        by_sentence = counts * by_doc[owner] / (1 + np.exp(-np.clip(odds, -50, 50)))
        slope = np.append(np.bincount(word, by_sentence[sentence], len(weights)), by_sentence.sum())
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        move = RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-5)
        weights = weights - move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - RATE * DECAY / (np.sqrt(square[:-1]) + 1e-5), 0)
        bias = min(bias - float(move[-1]), PRIOR / 2)
    return SentenceModel(bias, {w: float(weights[i]) for w, i in vocabulary.items() if abs(weights[i]) > 0.05})


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample: int = SAMPLE) -> SentenceModel:
    """Fit on up to ``sample`` documents of either label, those whose ids hash lowest, repeated texts once."""
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", F.col(label_col).alias("label"))
    rank = F.xxhash64("doc_id")
    parts = [known.where(F.col("label") == v).orderBy(rank, "doc_id").limit(sample) for v in (0, 1)]
    chosen = parts[0].union(parts[1])
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # at most twice ``sample`` ids
        .select("text", "label").distinct().orderBy("label", F.xxhash64("text")).toLocalIterator()
    )
    pairs = [(r.text, r.label) for r in rows]
    return fit([t for t, _ in pairs], [v for _, v in pairs])


def score(docs: DataFrame, model: SentenceModel, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The kept columns (all by default) in ``row``, with ``score`` and the ``offending`` sentences' places.

    One output row per input row. Null and empty texts score as texts
    without known words; places are code points, end exclusive.
    """
    small_batches(docs.sparkSession)
    keep = docs.columns if keep is None else keep
    packed = docs.select(F.struct(*keep).alias("row"), F.col(text_col).alias("text"))
    schema = f"row {packed.schema['row'].dataType.simpleString()}, score double, offending array<struct<start: int, end: int>>"

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for row, text in zip(batch["row"], batch["text"], strict=True):
            value, places = model.document(text or "")
            yield row, value, [{"start": a, "end": b} for a, b in places]

    return map_rows(packed, schema, rows)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of four of five folds."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = train(docs, labels.where(fold(F.col("doc_id"), FOLDS) != 0))
    return score(docs, model, keep=["doc_id"]).select(
        "row.doc_id",
        (fold(F.col("row.doc_id"), FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(F.transform("offending", lambda s: F.concat_ws(":", s["start"], s["end"])), ",").alias("offending"),
    )
