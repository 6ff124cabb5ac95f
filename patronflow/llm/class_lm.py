"""A class-based language model in the manner of Brown et al., learned and applied with Spark.

Each word belongs to a class. A text's probability is the product, over its
words, of the chance that the word's class follows the class before it and
the chance that the class yields the word.

Classes come from exchange clustering: types are moved, one at a time, to the
class that raises the likelihood of the type pairs counted in the corpus. The
``CORE`` most frequent words are types of their own; all other words first
share a type with the words that end alike. Each of the ``FREQUENT`` most
frequent words then joins the class that fits its own neighbours best, counted
over the whole corpus. Rarer words, and unseen ones, keep the class of their
ending.

Type pairs and the neighbours of frequent words fit in small tables whatever
the corpus's size. Word counts don't: those of the frequent words travel with
the tasks, and all rarer words are looked up with an equality join.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import counted, fold, map_rows, read_table, small_batches, stored

FOLDS = 10
CLASSES = 64
CORE = 511
ENDINGS = 512
TYPES = 1 + CORE + ENDINGS
FREQUENT = 65_536
ADDED = 0.1
SWEEPS = 8
ROWS_AT_ONCE = 100_000
REMEMBERED = 500_000
PARTS = "doc_id long, row long, word binary, tokens long, known long, log_count double, log_class double"


def ending_type(word: bytes) -> int:
    """The type shared by the words outside the core that end in the same three bytes."""
    return 1 + CORE + zlib.crc32(word[-3:]) % ENDINGS


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each type, from counts of type pairs; type 0, the end of a text, keeps class 0 to itself."""
    size = len(pairs)
    of = np.zeros(size, np.int64)
    order = np.argsort(-pairs[1:].sum(1), kind="stable") + 1
    of[order] = 1 + np.arange(size - 1) % (classes - 1)
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(sweeps):
        moved = 0
        for t in order:
            own, self_pairs = of[t], pairs[t, t]
            after = np.bincount(of, pairs[t], classes)
            before = np.bincount(of, pairs[:, t], classes)
            after[own] -= self_pairs
            before[own] -= self_pairs
            if not after.any() and not before.any():
                continue
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= self_pairs
            rows, cols = f(table + after) - f(table), f(table + before[:, None]) - f(table)
            corner = table.diagonal()
            gain = rows.sum(1) + cols.sum(0) - rows.diagonal() - cols.diagonal()
            gain += f(corner + after + before + self_pairs) - f(corner)
            for total, more in ((table.sum(1), after), (table.sum(0), before)):
                gain -= f(total + more.sum() + self_pairs) - f(total)
            gain[0] = -np.inf
            best = int(np.argmax(gain))
            best = own if gain[best] <= gain[own] + 1e-9 else best
            of[t], moved = best, moved + (best != own)
            table[best] += after
            table[:, best] += before
            table[best, best] += self_pairs
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """Log10 chances of class pairs and class totals, and the frequent words' counts and classes."""

    counts: DataFrame
    tokens: int
    distinct: int
    ends: int
    class_of: np.ndarray
    log_pairs: np.ndarray
    log_totals: np.ndarray
    place: dict[bytes, int]
    place_class: np.ndarray
    place_count: np.ndarray


def _words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


class Remembered(dict):
    """Numbers that a function gives to words, each computed once until REMEMBERED words are held."""

    def __init__(self, number_of: Callable[[bytes], int]):
        self.number_of = number_of

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = number = self.number_of(word)
        return number

    def all(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _types(core: dict[bytes, int]) -> Remembered:
    return Remembered(lambda word: core.get(word) or ending_type(word))


def _codes(place: dict[bytes, int], place_class: np.ndarray, class_of: np.ndarray) -> Remembered:
    """For each word its place among the frequent ones, from 1, or 0, times CLASSES, plus its class."""
    def code(word: bytes) -> int:
        at = place.get(word, -1)
        return (at + 1) * CLASSES + int(class_of[ending_type(word)] if at < 0 else place_class[at])

    return Remembered(code)


def _placed(codes: Remembered, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word among the frequent ones, or -1, and its class."""
    at, classes = np.divmod(codes.all(words), CLASSES)
    return at - 1, classes


def _tallied(texts: DataFrame, size: int, keys: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """``(key, n)``: how often each number below ``size`` occurs; a task holds one table of that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(size, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(seen, keys(_words(text.as_py())), 1)
        found = np.flatnonzero(seen).astype(np.int32)
        for part in np.split(found, range(ROWS_AT_ONCE, len(found), ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part])], names=["key", "n"])

    return texts.mapInArrow(run, "key int, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _table(counts: DataFrame, size: int) -> np.ndarray:
    """Tallied pairs of numbers below ``size`` as a square table."""
    found, table = counts.toPandas(), np.zeros(size * size)
    table[found.key.to_numpy(int)] = found.n
    return table.reshape(size, size)


def joined_by_neighbours(neighbours: DataFrame, log_pairs: np.ndarray, log_totals: np.ndarray) -> DataFrame:
    """``(place, class)``: the class in which each word's neighbours are likeliest.

    ``neighbours`` tallies ``place * 2 * CLASSES`` plus the class before, or
    CLASSES plus the class after.
    """
    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for place, met in zip(batch["place"], batch["met"], strict=True):
            seen = np.zeros(2 * CLASSES)
            seen[[m["side"] for m in met]] = [m["n"] for m in met]
            before, after = seen[:CLASSES], seen[CLASSES:]
            fit = before @ log_pairs + log_pairs @ after - before.sum() * log_totals
            fit[0] = -np.inf  # the end of a text is alone in its class
            yield place, int(np.argmax(fit))

    side = F.struct((F.col("key") % (2 * CLASSES)).alias("side"), "n")
    met = neighbours.groupBy(F.floor(F.col("key") / (2 * CLASSES)).alias("place")).agg(F.collect_list(side).alias("met"))
    return map_rows(met, "place int, class int", rows)


def most_frequent(counts: DataFrame, most: int = FREQUENT) -> list[Row]:
    """The rows of ``counts`` above a count that at most ``most`` words exceed, the most frequent first.

    Words are first counted by steps of their counts' logarithm, a few hundred
    rows, so that no task sends words which don't belong to the result.
    """
    step = F.floor(F.log2("n") * 16)
    room, lowest = most, None
    for r in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        room -= r.words
        if room < 0:
            break
        lowest = r.step
    found = [] if lowest is None else counts.where(step >= lowest).collect()
    return sorted(found, key=lambda r: (-r.n, bytes(r.key)))


def train(docs: DataFrame, text_col: str = "text") -> ClassModel:
    """Count words and type pairs over all of ``docs`` and cluster the types."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = stored(counted(texts, lambda b: (w for t in b["text"] for w in _words(t)), "binary"), "words")
    top = most_frequent(counts)
    core = {bytes(r.key): 1 + i for i, r in enumerate(top[:CORE])}

    types = _types(core)

    def type_pairs(words: list[bytes]) -> np.ndarray:
        line = np.pad(types.all(words), 1)
        return line[:-1] * TYPES + line[1:]

    table = _table(_tallied(texts, TYPES * TYPES, type_pairs), TYPES)
    per_type = counted(counts, lambda b: types.all(b["key"]).tolist(), "int").collect()
    words_of = np.zeros(TYPES)
    words_of[[r.key for r in per_type]] = [r.n for r in per_type]
    class_of = exchange(table)
    place = {bytes(r.key): i for i, r in enumerate(top)}
    place_class = class_of[_types(core).all(list(place))]
    member = np.eye(CLASSES)[class_of]
    log_pairs, log_totals = _chances(member.T @ table @ member, np.bincount(class_of, words_of, CLASSES))

    if len(top) > CORE:
        first, first_class = _codes(place, place_class, class_of), place_class
        place_class = place_class.copy()

        def neighbours(words: list[bytes]) -> np.ndarray:
            at, line = _placed(first, words)
            line, own = np.pad(line, 1), np.flatnonzero(at >= CORE)
            key = at[own] * 2 * CLASSES
            return np.concatenate([key + line[own], key + CLASSES + line[own + 2]])

        met = _tallied(texts, len(top) * 2 * CLASSES, neighbours)
        for r in joined_by_neighbours(met, log_pairs, log_totals).collect():  # FREQUENT rows at most
            place_class[r["place"]] = r["class"]
        final = _codes(place, place_class, class_of)

        def class_pairs(words: list[bytes]) -> np.ndarray:
            line = np.pad(_placed(final, words)[1], 1)
            return line[:-1] * CLASSES + line[1:]

        distinct = np.bincount(class_of, words_of, CLASSES)
        distinct += np.bincount(place_class, minlength=CLASSES) - np.bincount(first_class, minlength=CLASSES)
        log_pairs, log_totals = _chances(_table(_tallied(texts, CLASSES * CLASSES, class_pairs), CLASSES), distinct)
    ends = int(table[:, 0].sum())
    return ClassModel(
        counts=counts, tokens=int(table.sum()), distinct=int(words_of.sum()) + (ends > 0), ends=ends, class_of=class_of,
        log_pairs=log_pairs, log_totals=log_totals, place=place, place_class=place_class,
        place_count=np.log10(np.array([r.n for r in top], float) + ADDED),
    )


def _chances(follow: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log10 chances of each class after each other, and log10 totals, from class pairs and distinct words per class."""
    totals = follow.sum(0)
    share = (totals + 1) / (totals.sum() + CLASSES)
    log_totals = np.log10(totals + ADDED * (distinct + 1))
    log_totals[0] = np.log10(totals[0] + ADDED)  # the end is all that its class yields
    return np.log10((follow + share) / (follow.sum(1, keepdims=True) + 1)), log_totals


def score(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` per row, scores as log10 probabilities.

    ``base_score`` is that of single words, smoothed by adding ADDED to every
    count. A null, empty or blank text is scored by its end alone. Repeated
    rows are scored once each, a null ``doc_id`` is passed on, other columns
    are ignored and an empty table gives an empty result. ``docs`` must be
    stored, so that a repeated task numbers its rows alike.
    """
    small_batches(docs.sparkSession)
    codes, place_count = _codes(model.place, model.place_class, model.class_of), model.place_count
    log_pairs, log_totals = model.log_pairs, model.log_totals
    end_count, seen_end = float(np.log10(model.ends + ADDED)), int(model.ends > 0)

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"], strict=True):
            words = _words(text)
            at, classes = _placed(codes, words)
            classes, known = np.pad(classes, 1), at[at >= 0]  # an end on either side
            others = [words[i] for i in np.flatnonzero(at < 0)]
            by_class = log_pairs[classes[:-1], classes[1:]].sum() - log_totals[classes[1:]].sum()
            # A blank keeps this row's key apart from all words.
            yield (doc_id, row, b" %d" % row, len(words) + 1, len(known) + seen_end,
                   float(place_count[known].sum()) + end_count, float(by_class))
            for w in others:
                yield doc_id, row, w, 0, 0, 0.0, 0.0

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
        F.col(text_col).cast("binary").alias("text"),
    )
    added = F.when(F.col("tokens") > 0, F.lit(0.0)).otherwise(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED)))
    rarest = model.counts.select(F.col("key").alias("word"), "n")
    sums = (
        map_rows(texts, PARTS, rows).join(rarest, "word", "left")
        .groupBy("doc_id", "row").agg(
            F.sum("tokens").alias("n_tokens"), (F.sum("known") + F.count("n")).alias("n_known"),
            F.sum(F.col("log_count") + added).alias("log_count"), F.sum("log_class").alias("log_class"))
    )
    total = float(np.log10(model.tokens + ADDED * (model.distinct + 1)))
    return sums.select(
        "doc_id", "n_tokens", "n_known", (F.col("log_count") - F.col("n_tokens") * total).alias("base_score"),
        (F.col("log_count") + F.col("log_class")).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(fold(F.col("doc_id"), FOLDS) != 0))
    return score(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
