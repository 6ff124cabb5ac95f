"""Ranked search for texts: the best documents for each query, by integer BM25-like scores.

Term-at-a-time with a limited set of accumulators. Each task indexes a block of
its documents and answers all queries on it: the rarest term comes first and
gives every document that holds it an accumulator. Once the bounds of the terms
still to come add up to less than the k-th best partial score, no further
document can get among the best, so the remaining terms only update the
documents that have an accumulator. Scores are exact. What a task has found so
far raises the bar for its next blocks.

Queries are read in blocks of ``QUERIES_PER_BLOCK``. Each makes two passes over
the documents, one to count and one to rank, and sends k rows a task and query
through the shuffle. Copies and frequent words cost no more than other rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import map_rows, read_table, small_batches, stored, terms
from patronflow.operators.ranking import top_k_per_group

BEST = 20
QUERIES_PER_BLOCK = 20_000
POSTINGS_AT_ONCE = 1_000_000
RANKED = "query long, doc_id long, score long"
ANSWERS = "item_id long, rank int, doc_id long, score long"
#: Keys of the counts over all documents, beside the numbers of the terms.
DOCUMENTS, TERMS = -1, -2


def weight(documents: int, holding: int) -> int:
    """A term's weight from the number of all documents and of those that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_part(size: int, documents: int, total: int) -> int:
    """How a document's number of terms counts against it: 100 at the mean, 75 at least."""
    return 100 - 25 + 25 * size * documents // total


class Postings:
    """Which of some documents hold which terms, and what each would add to a score before its weight."""

    def __init__(self, found: list[np.ndarray], parts: list[int]):
        place = np.repeat(np.arange(len(found)), [len(f) for f in found])
        pairs, often = np.unique(np.concatenate(found) * len(found) + place, return_counts=True)
        term, self.docs = np.divmod(pairs, len(found))
        self.gains = 1_000_000_000 * often // (1000 * often + 12 * np.array(parts, np.int64)[self.docs])
        ids, starts = np.unique(term, return_index=True)
        self.slices = {t: slice(a, b) for t, a, b in zip(ids.tolist(), starts, [*starts[1:], len(term)], strict=True)}
        self.most = dict(zip(self.slices, np.maximum.reduceat(self.gains, starts).tolist(), strict=True)) if len(ids) else {}
        self.size = len(found)

    def search(self, weights: list[tuple[int, int]], best: int, bar: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``best`` for ``(term, weight)``, rarest first.

        Every document that scores above ``bar`` and is among the best here is returned with its exact score.
        """
        held = [(t, w, w * self.most[t]) for t, w in weights if t in self.slices]
        left = sum(bound for _, _, bound in held)
        scores, open_to_all = np.zeros(self.size, np.int64), True
        for term, w, bound in held:
            at = self.slices[term]
            docs, gains = self.docs[at], self.gains[at]
            if open_to_all:
                started = np.count_nonzero(scores)
                kth = int(np.partition(scores, -best)[-best]) if started >= best else 0
                open_to_all = left >= max(kth, bar)
            if not open_to_all:
                kept = scores[docs] > 0
                docs, gains = docs[kept], gains[kept]
            scores[docs] += w * gains
            left -= bound
        docs = np.flatnonzero(scores >= max(bar, 1))
        if len(docs) > best:
            docs = docs[scores[docs] >= np.partition(scores[docs], -best)[-best]]
        return docs, scores[docs]


class Searcher:
    """Answers queries on one task's documents, a block at a time; all state is the current block and the best so far."""

    def __init__(self, known: dict[bytes, int], queries: list[tuple[int, list[tuple[int, int]]]], documents: int,
                 total: int, best: int):
        self.known, self.queries, self.best = known, queries, best
        self.documents, self.total = documents, total
        self.held: dict[int, list[tuple[int, int | None]]] = {}
        self._empty()

    def _empty(self) -> None:
        self.ids: list[int | None] = []
        self.found: list[np.ndarray] = []
        self.parts: list[int] = []
        self.postings = 0

    def add(self, batch: dict[str, list]) -> tuple[()]:
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            words = terms(text or b"")
            held = np.array([n for w in words if (n := self.known.get(w)) is not None], np.int64)
            if len(held):
                self.ids.append(doc_id)
                self.found.append(held)
                self.parts.append(length_part(len(words), self.documents, self.total))
                self.postings += len(held)
            if self.postings >= POSTINGS_AT_ONCE:
                self._search()
        return ()

    def _search(self) -> None:
        postings = Postings(self.found, self.parts)
        order = np.array([np.iinfo(np.int64).max if i is None else i for i in self.ids])
        for query, weights in self.queries:
            before = self.held.get(query, [])
            docs, scores = postings.search(weights, self.best, before[-1][0] if len(before) == self.best else 0)
            top = np.lexsort((order[docs], -scores))[: self.best]
            now = [(int(scores[i]), self.ids[docs[i]]) for i in top]
            if now:
                self.held[query] = sorted(before + now, key=lambda x: (-x[0], x[1] is None, x[1]))[: self.best]
        self._empty()

    def results(self) -> Iterator[tuple[int, int | None, int]]:
        if self.ids:
            self._search()
        for query, held in self.held.items():
            yield from ((query, doc_id, score) for score, doc_id in held)


def _statistics(texts: DataFrame, known: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each known term, how many have terms, and how many terms all have together."""
    seen: Counter = Counter()

    def rows(batch: dict[str, list]) -> tuple[()]:
        for text in batch["text"]:
            if words := terms(text or b""):
                seen.update([DOCUMENTS, *(known[w] for w in known.keys() & set(words))])
                seen[TERMS] += len(words)
        return ()

    sums = map_rows(texts, "key long, n long", rows, seen.items).groupBy("key").agg(F.sum("n").alias("n"))
    return {r.key: r.n for r in sums.collect()}


def _ranked(texts: DataFrame, block: list[tuple[int, list[bytes]]], best: int) -> DataFrame:
    """``query, doc_id, score``: each task's best documents for each query of a block."""
    known: dict[bytes, int] = {}
    for _, words in block:
        for word in words:
            known.setdefault(word, len(known))
    holding = _statistics(texts, known)
    documents, total = holding.get(DOCUMENTS, 0), holding.get(TERMS, 0)
    weights = {n: weight(documents, h) for n, h in holding.items() if n >= 0}
    queries = [
        (query, sorted(((n, often * weights[n]) for w, often in Counter(words).items() if (n := known[w]) in weights),
                       key=lambda x: (holding[x[0]], x[0])))
        for query, words in block
    ]
    searcher = Searcher(known, queries, documents, total, best)
    return map_rows(texts, RANKED, searcher.add, searcher.results)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for each row of ``queries`` (``item_id, text``).

    Only documents that share a term with the query are ranked, so a query may
    have fewer, and one with a null or wordless text has none. Equal scores
    rank by ``doc_id``, nulls last. Repeated queries are answered once for each
    row, and repeated documents rank one after the other. Other columns are
    ignored, and empty tables give an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = queries.select(F.col("item_id").cast("long"), F.col("text").cast("binary")).toLocalIterator()
    found, first = spark.createDataFrame([], ANSWERS), 0
    while block := list(islice(asked, QUERIES_PER_BLOCK)):
        numbers = range(first, first + len(block))
        first += len(block)
        names = spark.createDataFrame(list(zip(numbers, [r.item_id for r in block], strict=True)), "query long, item_id long")
        ranked = _ranked(texts, [(n, terms(bytes(r.text or b""))) for n, r in zip(numbers, block, strict=True)], best)
        top = top_k_per_group(ranked, ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], best)
        found = found.union(stored(top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "ranked"))
    return found


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
