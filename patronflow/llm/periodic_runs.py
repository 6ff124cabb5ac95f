"""Finds stretches of words that repeat with a period, and collapses them to one copy.

A run is a stretch of at least ``LEAST_WORDS`` words and two periods that no
neighbouring word extends. For each period p, places 0, p, 2p, ... form a
grid; every run of period p holds two neighbouring grid places with equal
words. How far the words after (and before) two places agree is answered in
constant time, so all grids together cost n log n for a text of n words.

The answers come from a difference cover: for any two places, a few steps
ahead both lie in a sparse sample. Only the suffixes at sampled places are
sorted. Words up to the sampled places are compared one by one; from there on
the smallest common prefix between the two in the sorted sample tells the rest.

Documents of a batch are laid end to end with separators, so that numpy works
on many short texts at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronflow.llm.common import map_rows, small_batches

LEAST_WORDS = 12
WORDS_AT_ONCE = 200_000
PAIRS_AT_ONCE = 2_000_000
#: Every difference modulo PERIOD is one between two members of COVER.
PERIOD, COVER = 31, (1, 5, 11, 24, 25, 27)
FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _ahead() -> np.ndarray:
    """For two residues, the fewest steps after which both places are sampled."""
    sampled = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
    steps = np.arange(PERIOD)
    both = sampled[(steps[:, None, None] + steps[:, None]) % PERIOD] & sampled[(steps[:, None, None] + steps) % PERIOD]
    return both.argmax(0)


AHEAD = _ahead()


class CommonPrefixes:
    """How many equal words follow two places of a sequence of word numbers; its last number must be unique."""

    def __init__(self, words: np.ndarray):
        self.words, self.n = words, len(words)
        places = np.flatnonzero(np.isin(np.arange(self.n) % PERIOD, COVER))
        self.number = np.full(self.n + PERIOD, -1)  # of a place among the sampled ones, in text order
        self.number[places] = np.arange(len(places))
        names = self._sorted(places)
        self.rank = names[-1]
        order = np.argsort(self.rank)
        self.lowest = [self._neighbours(places, order, names)]
        while (width := 1 << len(self.lowest)) <= len(places) - 1:
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[: -width // 2], last[width // 2 :]))

    def _sorted(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first PERIOD words, then by twice as many, until all differ."""
        padded = np.concatenate([self.words + 1, np.zeros(PERIOD, np.int64)])
        rank = np.zeros(len(places), np.int64)
        bits = int(padded.max()).bit_length()
        at_once = max(1, (63 - len(places).bit_length()) // bits)  # words that fit into one number beside the rank
        for first in range(0, PERIOD, at_once):
            for step in range(first, min(first + at_once, PERIOD)):
                rank = (rank << bits) + padded[places + step]
            rank = np.unique(rank, return_inverse=True)[1]
        names, reach = [rank], PERIOD
        while len(places) and rank.max() + 1 < len(places):
            after = self._after(places, reach)
            later = np.where(after < 0, 0, rank[after] + 1)
            rank = np.unique(rank * (len(places) + 1) + later, return_inverse=True)[1]
            names.append(rank)
            reach *= 2
        return names

    def _after(self, places: np.ndarray, reach: int) -> np.ndarray:
        """The sampled place ``reach`` words after each, a multiple of PERIOD; -1 beyond the end."""
        return self.number[np.minimum(places + reach, self.n)]

    def _neighbours(self, places: np.ndarray, order: np.ndarray, names: list[np.ndarray]) -> np.ndarray:
        """Common prefixes of neighbours in the sorted sample."""
        a, b = places[order[:-1]], places[order[1:]]
        start = a.copy()
        for level in range(len(names) - 1, -1, -1):
            x, y = self.number[np.minimum(a, self.n)], self.number[np.minimum(b, self.n)]
            same = (x >= 0) & (y >= 0) & (names[level][x] == names[level][y])
            a, b = a + same * (PERIOD << level), b + same * (PERIOD << level)
        return a - start + self._compared(a, b, np.full(len(a), PERIOD))

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words after ``a`` and ``b``, counted one by one up to ``most``."""
        equal = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            x, y = a[left] + equal[left], b[left] + equal[left]
            same = (x < self.n) & (y < self.n)
            same[same] = self.words[x[same]] == self.words[y[same]]
            left = left[same]
            equal[left] += 1
            left = left[equal[left] < most[left]]
        return equal

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from places ``a`` and ``b`` on; both differ and lie within the sequence."""
        steps = AHEAD[a % PERIOD, b % PERIOD]
        equal = self._compared(a, b, steps)
        on = np.flatnonzero((equal == steps) & (np.maximum(a, b) + steps < self.n))
        x, y = self.rank[self.number[a[on] + steps[on]]], self.rank[self.number[b[on] + steps[on]]]
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in range(len(self.lowest)):
            at = np.flatnonzero(level == k)
            table = self.lowest[k]
            equal[on[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return equal


def grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, place, period)`` of every grid place with a successor, for all periods that can recur in each text."""
    text = np.repeat(np.arange(len(sizes)), sizes // 2)
    period = np.arange(len(text)) - np.repeat(np.cumsum(sizes // 2) - sizes // 2, sizes // 2) + 1
    many = (sizes[text] - 1) // period
    upto = np.cumsum(many)
    first = 0
    while first < len(text):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + PAIRS_AT_ONCE, "right")))
        some = many[first:last]
        step = np.arange(some.sum()) - np.repeat(np.cumsum(some) - some, some)
        p = np.repeat(period[first:last], some)
        t = np.repeat(text[first:last], some)
        yield t, starts[t] + step * p, p
        first = last


def find_runs(texts: list[np.ndarray], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """For each sequence of word numbers from 0, its runs as rows of start, length, period, by start and period."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    high = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    words = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    words[np.concatenate([starts - 1, [len(words) - 1]])] = np.arange(high, high + len(texts) + 1)
    for t, s in zip(texts, starts, strict=True):
        words[s : s + len(t)] = t
    after = before = None
    found = []
    for text, place, period in grid(starts, sizes):
        same = np.flatnonzero(words[place] == words[place + period])
        text, place, period = text[same], place[same], period[same]
        if not len(same):
            continue
        if after is None:
            after, before = CommonPrefixes(words), CommonPrefixes(words[::-1].copy())
        end = place + period + after.common(place, place + period)
        start = place - before.common(len(words) - place, len(words) - place - period)
        long = end - start >= np.maximum(2 * period, least)
        found.append(np.stack([text, start - starts[text], end - start, period])[:, long])
    if not found:
        return [np.empty((0, 3), np.int64) for _ in texts]
    runs = np.concatenate(found, 1)
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    # The same stretch also recurs with every multiple of its period: keep the smallest.
    runs = runs[:, np.concatenate([[True], (np.diff(runs[:3]) != 0).any(0)])] if runs.shape[1] else runs
    runs = runs[:, np.lexsort(runs[[3, 1, 0]])]
    return [r.T for r in np.split(runs[1:], np.searchsorted(runs[0], np.arange(1, len(texts))), axis=1)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, less those that repeat an earlier period of a run."""
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(w for w, depth in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not depth)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every document; words are what white space parts.

    ``runs`` holds ``start, length, period`` by start and period, in words from
    0, and ``collapsed`` the text with one period left of each run. Null, empty
    and blank texts have no words, no runs and an empty ``collapsed``. Repeated
    rows and null ids are kept, other columns ignored; an empty table gives an
    empty result.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))

    def results(ids: list, split: list[list[bytes]]) -> Iterator[tuple]:
        numbers: defaultdict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in split]
        for doc_id, words, runs in zip(ids, split, find_runs(coded), strict=True):
            rows = [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs.tolist()]
            yield doc_id, len(words), rows, (collapsed(words, runs) if rows else b" ".join(words)).decode()

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        ids, split, size = [], [], 0
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            words = (text or b"").split()
            if split and size + len(words) > WORDS_AT_ONCE:
                yield from results(ids, split)
                ids, split, size = [], [], 0
            ids.append(doc_id)
            split.append(words)
            size += len(words)
        if ids:
            yield from results(ids, split)

    return map_rows(texts, FOUND, rows)
