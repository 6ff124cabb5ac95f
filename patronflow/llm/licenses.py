"""Finds licence notices in documents, whole or edited, by matching statistics.

All templates go into one generalised suffix automaton over their words. A
document's words are then read once: the automaton keeps the longest stretch
ending at the current word that stands in any template. Where such a stretch
can't be extended and has at least ``LONG_MATCH`` words, it is a long match.
Long matches that follow each other both in the document and in a template are
chained, and a chain that covers enough of the template is a notice.

The work per document grows with its length only, and a task holds nothing but
the automaton and one batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import map_rows, read_table, small_batches, terms
from patronflow.llm.license_texts import NOTICES, PHRASES

LONG_MATCH = 4
MOST_BETWEEN = 20
COVERED = 0.8
FOUND = "doc_id long, n_words long, spans array<struct<label: string, start: long, end: long, covered: double>>"


class TemplateAutomaton:
    """Suffix automaton of ``(label, text)`` templates, by words.

    A template of fewer than LONG_MATCH words is a phrase, found only whole.
    Templates without words match nothing; repeated ones are told once.
    """

    def __init__(self, templates: Iterable[tuple[str, str]]):
        unique = dict.fromkeys((label, tuple(terms(text.encode()))) for label, text in templates)
        self.templates = [(label, words) for label, words in unique if words]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        for n, (_, words) in enumerate(self.templates):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extended(last, word)
                self.ends[last].add((n, at))
        # A state's strings also end wherever those of the states linked to it do.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()
        self.phrases = [self._phrases_ending(state) for state in range(len(self.next))]

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly the longest string of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extended(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _phrases_ending(self, state: int) -> list[tuple[int, int]]:
        """``(template, words)`` of the phrases that end every long enough string of ``state``."""
        found = []
        while state > 0:
            found += [(n, at) for n, at in self.ends[state]
                      if at == len(self.templates[n][1]) == self.length[state] < LONG_MATCH]
            state = self.link[state]
        return found

    def statistics(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(end, length, state)`` of the longest stretch ending at each word, where there is one."""
        follow, link, longest = self.next, self.link, self.length
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in follow[state]:
                state = link[state]
                length = longest[state]
            state = follow[state].get(word, 0)
            if state:
                length += 1
                yield end, length, state
            else:
                length = 0

    def scan(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """``(label, start, end, covered share)`` of phrases and notices, in order; places count words."""
        found, matches, before = [], [], (0, 0, 0)
        for here in self.statistics(words):
            end, length, state = here
            if before[1] >= LONG_MATCH and (end, length) != (before[0] + 1, before[1] + 1):
                matches.append(before)
            before = here
            found += [(self.templates[n][0], end - size, end, 1.0) for n, size in self.phrases[state] if size <= length]
        if before[1] >= LONG_MATCH:
            matches.append(before)
        return sorted({*found, *self._chained(matches)})

    def _chained(self, matches: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int, float]]:
        """Chains of matches in the order of a template that cover enough of it."""
        chains: dict[int, tuple[int, int, int, int]] = {}  # template: start, end, end in the template, words covered
        for end, length, state in matches:
            places: dict[int, list[int]] = {}
            for n, at in self.ends[state]:
                places.setdefault(n, []).append(at)
            for n, ats in places.items():
                first, last, reached, covered = chains.get(n, (0, -MOST_BETWEEN - 1, 0, 0))
                later = [at for at in ats if at > reached]
                if later and end - length - last <= MOST_BETWEEN:
                    at = min(later)
                    chains[n] = (first, end, at, covered + min(length, end - last, at - reached))
                else:
                    yield from self._notice(n, chains.get(n))
                    chains[n] = (end - length, end, min(ats), length)
        for n, chain in chains.items():
            yield from self._notice(n, chain)

    def _notice(self, n: int, chain: tuple[int, int, int, int] | None) -> Iterator[tuple[str, int, int, float]]:
        label, words = self.templates[n]
        if chain and chain[3] >= COVERED * len(words):
            yield label, chain[0], chain[1], chain[3] / len(words)


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, spans`` for every document.

    ``spans`` are sorted by label and place; places count words from 0, end
    exclusive, and ``covered`` is the share of the template's words found in
    order. Null, empty and wordless texts have no words and no spans. Repeated
    rows and null ids are kept as they are, other columns are ignored, and an
    empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    automaton = TemplateAutomaton(templates)

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            words = terms(text or b"")
            spans = [dict(zip(("label", "start", "end", "covered"), s, strict=True)) for s in automaton.scan(words)]
            yield doc_id, len(words), spans

    return map_rows(texts, FOUND, rows)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of all documents: counts, first and last place, labels and the best covered share."""
    found = find_licenses(read_table(spark, folder, "documents"), [*PHRASES, *NOTICES])
    phrases = F.filter("spans", lambda s: s["label"].isin([label for label, _ in PHRASES]))
    starts = F.transform(phrases, lambda s: s["start"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )
