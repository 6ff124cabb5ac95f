"""Finds passages of benchmark items in documents, allowing for small edits.

An item may differ from a passage by an edit distance of up to
``ERROR_SHARE`` of its length. Cut into one piece more than that budget, at
least one piece of it must occur unchanged in every such passage. So an
automaton of all pieces reads each document once, and only the places of piece
hits are verified, with Myers' bit-parallel edit distance. An item too short
to allow an edit counts only where it stands as whole words.

Benchmark items are read in blocks of ``ITEMS_PER_BLOCK``, each of which
passes over the documents, so neither a task nor the driver holds more than one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import map_rows, read_table, small_batches, stored

ERROR_SHARE = 0.05
ITEMS_PER_BLOCK = 20_000
LEAKS = "doc_id long, item_id long, distance int, start long, end long"


def normalised(text: str | None) -> str:
    """Lower-case text with single blanks between words."""
    return " ".join((text or "").lower().split())


def best_match(pattern: str, text: str, most: int) -> tuple[int, int] | None:
    """``(distance, end)`` of the closest stretch of ``text``, the first of equals, or None beyond ``most`` edits."""
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, score, best = full, 0, size, None
    for end, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (~(horizontal | plus) & full)
        down = plus & horizontal
        score += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (~(vertical | up) & full)
        minus = up & vertical
        if score <= most and (best is None or score < best[0]):
            best = (score, end)
            if not score:
                break
    return best


def budget(item: str, error_share: float) -> int:
    return int(len(item) * error_share)


def automaton(items: list[tuple[int, str]], error_share: float) -> ahocorasick.Automaton:
    """All pieces, each with the ``(item number, offset)`` places it was cut from."""
    places: dict[str, list[tuple[int, int]]] = {}
    for n, (_, text) in enumerate(items):
        parts = budget(text, error_share) + 1
        cuts = [len(text) * k // parts for k in range(parts + 1)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            places.setdefault(text[a:b], []).append((n, a))
    found = ahocorasick.Automaton()
    for piece, at in places.items():
        found.add_word(piece, (len(piece), at))
    found.make_automaton()
    return found


def whole_words(text: str, start: int, end: int) -> bool:
    """Whether neither end of ``text[start:end]`` lies between two letters or digits."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def leaks_in(text: str, items: list[tuple[int, str]], pieces: ahocorasick.Automaton,
             error_share: float) -> Iterator[tuple[int, int, int, int]]:
    """``(item_id, distance, start, end)`` of each item's closest passage in a normalised text."""
    diagonals: dict[int, set[int]] = {}
    for last, (size, at) in pieces.iter(text):
        for n, offset in at:
            diagonals.setdefault(n, set()).add(last - size + 1 - offset)
    for n, starts in sorted(diagonals.items()):
        item_id, item = items[n]
        most, best = budget(item, error_share), None
        exact = next((s for s in sorted(starts) if s >= 0 and text.startswith(item, s)
                      and (most or whole_words(text, s, s + len(item)))), None)
        if exact is not None:
            yield item_id, 0, exact, exact + len(item)
        if exact is not None or not most:
            continue
        checked = -len(item) - 1  # an item whose beginning is missing starts before the text
        for start in sorted(starts):
            if start <= checked:  # an earlier window with room for this shift covers it
                continue
            low, checked = max(0, start - most), start + most
            hit = best_match(item, text[low : start + len(item) + 2 * most], most)
            if hit and (best is None or hit[0] < best[0]):
                best = (hit[0], low + hit[1])
        if best:
            yield item_id, best[0], max(0, best[1] - len(item)), best[1]


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``distance`` is the edit distance of the closest passage, ``start`` and
    ``end`` its place in the document after lower-casing and collapsing white
    space (``start`` is exact where the distance is 0). Items with a null or
    blank text match nothing; documents with one neither. Repeated items and
    documents are reported once for each repetition. A null ``doc_id`` or
    ``item_id`` is passed on. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = spark.createDataFrame([], LEAKS)
    rows = (
        (r.item_id, text)
        for r in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator()
        if (text := normalised(r.text))
    )
    while block := list(islice(rows, ITEMS_PER_BLOCK)):
        leaks = map_rows(texts, LEAKS, _search(block, error_share))
        found = found.union(stored(leaks, "leaks") if len(block) == ITEMS_PER_BLOCK else leaks)
    return found


def _search(items: list[tuple[int, str]], error_share: float):
    pieces: list[ahocorasick.Automaton] = []

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        if not pieces:
            pieces.append(automaton(items, error_share))
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            for leak in leaks_in(normalised(text), items, pieces[0], error_share):
                yield doc_id, *leak

    return rows


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
