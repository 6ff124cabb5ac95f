"""Finds secrets in texts: well-known forms, and others by a conditional random field.

Assignments to names such as ``password``, access keys and long hexadecimal
strings are found by their form. A linear-chain conditional random field then
reads every text as tokens (runs of letters and digits) and tags each as the
beginning of a secret, inside one, or outside, by the token's shape, its
neighbours and the kind of file. It learns from the known forms, so it finds
strings that look and stand like secrets without having a known form. The most
likely tags are decoded by Viterbi over the whole text.

Only fitting uses a sample: about ``SAMPLE`` texts with a known secret and as
many without, chosen from the whole corpus by a hash of the text, and one
passage of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import map_rows, read_table, small_batches
from patronflow.llm.spans import SPAN, summary

KINDS = ["assign", "access", "hex"]
LEARNED = "secret"
SAMPLE = 750
PASSAGE = 120
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
DIGIT = re.compile(r"[0-9]")
#: The known forms, roughly, for Spark's own search.
LIKELY = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""
NAME_WORDS = {b"password", b"passwd", b"pwd", b"secret", b"token", b"apikey", b"key", b"auth", b"credential", b"bearer"}
BEGIN, INSIDE, OUTSIDE = range(3)
# Classes of bytes: 1 digit, 2 a-f, 3 other lower case, 4 upper case, 5 part of a non-ASCII letter, 0 anything else.
CLASS = np.zeros(256, np.uint8)
for _class, _low, _high in ((1, 48, 58), (2, 97, 103), (3, 103, 123), (4, 65, 91), (5, 128, 256)):
    CLASS[_low:_high] = _class
FEATURES = 22


def find_known(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points of the known forms, by start, then kind as in KINDS."""
    found = []
    if NAMES.search(text):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def tokens(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the runs of letters and digits, and FEATURES of each."""
    buf = np.frombuffer(data, np.uint8)
    kind = CLASS[buf]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], kind > 0, [False])).astype(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    n = len(starts)
    x = np.zeros((n, FEATURES), np.float32)
    if not n:
        return starts, ends, x
    size = ends - starts
    digit, a_to_f, lower, upper, other = (np.add.reduceat(kind == c, starts, dtype=np.int32) for c in range(1, 6))
    letters = size - digit
    x[:, 0] = 1
    x[np.arange(n), 1 + np.searchsorted([6, 12, 20, 32], size, "right")] = 1
    x[:, 6] = (digit > 0) & (letters > 0)
    x[:, 7] = letters == 0
    x[:, 8] = (digit > 0) & (upper > 0) & (lower + a_to_f > 0)
    x[:, 9] = (digit > 0) & (digit + a_to_f == size) & (a_to_f > 0)
    x[:, 10] = (digit > 0) & (digit + upper == size) & (upper > 0)
    x[:, 11] = other > 0
    x[:, 12] = (size >= 16) & (x[:, 6] > 0)
    # What stands between neighbours, and the words before an assignment.
    gap = np.concatenate(([99], starts[1:] - ends[:-1]))
    joint = np.isin(buf[np.maximum(starts - 1, 0)], np.frombuffer(b"+/_.=-", np.uint8)) & (gap == 1)
    x[:, 13] = joint
    x[:-1, 14] = joint[1:]
    marks = np.flatnonzero((buf == 61) | (buf == 58))
    after = np.searchsorted(starts, marks)
    assigned = np.unique(after[(after > 0) & (after < n)])
    assigned = assigned[gap[assigned] <= 6]
    x[assigned, 15] = 1
    named = [i for i in assigned if data[starts[i - 1] : ends[i - 1]].lower() in NAME_WORDS]
    x[named, 16] = 1
    x[:, 17] = np.concatenate(([0], x[:-1, 16])) * joint
    x[:, 18] = np.concatenate(([0], x[:-1, 12])) * joint
    # The kind of file: how dense brackets, quotes and assignments are.
    code = np.isin(buf, np.frombuffer(b"{}[]();=\"<>", np.uint8)).mean()
    x[:, 19], x[:, 20] = code > 0.02, (code > 0.02) * x[:, 12]
    x[:, 21] = (size >= 16) & (letters == 0)
    return starts, ends, x


@dataclass
class Field:
    """Weights of features per tag and of tag pairs (before, after)."""

    emit: np.ndarray
    move: np.ndarray

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The most likely tags.

        Another tag than OUTSIDE can gain from its neighbours at most what
        ``swing`` says for it. Where a token's score for OUTSIDE leads by more,
        OUTSIDE is certain whatever the neighbours, and the chain is cut there;
        Viterbi decodes the stretches between.
        """
        scores = x @ self.emit
        out = np.full(len(x), OUTSIDE, np.int8)
        entered = (self.move - self.move[:, [OUTSIDE]]).max(0)
        left = (self.move - self.move[OUTSIDE]).max(1)
        swing = (np.maximum(entered, 0) + np.maximum(left, 0))[:OUTSIDE]
        unsure = np.flatnonzero((scores[:, [OUTSIDE]] - scores[:, :OUTSIDE] <= swing).any(1))
        if len(unsure):
            for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
                ends_text = run[-1] + 1 == len(x)
                out[run] = self._viterbi(scores[run], run[0] == 0, ends_text)
        return out

    def _viterbi(self, scores: np.ndarray, starts_text: bool, ends_text: bool) -> list[int]:
        """Tags of a stretch between OUTSIDE tokens; of equal ways the first tag. Plain numbers: stretches are short."""
        move = self.move.T.tolist()
        rows = (scores if starts_text else scores + np.pad(self.move[[OUTSIDE]], ((0, len(scores) - 1), (0, 0)))).tolist()
        best, back = rows[0], []
        for row in rows[1:]:
            choice, reached = [], []
            for into, own in zip(move, row, strict=True):
                ways = [b + m for b, m in zip(best, into, strict=True)]
                top = max(ways)
                choice.append(ways.index(top))
                reached.append(top + own)
            back.append(choice)
            best = reached
        if not ends_text:
            best = [b + m for b, m in zip(best, move[OUTSIDE], strict=True)]
        path = [best.index(max(best))]
        for choice in reversed(back):
            path.append(choice[path[-1]])
        return path[::-1]


def _sum_exp(a: np.ndarray, axis: int) -> np.ndarray:
    top = a.max(axis, keepdims=True)
    return (top + np.log(np.exp(a - top).sum(axis, keepdims=True))).squeeze(axis)


def fit(chains: list[tuple[np.ndarray, np.ndarray]], steps: int = 120, rate: float = 0.2, decay: float = 1e-3) -> Field:
    """Maximise the likelihood of tagged chains ``(features, tags)`` by gradient ascent."""
    field = Field(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    field.emit[0, OUTSIDE] = 20.0  # without examples nothing is a secret
    chains = [c for c in chains if len(c[1])]
    if not any((t == BEGIN).any() for _, t in chains):
        return field
    field.emit[0, OUTSIDE] = 0.0
    n, longest = len(chains), max(len(t) for _, t in chains)
    x, live = np.zeros((n, longest, FEATURES)), np.zeros((n, longest, 1))
    gold = np.zeros((n, longest, 3))
    for i, (features, tags) in enumerate(chains):
        x[i, : len(tags)], live[i, : len(tags)] = features, 1
        gold[i, np.arange(len(tags)), tags] = 1
    pair_gold = np.einsum("nta,ntb->ab", gold[:, :-1], gold[:, 1:])
    flat = x.reshape(-1, FEATURES)
    speed = [np.zeros_like(field.emit), np.zeros_like(field.move)]
    square = [np.zeros_like(field.emit), np.zeros_like(field.move)]
    for step in range(1, steps + 1):
        scores = x @ field.emit
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            on = _sum_exp(forward[:, t - 1, :, None] + field.move, 1) + scores[:, t]
            forward[:, t] = np.where(live[:, t] > 0, on, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            on = _sum_exp(field.move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(live[:, t + 1] > 0, on, 0)
        total = _sum_exp(forward[:, -1], 1)[:, None]
        chance = np.exp(forward + backward - total[:, None]) * live
        pairs = np.exp(
            forward[:, :-1, :, None] + field.move + (scores + backward)[:, 1:, None, :] - total[:, None, :, None]
        ) * live[:, 1:, :, None]
        slopes = (flat.T @ (gold - chance).reshape(-1, 3) / n - decay * field.emit,
                  (pair_gold - pairs.sum((0, 1))) / n - decay * field.move)
        for k, (weights, slope) in enumerate(zip((field.emit, field.move), slopes, strict=True)):
            speed[k] += 0.1 * (slope - speed[k])
            square[k] += 0.01 * (slope**2 - square[k])
            weights += rate * (speed[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return field


def passages(text: str) -> Iterator[str]:
    """Examples to learn from: the surroundings of each known secret, of a few other odd tokens, and the beginning."""
    known = find_known(text)
    odd = list(islice((m.span() for m in re.finditer(r"\S{8,}", text) if DIGIT.search(m[0])), 4))
    for a, b in [(a, b) for _, a, b in known] + odd + [(0, 1)]:
        low = text.rfind(" ", 0, max(0, a - PASSAGE)) + 1
        high = text.find(" ", b + PASSAGE)
        low, high = max(low, a - 2 * PASSAGE), high if 0 <= high < b + 2 * PASSAGE else b + PASSAGE
        if b - a <= PASSAGE:
            yield text[low:high]


def tagged(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a passage's tokens with the tags that its known secrets give them."""
    data = text.encode()
    starts, ends, x = tokens(data)
    tags = np.full(len(starts), OUTSIDE)
    for kind, a, b in find_known(text):
        if kind == "assign":
            a = ASSIGN.match(text, a).start(2)
        a, b = len(text[:a].encode()), len(text[:b].encode())
        held = np.flatnonzero((starts >= a) & (ends <= b))
        tags[held] = INSIDE
        tags[held[:1]] = BEGIN
    return x, tags


def train(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE) -> Field:
    """Learn from about ``sample`` texts that hold a known secret and as many that don't, each text once.

    One pass counts both kinds, and a second takes the share of either that
    gives the sample, by a hash of the text; the order of the rows is no matter.
    """
    small_batches(docs.sparkSession)
    texts = docs.where(F.col(text_col) != "").select(F.col(text_col).alias("text"), F.col(text_col).rlike(LIKELY).alias("known"))
    counts = {r.known: r.n for r in texts.groupBy("known").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    parts, place = F.lit(1 << 30), F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30))
    share = F.when(F.col("known"), sample / max(counts.get(True, 0), 1)).otherwise(sample / max(counts.get(False, 0), 1))
    chosen = texts.where(place < share * parts).groupBy("known", F.xxhash64("text").alias("h")).agg(F.first("text").alias("text"))

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for text in batch["text"]:
            if found := list(passages(text)):  # one with a known secret, if there is any
                yield (min(found, key=lambda p: (not find_known(p), crc32(p.encode()))),)

    found = map_rows(chosen.select("text"), "passage string", rows).collect()
    return fit([tagged(p) for p in sorted({r.passage for r in found})])


def find_secrets(text: str, field: Field) -> list[tuple[str, int, int]]:
    """All secrets of a text: the known forms, and tagged ones that don't touch them."""
    known = find_known(text)
    data = text.encode()
    starts, ends, x = tokens(data)
    tags = field.tags(x)
    held = np.flatnonzero(tags != OUTSIDE)
    if not len(held):
        return known
    begins = held[(tags[held] == BEGIN) | np.concatenate(([True], np.diff(held) > 1))]
    points = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
    covered = np.zeros(len(text) + 1, bool)
    for _, a, b in known:
        covered[a:b] = True
    for k, first in enumerate(begins):
        last = held[held < (begins[k + 1] if k + 1 < len(begins) else len(tags))][-1]
        a, b = int(points[starts[first]]), int(points[ends[last]])
        if not covered[a:b].any():
            known.append((LEARNED, a, b))
    return sorted(known, key=lambda s: (s[1], [*KINDS, LEARNED].index(s[0])))


def scan(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row.

    Null and empty texts have no spans, a null id is passed on, repeated rows
    are scanned once each, other columns are ignored and an empty table gives
    an empty result.
    """
    small_batches(docs.sparkSession)

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            yield doc_id, [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text or "", field)]

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_rows(texts, f"doc_id long, spans array<{SPAN}>", rows)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all spans."""
    docs = read_table(spark, folder, "documents")
    return scan(docs, train(docs)).select("doc_id", *summary(F.col("spans"), KINDS, LEARNED))
