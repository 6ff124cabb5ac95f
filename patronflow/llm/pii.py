"""Finds personal data, and the words around it that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. A word next to such an entity may reveal it too, as an owner's name
reveals an address. How much it reveals is estimated from the whole corpus:
with ``P(entity | term)`` the share of the term's occurrences that accompany
the entity, the term discloses ``log2(P(entity | term) / P(entity))`` bits of
the entity's ``-log2 P(entity)``. A term that discloses more than the share
``DISCLOSED`` of them, seen in at least ``MIN_CONTEXTS`` different contexts, is
generalised where it accompanies that entity. Copies of a passage are one
context, so text that is merely repeated reveals nothing.

One address or number rarely recurs often enough to judge by. Evidence is
therefore pooled over what belongs together: an owner's addresses at all
domains, all addresses at a domain, and a number however it is written.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import counted, map_rows, numbered, read_table, small_batches, stored
from patronflow.llm.spans import SPAN, summary

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
AROUND = 80
MIN_CONTEXTS = 3
DISCLOSED = 0.9
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORDS = re.compile(r"[^\W\d_]{3,}")
FOUND = f"spans array<{SPAN}>, near array<struct<entity: string, term: string, context: int, start: int, end: int>>"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int]]:
    """Search from each @ outwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(free, at + 1))


def find_entities(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by kind as in KINDS, then start; kinds may overlap."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4
                                                                  for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def identities(kind: str, value: str) -> list[str]:
    """What an entity stands for: a number's digits, an e-mail address's owner and its domain, or itself."""
    if kind == "email":
        owner, domain = value.lower().rsplit("@", 1)
        return [re.sub("[._%-]", "", owner.split("+")[0]) + "@", f"@{domain}"]
    return [value if kind == "ip" else re.sub("[^0-9]", "", value)]


def _accompanying(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """The words within AROUND characters of each entity, outside all entities."""
    covered = sorted((a, b) for _, a, b in spans)
    begins = [a for a, _ in covered]
    for kind, a, b in spans:
        known = identities(kind, text[a:b])
        low, high = max(0, a - AROUND), b + AROUND
        context = crc32(f"{text[low:a]}\0{text[b:high]}".encode()) >> 1
        for m in WORDS.finditer(text, low, min(high, len(text))):
            before = covered[bisect_right(begins, m.start()) - 1] if begins[0] <= m.start() else (0, 0)
            cut = (m.start() == low and low and text[low - 1].isalpha()) or (m.end() == high and text[high : high + 1].isalpha())
            if m.start() >= before[1] and not cut:
                for entity in known:
                    yield {"entity": entity, "term": m[0].lower(), "context": context, "start": m.start(), "end": m.end()}


def _found(batch: dict[str, list]) -> Iterator[tuple]:
    for row, text in zip(batch["row"], batch["text"], strict=True):
        spans = find_entities(text or "")
        yield (row, [{"kind": k, "start": a, "end": b} for k, a, b in spans],
               list(_accompanying(text, spans)) if spans else [])


def _words(batch: dict[str, list]) -> Iterable[str]:
    return (w for text in batch["text"] for w in WORDS.findall((text or "").lower()))


def disclosing_terms(texts: DataFrame, near: DataFrame) -> DataFrame:
    """``(entity, term, disclosed)`` of the terms that disclose more than DISCLOSED of an entity."""
    met = near.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    together = met.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts"))
    likely = together.where(F.col("contexts") >= MIN_CONTEXTS)
    terms = stored(counted(texts, _words, "string").toDF("term", "in_all"), "terms")
    words = terms.agg(F.sum("in_all")).first()[0] or 1
    beside = near.groupBy("entity").agg(F.count("*").alias("beside"))
    given = F.least(F.lit(1.0), F.col("together") / F.col("in_all"))
    rarity = -F.log2(F.least(F.lit(0.5), F.col("beside") / F.lit(words)))
    return (
        likely.join(terms, "term").join(beside, "entity")
        .select("entity", "term", ((F.log2(given) + rarity) / rarity).alias("disclosed"))
        .where(F.col("disclosed") > DISCLOSED)
    )


def find_personal_data(texts: DataFrame) -> DataFrame:
    """``row`` and ``spans`` (kind, start, end) for every row of ``texts(row, text)``.

    ``row`` may have any type and must tell the rows apart. It is read once and
    stored with what was found, so it may be numbered on the way. Spans are
    ordered by kind (KINDS, then "term") and start. Null and empty texts have
    none and an empty table gives an empty result.
    """
    small_batches(texts.sparkSession)
    found = stored(map_rows(texts, f"row {texts.schema['row'].dataType.simpleString()}, {FOUND}", _found), "entities")
    near = found.select("row", F.explode("near").alias("at")).select("row", "at.*")
    terms = near.join(disclosing_terms(texts.select("text"), near), ["entity", "term"])
    added = terms.groupBy("row").agg(F.sort_array(F.collect_set(
        F.struct(F.lit(TERM).alias("kind"), "start", "end"))).alias("added"))
    return found.join(added, "row", "left").select(
        "row", F.concat("spans", F.coalesce("added", F.array().cast(f"array<{SPAN}>"))).alias("spans"))


def redacted(text: str | None, spans: list) -> str | None:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first and longest."""
    if not spans or text is None:
        return text
    parts, free = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= free:
            parts += [text[free:start], f"<{kind}>"]
        elif end > free:
            start = free
        free = max(free, end)
    return "".join([*parts, text[free:]])


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced by their kind; all rows and columns stay."""
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, kinds: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        rows = zip(texts, kinds, starts, ends, strict=True)
        return pd.Series([redacted(t, list(zip(k, a, b, strict=True))) for t, k, a, b in rows], dtype=object)

    # Only rows that hold personal data meet their spans.
    rows = numbered(docs)
    found = find_personal_data(rows.select("row", F.col("doc")[text_col].alias("text"))).where(F.size("spans") > 0)
    joined = rows.join(found, "row", "left")
    text = F.when(F.col("spans").isNull(), F.col("doc")[text_col]).otherwise(
        replaced(F.coalesce(F.col("doc")[text_col], F.lit("")), *[
            F.coalesce(F.col("spans")[part], F.array().cast(f"array<{kind}>"))
            for part, kind in (("kind", "string"), ("start", "int"), ("end", "int"))]))
    return joined.select(*[(text if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and the places of all spans."""
    docs = read_table(spark, folder, "documents")
    row = F.struct(F.monotonically_increasing_id().alias("number"), "doc_id")
    return find_personal_data(docs.select(row.alias("row"), "text")).select("row.doc_id", *summary(F.col("spans"), KINDS, TERM))
