"""SimHash near-duplicate groups found with deletion-variant signatures.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the XXH64 hashes of its word shingles. Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits, and linked documents
form groups.

To find links without comparing all pairs, a fingerprint is cut into so few
segments that one segment of two linked fingerprints differs by at most one
bit. Every segment is indexed in variants with one bit deleted, so linked
fingerprints share a variant, an equality join brings them together and the
bit distance is verified. Only distinct fingerprints take part, so copies cost
nothing. Buckets with more than ``PAIRS_UP_TO`` fingerprints are not paired:
their members are linked through the fingerprints one flip away from them,
which is exact and linear in the bucket's size.

Spark takes exploded rows to be as small as the rows they come from, so joins
on variants and flips ask for sorting and are never broadcast.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronflow.llm.common import read_table, stored
from patronflow.llm.components import components

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
PAIRS_UP_TO = 64
VOTES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 for a text without words.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[k : k + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, fingerprint)`` with one row per input row, fingerprints as signed longs."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), hashed(F.col(text_col).cast("binary")).alias("fingerprint"))


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(segment, bit, rest, fp)``: every segment of every fingerprint with one of its bits deleted."""
    segments = max_bits // 2 + 1
    bounds = [64 * k // segments for k in range(segments + 1)]
    keys = []
    for s, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False)):
        mask = (1 << high) - (1 << low)
        keys += [(s, bit, _signed(mask & ~(1 << bit))) for bit in range(low, high)]
    each = F.explode(F.array(*[
        F.struct(F.lit(bit).cast("byte").alias("bit"), F.col("fp").bitwiseAND(F.lit(m).cast("long")).alias("rest"))
        for _, bit, m in keys
    ]))
    return prints.select("fp", each.alias("v")).select("v.bit", "v.rest", "fp")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, pairs_up_to: int = PAIRS_UP_TO) -> DataFrame:
    """``(a, b)`` links that connect all distinct fingerprints ``fp`` at most ``max_bits`` (1 or 2) apart.

    Every pair up to that distance is connected by these links, directly or
    through others that are themselves as close.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Fingerprints fill few tasks, but their variants are 64 times as many.
    variants = _variants(prints.repartition(tasks), max_bits)
    shared = variants.groupBy("bit", "rest").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(variants.hint("merge").join(shared, ["bit", "rest"]), "variants")
    small = members.where(F.col("n") <= pairs_up_to).drop("n")
    # Equal segments share all of their variants: those pairs are taken from the lowest bit only.
    width = 64 // (max_bits // 2 + 1)
    own = F.expr("(a.fp ^ b.fp)")
    differs = F.expr("((a.fp ^ b.fp) & shiftleft(1L, a.bit)) != 0")
    pairs = (
        small.alias("a").hint("merge").join(small.alias("b"), ["bit", "rest"])
        .where(F.expr("a.fp < b.fp") & (F.bit_count(own) <= max_bits) & (differs | (F.expr("a.bit") % width == 0)))
        .select(F.expr("a.fp").alias("a"), F.expr("b.fp").alias("b"))
    )
    large = members.where(F.col("n") > pairs_up_to).select("fp").distinct()
    flips = [F.col("fp").bitwiseXOR(F.lit(_signed(1 << bit)).cast("long")) for bit in range(64)]
    if max_bits == 2:  # fingerprints two flips apart, and no others, meet at one flip from both
        met = large.select("fp", F.explode(F.array("fp", *flips)).alias("at"))
        heads = met.groupBy("at").agg(F.min("fp").alias("head"), F.max("fp").alias("last")).where("head < last")
        through = met.hint("merge").join(heads, "at").where("fp != head").select(F.col("fp").alias("a"), F.col("head").alias("b"))
    else:
        flipped = large.select("fp", F.explode(F.array(*flips)).alias("at"))
        through = flipped.hint("merge").join(large.select(F.col("fp").alias("at")), "at").select(
            F.col("fp").alias("a"), F.col("at").alias("b"))
    return pairs.union(through).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, fingerprint, component_id)``: the smallest id of each row's group.

    One output row per input row, repeated rows and null ids included; a null
    id belongs to its text's group but never names it, unless the group has no
    other. Texts that are null, empty or white space have fingerprint 0 and
    link like any other. An empty table gives an empty result. Other columns
    of ``docs`` are ignored, whatever their names.
    """
    prints = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("id").alias("first"))
    roots = components(near_links(first.select("fp"), max_bits))
    rooted = first.join(roots, first.fp == roots.node, "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
