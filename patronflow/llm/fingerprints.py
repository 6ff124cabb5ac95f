"""128-bit SimHash fingerprints of documents, and search by Hamming distance.

Everything here is DataFrame code. A document's terms are its pairs of
neighbouring words; a term weighs as many votes as it occurs. Each term hash
votes on every bit, and a bit is set where the set votes outweigh the unset
ones. Two vote counters share one 64-bit sum, so 64 sums hold 128 counters.

:func:`within_radius` finds all fingerprints near to given ones with block
tables: a fingerprint is cut into blocks and stored once per table, each
leading with other blocks. Bits that differ spoil at most one block each, so
near fingerprints agree in the leading blocks of at least one table. An
equality join on these finds them all, and their distance is then verified.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
RADIUS = 3
LEADING_BITS = 28
WORD_BREAKS = "[ \\t-\\r]+"
LANES = 0x0000000100000001


def _terms(text: Column) -> Column:
    """Hash pairs of neighbouring words; a text of one word has that word as its term."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), lambda w: w != "")
    return F.when(
        F.size(words) > 1,
        F.transform(
            F.arrays_zip(F.slice(words, 1, F.size(words) - 1).alias("a"), F.slice(words, 2, F.size(words)).alias("b")),
            lambda p: F.xxhash64(p["a"], p["b"]),
        ),
    ).otherwise(F.transform(words, lambda w: F.xxhash64(w)))


def fingerprints(docs: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """``keys`` and ``hi``, ``lo`` (the fingerprint's halves) for each distinct key.

    ``keys`` must tell the rows apart: rows that agree in them are fingerprinted
    as one text. Null, empty and blank texts have no terms and get fingerprint
    0. Columns outside ``keys`` and ``text_col`` are ignored, and an empty
    table gives an empty result.
    """
    hashed = docs.select(
        *[F.col(k).alias(f"key{n}") for n, k in enumerate(keys)],
        F.explode_outer(_terms(F.col(text_col))).alias("hi"),
    ).withColumn("lo", F.when(F.col("hi").isNotNull(), F.xxhash64("hi")))
    votes = [
        F.sum(F.shiftrightunsigned(half, bit).bitwiseAND(F.lit(LANES))).alias(f"{half}{bit}")
        for half in ("hi", "lo") for bit in range(32)
    ]
    counted = hashed.groupBy(*[f"key{n}" for n in range(len(keys))]).agg(F.count("hi").alias("terms"), *votes)

    def bits(half: str) -> Column:
        parts = []
        for bit in range(32):
            pair = F.col(f"{half}{bit}")
            low, high = pair.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(pair, 32)
            parts.append(F.when(low * 2 > F.col("terms"), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
            parts.append(F.shiftleft(F.when(high * 2 > F.col("terms"), F.lit(1)).otherwise(F.lit(0)).cast("long"),
                                     bit + 32))
        return reduce(lambda a, b: a.bitwiseOR(b), parts)

    return counted.select(
        *[F.col(f"key{n}").alias(k) for n, k in enumerate(keys)], bits("hi").alias("hi"), bits("lo").alias("lo")
    )


def as_hex(hi: Column, lo: Column) -> Column:
    """The fingerprint as 32 lower-case hex digits."""
    return F.lower(F.concat(F.lpad(F.hex(hi), 16, "0"), F.lpad(F.hex(lo), 16, "0")))


def distance(hi: Column, lo: Column, other_hi: Column, other_lo: Column) -> Column:
    """Bits in which two fingerprints differ."""
    return F.bit_count(hi.bitwiseXOR(other_hi)) + F.bit_count(lo.bitwiseXOR(other_lo))


def likeness(hi: Column, lo: Column, other_hi: Column, other_lo: Column) -> Column:
    """Share of equal bits, 0 to 1; about 0.5 for unrelated texts and 1 for equal ones."""
    return 1 - distance(hi, lo, other_hi, other_lo) / F.lit(float(BITS))


def leading_blocks(radius: int) -> list[int]:
    """The leading bits of each table, as masks: values at most ``radius`` bits apart agree under at least one.

    Tables lead with as few blocks as give LEADING_BITS bits, so that few
    unrelated fingerprints meet: 4 tables for 3 bits, 28 for 6, 220 for 9.
    """
    lead = next(n for n in range(1, BITS) if n * (BITS // (radius + n)) >= LEADING_BITS)
    edges = [BITS * n // (radius + lead) for n in range(radius + lead + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(edges)]
    return [sum(chosen) for chosen in combinations(blocks, lead)]


def _block_tables(prints: DataFrame, radius: int) -> DataFrame:
    def half(name: str, mask: int) -> Column:
        return F.col(name).bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))

    keys = [F.xxhash64(F.lit(n), half("hi", mask >> 64), half("lo", mask & (1 << 64) - 1))
            for n, mask in enumerate(leading_blocks(radius))]
    return prints.select(F.explode(F.array(*keys)).alias("block"), *prints.columns)


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query and a fingerprint at most ``radius`` bits apart.

    Both inputs hold columns ``hi`` and ``lo``; each distinct value takes part
    once, so copies don't multiply the work. Spark takes exploded rows to be as
    small as the rows they come from, so the join asks for sorting and is never
    broadcast. Returns ``query_hi, query_lo, hi, lo, distance``, a query's own
    value included where ``prints`` holds it.
    """
    asked = _block_tables(queries.select("hi", "lo").distinct(), radius).withColumnsRenamed(
        {"hi": "query_hi", "lo": "query_lo"})
    held = _block_tables(prints.select("hi", "lo").distinct(), radius)
    apart = distance(F.col("query_hi"), F.col("query_lo"), F.col("hi"), F.col("lo"))
    return (
        asked.hint("merge").join(held, "block").where(apart <= radius)
        .select("query_hi", "query_lo", "hi", "lo", apart.alias("distance")).distinct()
    )
