"""Packs documents into training sequences of power-of-two lengths.

A document's token count is written as a sum of powers of two, at most
``MAX_TOKENS``, and the document is cut into pieces of those lengths. Every
piece is a sequence of its own, so no sequence crosses documents and none
needs padding. Batches are drawn from pieces of equal length: ``bucket`` is a
piece's power of two, and :func:`write_buckets` stores one folder per bucket.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from struct import pack as pack_ids

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from patronflow.llm.common import map_rows, read_table, small_batches

MAX_TOKENS = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.json"
WORDS_KEPT = 300_000
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bucket int, ids array<int>"
)
# The byte-level vocabulary's own rule for cutting text before merging.
PRE_TOKENS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def merger(model: Tokenizer) -> tiktoken.Encoding:
    """The same byte-level merges in a faster form, for single pre-tokens; ids follow the order of merges.

    The vocabulary writes bytes as characters: printable ones as themselves,
    the others as the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t.content for t in model.get_added_tokens_decoder().values()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in model.get_vocab().items() if t not in special}
    return tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids as little-endian 32-bit bytes, remembered for each pre-token.

    Merges never cross pre-tokens, so the ids of a text are those of its
    pre-tokens in a row. At most WORDS_KEPT of them are remembered.
    """

    def __init__(self, path: str):
        self.model = Tokenizer.from_file(path)
        self.special = [t.content for t in self.model.get_added_tokens_decoder().values()]
        self.merges = merger(self.model)
        self.known: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self.model.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return self._ids(text)
        words = PRE_TOKENS.findall(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        if len(known) > WORDS_KEPT:
            known.clear()
        for word in words:
            if word not in known:
                ids = self.merges.encode_ordinary(word)
                known[word] = pack_ids(f"<{len(ids)}I", *ids)
        return b"".join(map(known.__getitem__, words))


def lengths(tokens: int, most: int = MAX_TOKENS) -> list[int]:
    """Powers of two up to ``most`` that add up to ``tokens``, largest first."""
    rest = tokens % most
    return [most] * (tokens // most) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece: its document, place, token ids, bucket and sequence.

    ``vocabulary`` is the path of a byte-level tokenizer file on every
    executor. Each document ends with END_ID, so a null or empty text is one
    piece of one token. Repeated rows are packed once each, a null ``doc_id``
    is passed on, other columns are ignored, and an empty table gives an empty
    result. ``sequence_id`` follows the pieces' places in the input, which must
    be a stored table for the ids to stay the same when it is read again.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")
    small_batches(docs.sparkSession)
    encoder: list[Encoder] = []

    def rows(batch: dict[str, list]) -> Iterator[tuple]:
        if not encoder:
            encoder.append(Encoder(vocabulary))
        for doc_id, text in zip(batch["id"], batch["text"], strict=True):
            ids = encoder[0].encode(text or "") + END_ID.to_bytes(4, "little")
            start, total = 0, len(ids) // 4
            for size in lengths(total, max_tokens):
                part = ids[4 * start : 4 * (start + size)]
                yield (doc_id, start, size, zlib.crc32(part), total, size.bit_length() - 1,
                       np.frombuffer(part, "<i4"))
                start += size

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_rows(texts, PIECES, rows).select(
        "*", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces in one folder per bucket, from which batches of equal length are read."""
    pieces.write.partitionBy("bucket").parquet(path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed with the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(read_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket"
    )
