"""Helpers shared by the corpus operators: reading, storing, folds and batches.

Texts reach Python in Arrow batches. A batch is bounded by a number of rows,
so :func:`small_batches` lowers that number for the session: batches of
documents then stay at a few megabytes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronflow.session import new_output_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
ROWS_PER_BATCH = 500
COUNTED_AT_ONCE = 300_000
#: Lower-cases A-Z and turns every other ASCII byte but letters and digits into a blank.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def small_batches(spark: SparkSession) -> None:
    """Send at most ROWS_PER_BATCH documents to Python at once from now on."""
    if not 0 < int(spark.conf.get(BATCH_SETTING, "10000")) <= ROWS_PER_BATCH:
        spark.conf.set(BATCH_SETTING, str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, which cuts its lineage."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``row``, a number of its own for each row, and ``doc``, the row's columns; stored once with the numbers.

    Numbers made anew by a second scan may differ, as the scan's splits depend on the cores there are at the time.
    """
    return stored(df.select(F.monotonically_increasing_id().alias("row"), F.struct(*df.columns).alias("doc")), "rows")


def terms(text: bytes) -> list[bytes]:
    """The stretches of letters, digits and non-ASCII characters of a UTF-8 text, with A-Z in lower case."""
    return text.translate(PLAIN).split()


def fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def map_rows(
    df: DataFrame,
    schema: str,
    rows: Callable[[dict[str, list]], Iterable[tuple]],
    rest: Callable[[], Iterable[tuple]] = tuple,
) -> DataFrame:
    """Apply ``rows`` to each Arrow batch, given as lists by column; it yields output tuples.

    ``rest`` yields what is left at the end of a partition.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in chain((rows(b.to_pydict()) for b in batches), (r() for r in [rest])):
            if out := list(found):
                columns = zip(zip(*out, strict=True), fields, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in columns], names=fields.names)

    return df.mapInArrow(run, schema)


def counted(df: DataFrame, keys: Callable[[dict[str, list]], Iterable], key_type: str) -> DataFrame:
    """``(key, n)``: how often ``keys`` yields each key over all batches, added up in tasks before the shuffle."""
    seen: Counter = Counter()

    def flush() -> list[tuple]:
        out = list(seen.items())
        seen.clear()
        return out

    def rows(batch: dict[str, list]) -> list[tuple]:
        seen.update(keys(batch))
        return flush() if len(seen) > COUNTED_AT_ONCE else []

    return map_rows(df, f"key {key_type}, n long", rows, flush).groupBy("key").agg(F.sum("n").alias("n"))
