"""Reading a corpus and walking over its rows inside a task."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at exactly these characters.
ASCII_SPACE = b" \t\n\r\x0b\x0c"


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


#: Most labelled rows that a model is fitted to.  Their ids and labels are sent to every task.
LABELLED_ROWS = 1_000_000


def bounded_labels(labels: DataFrame, id_col: str = "doc_id", most: int = LABELLED_ROWS) -> DataFrame:
    """All labels up to about ``most`` rows, beyond that an even share of them by a hash of the id.

    Their size is bounded, so joining them never moves the texts.
    """
    share = min(1.0, most / max(labels.count(), 1))
    return F.broadcast(labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))))


def by_merge(small: DataFrame) -> DataFrame:
    """Have the other side of a join meet this one in a shuffle, whatever their sizes.

    What is known about documents grows with the corpus, so it can't be sent to
    every task; a join that starts as a broadcast would change its nature, and
    its need of disk, as the corpus grows.
    """
    return small.hint("merge")


def row_blocks(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[list[list]]:
    """The columns of Arrow batches as Python lists, a few rows at a time.

    Strings come as UTF-8 bytes.  Small blocks keep the memory of a task near
    that of the Arrow batch itself, however long the texts are.
    """
    for batch in batches:
        columns = [c.cast(pa.binary()) if pa.types.is_string(c.type) or pa.types.is_large_string(c.type) else c
                   for c in batch.columns]
        for start in range(0, batch.num_rows, rows):
            yield [c.slice(start, rows).to_pylist() for c in columns]


def code_points(text: bytes) -> int:
    """Number of characters of UTF-8 text."""
    return len(text) if text.isascii() else len(text.decode("utf-8", "replace"))


def word_pattern(word_chars: bytes) -> re.Pattern:
    """A bytes pattern for runs of the given characters and of all non-ASCII characters."""
    return re.compile(b"[" + re.escape(word_chars) + b"\x80-\xff]+")
