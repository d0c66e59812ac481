"""Dropping lines that stand in many documents, with an index that can be undone.

The index has three tables: the references (which document holds which line),
the exact reference counts of the lines held often enough to be dropped, each
with the document that keeps it, and a cuckoo filter of these lines for each
shard of their hashes.  The filters tell at once that most lines are not
repeated; only what passes them is joined to the exact counts.  Documents can
be added and removed again: the counts of their lines are taken anew, and lines
whose count crosses the limit enter or leave the filters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import ASCII_SPACE, by_merge, code_points, row_blocks
from sitepulse.operators.joins import join_small, materialize, materialize_counted

LEAST_CHARS = 40
LEAST_DOCS = 5
#: Repeated lines for each shard, which one task turns into a filter.
SHARD_LINES = 200_000
#: All filters together are sent to every task only up to this size; beyond it references are sent to their filter.
FILTER_BYTES = 64 << 20
#: References that meet one copy of a filter in a task.
FILTER_ROWS = 2_000_000
#: Changes after which the references are written anew as one table.
CHANGES_KEPT = 16


class CuckooFilter:
    """A set of keys (16-byte digests) kept as 16-bit marks in buckets of four.

    Each key has two buckets.  Inserted keys are always found; about one other
    key in 8,000 is found wrongly.  Inserted keys can be deleted.
    """

    def __init__(self, keys: int = 0, data: bytes | None = None):
        buckets = 1 << (keys // 3).bit_length()  # at most three quarters full
        self.table = np.frombuffer(data, np.uint16).reshape(-1, 4).copy() if data else np.zeros((buckets, 4), np.uint16)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 >> 7) & (len(self.table) - 1)

    def _place(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:6], "little") & (len(self.table) - 1), int.from_bytes(key[6:8], "little") or 1

    def insert(self, key: bytes) -> bool:
        """False if no room was found; the filter must then be built anew, larger."""
        bucket, mark = self._place(key)
        for turn in range(500):
            for bucket in (bucket, self._other(bucket, mark)):
                for slot in range(4):
                    if not self.table[bucket, slot]:
                        self.table[bucket, slot] = mark
                        return True
            pushed, self.table[bucket, turn % 4] = int(self.table[bucket, turn % 4]), mark
            bucket, mark = self._other(bucket, pushed), pushed
        return False

    def delete(self, key: bytes) -> None:
        bucket, mark = self._place(key)
        for bucket in (bucket, self._other(bucket, mark)):
            for slot in range(4):
                if self.table[bucket, slot] == mark:
                    self.table[bucket, slot] = 0
                    return

    def contains(self, keys: list[bytes]) -> np.ndarray:
        numbers = np.frombuffer(b"".join(k[:8] for k in keys), "<u8")
        marks = np.maximum(numbers >> np.uint64(48), np.uint64(1)).astype(np.int64)
        bucket = (numbers & np.uint64((1 << 48) - 1) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return np.logical_or(*((self.table[b] == marks[:, None]).any(1) for b in (bucket, self._other(bucket, marks))))


@dataclass(frozen=True)
class LineIndex:
    """``references``: key, doc_id.  ``counts``: key, shard, n_docs, keeper.  ``filters``: shard, marks."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    n_repeated: int
    least_docs: int
    changes: int = 0


def line_key(line: bytes) -> bytes | None:
    """Digest of a line without outer white space and in lower case; None for short lines."""
    import xxhash

    key = line.strip(ASCII_SPACE).lower()
    return xxhash.xxh3_128_digest(key) if len(key) >= LEAST_CHARS and code_points(key) >= LEAST_CHARS else None


def line_references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``doc_id`` for each different long line of each text."""
    schema = pa.schema([("key", pa.binary()), ("doc_id", to_arrow_type(docs.schema[id_col].dataType))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in row_blocks(batches):
            held = [(key, doc) for doc, text in zip(ids, texts) for key in {*map(line_key, (text or b"").split(b"\n"))} if key]
            yield pa.RecordBatch.from_pydict({"key": [k for k, _ in held], "doc_id": [d for _, d in held]}, schema=schema)

    return docs.select(id_col, text_col).mapInArrow(find, f"key binary, doc_id {docs.schema[id_col].dataType.simpleString()}")


def _repeated(references: DataFrame, least_docs: int) -> DataFrame:
    return (references.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
            .where(F.col("n_docs") >= least_docs))


def _sharded(counts: DataFrame, shards: int) -> DataFrame:
    return counts.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int"))


def _build_filter(lines: pd.DataFrame) -> pd.DataFrame:
    keys, size = lines["key"], len(lines)
    while not all(map((built := CuckooFilter(size)).insert, keys)):
        size *= 2
    return pd.DataFrame({"shard": lines["shard"].iloc[:1], "marks": [built.table.tobytes()]})


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_docs: int = LEAST_DOCS) -> LineIndex:
    """Index the lines of all documents."""
    references = materialize(line_references(docs, id_col, text_col), "line-references")
    counts, n = materialize_counted(_repeated(references, least_docs), "line-counts")
    shards = 1 + n // SHARD_LINES
    counts = _sharded(counts, shards)
    filters = counts.select("shard", "key").groupBy("shard").applyInPandas(_build_filter, "shard int, marks binary")
    return LineIndex(references, counts, materialize(filters, "line-filters"), shards, n, least_docs)


def change_index(index: LineIndex, added: DataFrame | None = None, removed: DataFrame | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> LineIndex:
    """The index after documents were added or removed (``removed``: a frame with their ids).

    Adding documents and removing them again gives back the former counts.
    Only the new references are written: those of removed documents are left
    out when the table is read, until it is written anew after some changes.
    """
    references, touched = index.references, []
    if removed is not None:
        gone = materialize(removed.select(F.col(id_col).alias("doc_id")).distinct(), "line-removals")
        touched.append(references.join(gone, "doc_id", "left_semi").select("key"))
        references = references.join(gone, "doc_id", "left_anti").select("key", "doc_id")
    if added is not None:
        new = materialize(line_references(added, id_col, text_col), "line-references")
        touched.append(new.select("key"))
        references = references.unionByName(new)
    if not touched:
        return index
    keys = materialize((touched[0] if len(touched) == 1 else touched[0].union(touched[1])).distinct(), "line-changes")
    changes = index.changes + 1
    if changes % CHANGES_KEPT == 0:
        references = materialize(references, "line-references")
    before = index.counts.join(keys, "key", "left_semi")
    after = _sharded(_repeated(references.join(keys, "key", "left_semi"), index.least_docs), index.shards)
    counts, n = materialize_counted(index.counts.join(keys, "key", "left_anti").unionByName(after), "line-counts")
    crossed = (after.join(before, "key", "left_anti").select("shard", "key", F.lit(True).alias("enters"))
               .union(before.join(after, "key", "left_anti").select("shard", "key", F.lit(False))))

    def change(marks: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        table = CuckooFilter(data=marks["marks"].iloc[0]) if len(marks) else CuckooFilter(len(lines))
        for key in lines["key"][~lines["enters"].astype(bool)]:
            table.delete(key)
        fits = all(map(table.insert, lines["key"][lines["enters"].astype(bool)]))
        shard = (marks if len(marks) else lines)["shard"].iloc[:1]
        return pd.DataFrame({"shard": shard, "marks": [table.table.tobytes() if fits else b""]})

    filters = materialize(index.filters.groupBy("shard").cogroup(crossed.groupBy("shard"))
                          .applyInPandas(change, "shard int, marks binary"), "line-filters")
    overfull = filters.where("length(marks) = 0").select("shard")
    rebuilt = counts.join(overfull, "shard", "left_semi").select("shard", "key").groupBy("shard").applyInPandas(
        _build_filter, "shard int, marks binary")
    filters = materialize(filters.where("length(marks) > 0").unionByName(rebuilt), "line-filters")
    return replace(index, references=references, counts=counts, filters=filters, n_repeated=n, changes=changes)


def _possible_by_shard(index: LineIndex) -> DataFrame:
    """References that pass the filters, each sent to the filter of its shard.

    A shard with many references, such as that of a line which a third of all
    documents hold, is dealt over several tasks with a copy of the filter each.
    """
    references = _sharded(index.references, index.shards)
    copies = materialize(references.groupBy("shard").agg((F.count("*") / FILTER_ROWS).cast("long").alias("copies")), "line-shards")
    dealt = join_small(references, copies, ["shard"], materialized=True, rows=index.shards).select(
        "shard", F.pmod(F.xxhash64("doc_id"), F.col("copies") + 1).alias("copy"), "key", "doc_id")
    filters = index.filters.join(copies, "shard").select("shard", F.explode(F.sequence(F.lit(0).cast("long"), "copies")).alias("copy"), "marks")

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, table = None, None
        for rows in batches:
            for own, part in rows.groupby("shard", sort=False):
                if part["marks"].iloc[0] is not None:
                    shard, table = own, CuckooFilter(data=part["marks"].iloc[0])
                part = part[part["marks"].isna()]
                if own == shard and len(part):
                    yield part[table.contains(list(part["key"]))][["key", "doc_id"]]

    both = dealt.unionByName(filters, allowMissingColumns=True).repartition("shard", "copy")
    return both.sortWithinPartitions("shard", "copy", F.col("marks").isNull()).mapInPandas(
        passing, dealt.select("key", "doc_id").schema)


def _possible(index: LineIndex) -> DataFrame:
    """References that pass the filters."""
    size = index.filters.agg(F.sum(F.length("marks"))).first()[0] or 0
    if size > FILTER_BYTES:
        return _possible_by_shard(index)
    marks = index.references.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["marks"]) for r in index.filters.collect()})

    @F.pandas_udf("boolean")
    def passes(shards: pd.Series, keys: pd.Series) -> pd.Series:
        out = np.zeros(len(keys), bool)
        for shard, rows in shards.groupby(shards).groups.items():
            if shard in marks.value:
                at = shards.index.get_indexer(rows)
                out[at] = CuckooFilter(data=marks.value[shard]).contains(list(keys.iloc[at]))
        return pd.Series(out)

    return _sharded(index.references, index.shards).where(passes("shard", "key")).select("key", "doc_id")


def _without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
    rows = []
    for text, drop in zip(texts, keys):
        if text is None:
            rows.append((None, 0))
            continue
        lines, drop = text.encode("utf-8", "replace").split(b"\n"), set(drop)
        kept = [line for line in lines if line_key(line) not in drop]
        rows.append((b"\n".join(kept).decode("utf-8"), len(lines) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, index: LineIndex | None = None, id_col: str = "doc_id", text_col: str = "text",
                        dropped_col: str = "n_dropped") -> DataFrame:
    """``docs`` without the lines that at least ``index.least_docs`` indexed documents hold.

    The document with the largest id keeps such a line.  Lines are compared
    without outer white space and in lower case; shorter ones than 40
    characters stay.  All columns are kept, ``dropped_col`` is added.  Null
    and empty texts stay as they are.  Rows that share an id each count as a
    document and keep or lose lines together; rows without id lose repeated
    lines only if another document keeps them.
    """
    index = index or build_index(docs, id_col, text_col)
    held = join_small(_possible(index), index.counts.select("key", "keeper"), ["key"], materialized=True, rows=index.n_repeated)
    drops = (held.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).where("keeper is not null")
             .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("key").alias("__keys")))
    joined = docs.join(by_merge(materialize(drops, "line-drops")), F.col(id_col).eqNullSafe(F.col("__id")), "left")
    result = F.pandas_udf(_without, "text string, n_dropped long")(F.when(F.col("__keys").isNotNull(), F.col(text_col)), F.col("__keys"))
    return (joined.withColumn("__result", result)
            .withColumn(text_col, F.coalesce("__result.text", text_col))
            .withColumn(dropped_col, F.coalesce("__result.n_dropped", F.lit(0)).cast("long"))
            .drop("__id", "__keys", "__result"))
