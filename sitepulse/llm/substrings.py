"""Removing long passages that an earlier document has, found by fixed-block anchors.

Every document is cut into blocks of 25 words that do not overlap, its anchors,
and every run of 25 consecutive words of every document is held against them.
A passage of 50 words always contains a whole anchor of either document, so
only passages around an anchor that another document has, too, can be
repeated.  Each hit is extended over the passages of 50 words around it, which
are compared by 64-bit digests; neighbouring repeated passages join into the
longest repeat.

Digests are packed by task and dealt out by their own value, so that a task
sees a bounded part of the corpus.  Copies within a task are settled there, so
a passage that a third of all documents share doesn't meet in one place.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.corpus import ASCII_SPACE, by_merge, row_blocks
from sitepulse.operators.joins import materialize

PASSAGE = 50
ANCHOR = PASSAGE // 2
#: Characters of text for each shard of digests.
SHARD_CHARS = 16 << 20
#: Digests that a task gathers before it packs them into one row for each shard.
PACKED = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(b"[^" + re.escape(ASCII_SPACE) + b"]+")


def word_digests(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def run_digests(words: np.ndarray, length: int) -> np.ndarray:
    """Digest of every run of ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    # a run is put together from runs whose lengths are powers of two
    total, done, part, size = None, 0, words, 1
    with np.errstate(over="ignore"):
        while True:
            if length & size:
                end = len(words) - length + 1
                piece = part[done:done + end]
                total = piece.copy() if total is None else total * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + piece
                done += size
            if done == length:
                break
            part = part[:len(part) - size] * np.uint64(pow(int(_FACTOR), size, 1 << 64)) + part[size:]
            size *= 2
        total ^= total >> np.uint64(31)
        total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(32)


def _group_starts(ordered: np.ndarray) -> np.ndarray:
    """Where each group of equal values begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)


def _spread(values: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """One value for each group, repeated for all its members."""
    return np.repeat(values, np.diff(np.append(starts, length)))


def _shared_anchors(docs: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mask of the anchors (tag 1) that stand in another document, too."""
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    return _spread(several, starts, len(docs)) & (tags == 1)


def _later_copies(docs: np.ndarray, tags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mask of the passages that a document with a smaller id has, too."""
    return _spread(np.minimum.reduceat(docs, starts), starts, len(docs)) < docs


def _anchor_witnesses(owner: np.ndarray, docs: np.ndarray, digests: np.ndarray, tags: np.ndarray, starts: np.ndarray):
    """What other blocks must know of the runs in this one: at most two documents for each digest.

    Anchors that two documents of the block share are settled, so only those of one document ask for an answer.
    """
    first, last = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
    several = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
    asks = np.where(several, 0, np.maximum.reduceat(tags, starts)).astype(tags.dtype)
    return (np.concatenate([first, last[several]]), np.concatenate([digests[starts], digests[starts][several]]),
            np.concatenate([asks, asks[several]]))


def _first_copies(owner: np.ndarray, docs: np.ndarray, digests: np.ndarray, tags: np.ndarray, starts: np.ndarray):
    """The passages of each digest's first document in this block; all others are settled."""
    open_ = ~_later_copies(docs, tags, starts)
    return owner[open_], digests[open_], tags[open_]


_PACKED_ROWS = "shard long, block long, docs binary, counts binary, digests binary, tags binary"


def _pack(found: Iterator[tuple[int, np.ndarray, np.ndarray]], shards: int, kept: type, value: str,
          pick: Callable, witnesses: Callable) -> Iterator[pa.RecordBatch]:
    """Digests of many documents, packed into one row for each shard, for (document, digests, tags).

    A block of documents is first searched by itself.  What ``pick`` finds
    there goes on as a row without digests, and only ``witnesses`` of the
    others meet those of other blocks.  So a passage that very many documents
    share comes once or twice from each block, not once from each document.
    """
    partition, number = TaskContext.get().partitionId(), 0
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        held.sort(key=lambda item: item[0])
        ids = np.array([d for d, _, _ in held], np.int64)
        digests, tags = (np.concatenate([h[i] for h in held]) for i in (1, 2))
        order = np.argsort(digests)
        owner, digests, tags = np.repeat(np.arange(len(held)), [len(g) for _, g, _ in held])[order], digests[order], tags[order]
        starts = _group_starts(digests)
        settled = pick(ids[owner], tags, starts)
        rows: dict[str, list] = {name.split()[0]: [] for name in _PACKED_ROWS.split(", ")}

        def add(shard: int, owner: np.ndarray, digests: bytes, tags: bytes) -> None:
            at = _group_starts(owner)
            counts = np.diff(np.append(at, len(owner))).astype(np.uint32)
            for name, cell in zip(rows, (shard, (partition << 32) + number, ids[owner[at]].tobytes(), counts.tobytes(), digests, tags)):
                rows[name].append(cell)

        if settled.any():
            by_owner = np.flatnonzero(settled)[np.argsort(owner[settled])]
            add((partition + number) % shards, owner[by_owner], b"", (digests.astype(kept) if value == "digests" else tags)[by_owner].tobytes())
        owner, digests, tags = witnesses(owner, ids[owner], digests, tags, starts)
        shard = (digests >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
        order = np.argsort(shard << np.uint64(32) | owner.astype(np.uint64))
        owner, digests, tags = owner[order], digests[order].astype(kept), tags[order]
        bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            part = slice(bounds[k], bounds[k + 1])
            add(k, owner[part], digests[part].tobytes(), tags[part].tobytes())
        return pa.RecordBatch.from_pydict(rows, schema=pa.schema(
            [(name, pa.int64() if name in ("shard", "block") else pa.binary()) for name in rows]))

    for item in found:
        held.append(item)
        size += len(item[1])
        if size > PACKED:
            yield flush()
            held, size, number = [], 0, number + 1
    if held:
        yield flush()


def _search_shards(packed: DataFrame, kept: type, tag: type, value: str, pick: Callable) -> DataFrame:
    """``doc`` and ``found``: per document, the digests or tags (``value``) that ``pick`` chooses.

    Each shard answers every block with one row, and a block's answers are then told apart by document.
    """
    answer = "block long, docs binary, counts binary, found binary"

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        passed = rows[rows["digests"].str.len() == 0]
        out = list(zip(passed["block"], passed["docs"], passed["counts"], passed["tags"]))
        rows = rows[rows["digests"].str.len() > 0]
        if len(rows):
            docs = _documents(rows)
            digests, tags = np.frombuffer(b"".join(rows["digests"]), kept), np.frombuffer(b"".join(rows["tags"]), tag)
            order = np.argsort(digests)
            chosen = np.sort(order[pick(docs[order], tags[order], _group_starts(digests[order]))])
            values = (digests if value == "digests" else tags)[chosen]
            ends = np.searchsorted(chosen, np.cumsum(rows["tags"].str.len() // np.dtype(tag).itemsize))
            for block, start, end in zip(rows["block"], np.append(0, ends[:-1]), ends):
                if end > start:
                    at = _group_starts(own := docs[chosen[start:end]])
                    counts = np.diff(np.append(at, len(own))).astype(np.uint32)
                    out.append((block, own[at].tobytes(), counts.tobytes(), values[start:end].tobytes()))
        return pd.DataFrame(out, columns=["block", "docs", "counts", "found"])

    def by_document(rows: pd.DataFrame) -> pd.DataFrame:
        docs = _documents(rows)
        values = np.frombuffer(b"".join(rows["found"]), kept if value == "digests" else tag)
        order = np.argsort(docs)
        at = _group_starts(docs[order])
        return pd.DataFrame({"doc": docs[order][at], "found": [v.tobytes() for v in np.split(values[order], at[1:])]})

    answers = packed.groupBy("shard").applyInPandas(choose, answer)
    return answers.groupBy("block").applyInPandas(by_document, "doc long, found binary")


def _documents(rows: pd.DataFrame) -> np.ndarray:
    """The document of each digest in packed rows."""
    return np.repeat(np.frombuffer(b"".join(rows["docs"]), np.int64), np.frombuffer(b"".join(rows["counts"]), np.uint32))


def _anchor_digests(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all runs of anchor length, and a mask of the anchors among them."""
    runs = run_digests(word_digests(words), ANCHOR)
    return runs, (np.arange(len(runs)) % ANCHOR == 0).astype(np.uint8)


def _without(text: str | None, found: np.ndarray | None) -> tuple[str, int, int]:
    if not text or found is None:
        return text or "", len(text.encode("utf-8", "replace").split()) if text else 0, 0
    whole = text.encode("utf-8", "replace")
    words = [m.span() for m in _WORD.finditer(whole)]
    change = np.zeros(len(words) + 1, np.int64)
    for starts in found:
        starts = np.frombuffer(starts, np.uint32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + PASSAGE, -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).tolist()
    kept, at = [], 0
    for first, end in zip(edges[::2], edges[1::2]):
        kept.append(whole[at:words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, whole[at:]]).decode("utf-8"), len(words), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           words_col: str = "n_words", removed_col: str = "n_removed") -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id has.

    A passage is 50 consecutive words of one document; words are cut at ASCII
    white space.  A passage goes with the white space inside it; everything
    else, line breaks and indentation included, stays as it is.  Passages are
    judged on the texts as given.  All columns are kept, ``words_col`` and
    ``removed_col`` are added.  Null texts become empty.  Ids must be whole
    numbers; rows that share an id are never copies of each other, and rows
    without id keep their words.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).dropna()
    shards = 1 + int(texts.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARS

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((doc, *_anchor_digests(text.split())) for ids, block in row_blocks(batches) for doc, text in zip(ids, block))
        yield from _pack((f for f in found if len(f[1])), shards, np.uint32, "digests", _shared_anchors, _anchor_witnesses)

    hits = _search_shards(texts.mapInArrow(anchors, _PACKED_ROWS), np.uint32, np.uint8, "digests", _shared_anchors)
    hits = materialize(hits.groupBy("doc").agg(F.collect_list("found").alias("hits")), "shared-anchors")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def around() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            for ids, block, shared in row_blocks(batches):
                for doc, text, parts in zip(ids, block, shared):
                    words = word_digests(text.split())
                    runs = run_digests(words, PASSAGE)
                    own = run_digests(words, ANCHOR)[::ANCHOR].astype(np.uint32)
                    at = ANCHOR * np.flatnonzero(np.isin(own, np.frombuffer(b"".join(parts), np.uint32)))
                    near = np.zeros(len(runs) + 1, np.int64)
                    np.add.at(near, np.minimum(np.maximum(at - ANCHOR, 0), len(runs)), 1)
                    np.add.at(near, np.minimum(at + 1, len(runs)), -1)
                    starts = np.flatnonzero(np.cumsum(near[:-1]))
                    if len(starts):
                        yield doc, runs[starts], starts.astype(np.uint32)

        yield from _pack(around(), shards, np.uint64, "tags", _later_copies, _first_copies)

    copies = _search_shards(texts.join(by_merge(hits), "doc").mapInArrow(passages, _PACKED_ROWS), np.uint64, np.uint32, "tags",
                            _later_copies)
    copies = materialize(copies.groupBy(F.col("doc").alias("__doc")).agg(F.collect_list("found").alias("__found")), "later-copies")

    def clean(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, f) for t, f in zip(texts, found)], columns=["text", "n", "removed"])

    joined = docs.join(by_merge(copies), F.col(id_col).cast("long") == F.col("__doc"), "left")
    cleaned = F.pandas_udf(clean, "text string, n long, removed long")(F.col(text_col), F.col("__found"))
    return (joined.withColumn("__result", cleaned).withColumn(text_col, F.col("__result.text"))
            .withColumn(words_col, F.col("__result.n")).withColumn(removed_col, F.col("__result.removed"))
            .drop("__doc", "__found", "__result"))
