"""Packing documents into fixed-size training windows by the sum-of-squares rule.

Each task packs its own documents online.  ``counts[h]`` holds how many open
windows are filled to level ``h``; a piece goes to the level that leaves the
sum of the squared counts smallest, which keeps the levels varied, so that
most later pieces find a window that they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import row_blocks
from sitepulse.llm.tokens import tokenizer_encoder

Piece = tuple[object, int, bytes, int]  # document, start in it, ids, the document's length


class SquaresPacker:
    """Fills windows of ``size`` tokens; yields each window's pieces when it is full."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self._open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def level_for(self, length: int) -> int:
        """The fill level (0: a new window) at which a piece adds least to the sum of squares."""
        most = self.size - length
        below, above = self.counts[:most + 1], self.counts[length:]
        change = 2 * (above - below) + 2
        change[-1] = 1 - 2 * below[-1]  # a full window is no longer counted
        change[1:][below[1:] == 0] = np.iinfo(np.int64).max
        change[0] = 2 * above[0] + 1 if length < self.size else 0
        return most - int(np.argmin(change[::-1]))  # of equals, the fullest

    def add(self, piece: Piece) -> list[Piece] | None:
        """Place one piece of at most ``size`` tokens; the window's pieces if that fills it."""
        length = len(piece[2]) // 4
        level = self.level_for(length)
        window = self._open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self._open[level + length].append(window)
        return None

    def close(self) -> Iterator[list[Piece]]:
        """The windows still open, topped up from the emptiest among them.

        Only here are short documents cut.  The last window is cut into
        windows whose lengths are powers of two, which need no padding.
        """
        left = [w for level in self._open for w in level]
        self.__init__(self.size)
        first = 0
        while first < len(left):
            window = left.pop()
            room = self.size - sum(len(p[2]) // 4 for p in window)
            while room and first < len(left):
                doc, start, ids, total = left[first].pop()
                taken = min(room, len(ids) // 4)
                window.append((doc, start, ids[:4 * taken], total))
                if 4 * taken < len(ids):
                    left[first].append((doc, start + taken, ids[4 * taken:], total))
                first += not left[first]
                room -= taken
            if not room:
                yield window
                continue
            rest = self.size - room
            while rest:
                room = part = 1 << rest.bit_length() - 1
                head = []
                while room:
                    doc, start, ids, total = window.pop(0)
                    taken = min(room, len(ids) // 4)
                    head.append((doc, start, ids[:4 * taken], total))
                    if 4 * taken < len(ids):
                        window.insert(0, (doc, start + taken, ids[4 * taken:], total))
                    room -= taken
                yield head
                rest -= part


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """Pack all texts into windows of at most ``size`` tokens.

    Every document is its token ids followed by ``end_id``; a null or empty
    text is that id alone.  Documents longer than a window are cut into full
    windows and a rest.  Returns one row per piece: ``doc_id``, ``start``,
    ``length``, ``ids`` (left out unless ``keep_ids``), ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset``.  Windows are full, but for
    at most ten for each task, whose lengths are powers of two.  Repeated rows
    are packed as documents of their own; other columns are ignored.
    """
    fields = {"doc_id": to_arrow_type(docs.schema[id_col].dataType), "start": pa.int64(), "length": pa.int64(),
              "ids": pa.list_(pa.int32()), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(),
              "sequence_id": pa.int64(), "offset": pa.int64()}
    if not keep_ids:
        del fields["ids"]
    end = np.array([end_id], "<u4").tobytes()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encoder, packer = tokenizer_encoder(tokenizer_path), SquaresPacker(size)
        for docs_, texts in row_blocks(batches):
            for doc, text in zip(docs_, texts):
                ids = encoder.encode((text or b"").decode("utf-8", "replace")) + end
                for start in range(0, len(ids), 4 * size):
                    full = packer.add((doc, start // 4, ids[start:start + 4 * size], len(ids) // 4))
                    if full:
                        yield full
        yield from packer.close()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows: dict[str, list] = {name: [] for name in fields}
        for number, window in enumerate(windows(batches)):
            offset = 0
            for doc, start, ids, total in window:
                length = len(ids) // 4
                row = {"doc_id": doc, "start": start, "length": length, "ids_crc32": zlib.crc32(ids),
                       "doc_tokens": total, "sequence_id": first + number, "offset": offset}
                if keep_ids:
                    row["ids"] = np.frombuffer(ids, "<u4")
                for name, value in row.items():
                    rows[name].append(value)
                offset += length
            if len(rows["doc_id"]) >= 4096:
                yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(list(fields.items())))
                rows = {name: [] for name in fields}
        yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(list(fields.items())))

    schema = ", ".join(f"{n} {docs.schema[id_col].dataType.simpleString() if n == 'doc_id' else 'array<int>' if n == 'ids' else 'long'}"
                       for n in fields)
    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def default_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file in a tokenizer folder (by default that of ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
