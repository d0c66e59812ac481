"""Byte-level BPE through a sentencepiece model built from a rank table.

A rank table lists byte strings in merge order.  Each byte is written as one
printable character, so every byte string becomes a sentencepiece piece whose
score is its negative rank: merging the best-scored neighbours first is then
merging the lowest rank first.  The model is serialised here, field by field;
nothing is trained.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import row_blocks
from sitepulse.llm.tokens import SPLIT_PATTERN, ChunkEncoder

#: Character for each byte: 256 letters from one Unicode block, so that none is white space.
BYTE_CHARS = "".join(chr(0x4E00 + b) for b in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings and ranks of a rank file (base64 string, space, rank per line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def to_chars(data: bytes) -> str:
    """Bytes as printable characters, one for each."""
    return data.decode("latin-1").translate(_TO_CHARS)


_TO_CHARS = dict(enumerate(BYTE_CHARS))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def build_model(ranks: dict[bytes, int]) -> bytes:
    """Serialised sentencepiece BPE model: piece 0 is unknown, piece r + 1 has rank r's bytes.

    Ranks must be 0 to n - 1.  The last piece is a line end, which merges with
    nothing, so that one call can encode many short texts.
    """
    unknown, user_defined, unused_id, bpe = 2, 4, (1 << 64) - 1, 2
    pieces = [_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))]
    for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[token] != rank:
            raise ValueError(f"rank {rank} is missing")
        pieces.append(_field(1, _field(1, to_chars(token).encode()) + _field(2, float(-rank))))
    pieces.append(_field(1, _field(1, b"\n") + _field(2, 0.0) + _field(3, user_defined)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + b"".join(
        _field(n, i) for n, i in ((40, 0), (41, unused_id), (42, unused_id), (43, unused_id)))
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes text to ranks and decodes ranks to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex
        import sentencepiece

        self._ranks = ranks
        self._split = regex.compile(SPLIT_PATTERN)
        self._model = sentencepiece.SentencePieceProcessor(model_proto=build_model(ranks))
        chars = {c: bytes([b]) for b, c in enumerate(BYTE_CHARS)}
        pieces = (self._model.id_to_piece(i) for i in range(1, len(ranks) + 1))
        self._bytes = np.array([b"".join(map(chars.__getitem__, piece)) for piece in pieces], object)
        self._chunks = ChunkEncoder(self._encode_chunks)

    def _encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        out: list[list[int]] = [[] for _ in chunks]
        merge: list[tuple[int, int]] = []
        texts = []
        for k, chunk in enumerate(chunks):
            # most chunks are a word, which the pattern leaves whole; asking for letters takes far less time
            for token in [chunk] if chunk.removeprefix(" ").isalpha() else self._split.findall(chunk):
                data = token.encode()
                # a pre-token that is itself in the table is one id, even where merges would not lead to it
                if (rank := self._ranks.get(data)) is None:
                    merge.append((k, len(out[k])))
                    texts.append(to_chars(data))
                out[k].append(rank)
        for (k, at), ids in zip(reversed(merge), reversed(self._merge(texts))):
            out[k][at:at + 1] = ids
        return out

    def _merge(self, texts: list[str]) -> list[list[int]]:
        """Ranks of each text.  A thousand share a call, as calls for single words take longer than their merges."""
        found = []
        for start in range(0, len(texts), 1000):
            ids = np.array(self._model.encode("\n".join(texts[start:start + 1000]))) - 1
            ends = [*np.flatnonzero(ids == len(self._ranks)).tolist(), len(ids)]
            ids = ids.tolist()
            found += [ids[a:b] for a, b in zip([0, *[end + 1 for end in ends]], ends)]
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ranks of a text, unsigned 32-bit."""
        return np.frombuffer(self._chunks.encode(text), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a list of ranks."""
        return b"".join(self._bytes[ids].tolist())


@functools.lru_cache(maxsize=1)
def load_model(path: str) -> ByteBpe:
    """The model of a rank file; one is kept for each worker."""
    return ByteBpe(read_ranks(path))


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    Returns ``doc_id``, ``ids`` (array of int; left out unless ``keep_ids``),
    ``n_tokens``, ``ids_sha256`` (over little-endian unsigned 32-bit ids) and
    ``decoded_sha256``.  A null text is an empty one: no ids.  Repeated rows
    give repeated results; other columns of ``docs`` are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(ranks_path)
        for ids, texts in row_blocks(batches):
            tokens = [model.encode((t or b"").decode("utf-8", "replace")) for t in texts]
            columns = {"doc_id": ids}
            if keep_ids:
                columns["ids"] = tokens
            columns |= {"n_tokens": [len(t) for t in tokens],
                        "ids_sha256": [hashlib.sha256(t.tobytes()).hexdigest() for t in tokens],
                        "decoded_sha256": [hashlib.sha256(model.decode(t)).hexdigest() for t in tokens]}
            yield pa.RecordBatch.from_pydict(columns, schema=pa.schema([(c, types[c]) for c in columns]))

    types = {"doc_id": to_arrow_type(docs.schema[id_col].dataType), "ids": pa.list_(pa.int32()),
             "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    schema = f"doc_id {id_type}, " + "ids array<int>, " * keep_ids + "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(encode, schema)


def default_ranks(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder (by default that of ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
