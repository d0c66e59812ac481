"""Token ids of whole texts, looked up chunk by chunk.

Byte-level BPE first cuts a text into pre-tokens (a word with the space before
it, a run of digits, a run of signs, white space) and merges bytes only within
one.  No pre-token crosses the border in front of a single space that precedes
a non-space character, nor the borders of white-space runs, so a text can be
cut there and each distinct chunk encoded once per worker.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Sequence

import numpy as np

#: How a text is cut before merging: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE = r"\t-\r \x85\xa0  -     　"
_CHUNKS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Chunks longer than this are encoded anew each time, so the table's memory stays bounded.
_LONGEST_KEPT = 64


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode_chunks`` maps a list of strings to their id lists.  At most
    ``remembered`` chunks are kept; a full table is dropped and filled again.
    """

    def __init__(self, encode_chunks: Callable[[Sequence[str]], Sequence[Sequence[int]]],
                 remembered: int = 600_000):
        self._encode_chunks = encode_chunks
        self._remembered = remembered
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        chunks = _CHUNKS.findall(text)
        known = self._known
        ids = list(map(known.get, chunks))
        if None in ids:
            new = list({c for c, i in zip(chunks, ids) if i is None})
            fresh = dict(zip(new, (np.asarray(i, "<u4").tobytes() for i in self._encode_chunks(new))))
            ids = [fresh[c] if i is None else i for c, i in zip(chunks, ids)]
            if len(known) > self._remembered:
                known.clear()
            known.update((c, i) for c, i in fresh.items() if len(c) <= _LONGEST_KEPT)
        return b"".join(ids)


#: The characters that byte-level tokenizer files write for bytes 0 to 255: printable ones stand for themselves.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + k): b for k, b in enumerate(_OTHERS)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Merge ranks by byte string, and the strings of special tokens, of a byte-level BPE file of the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return {bytes(map(_BYTES.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if token not in special}, special


@functools.lru_cache(maxsize=1)
def tokenizer_encoder(path: str) -> ChunkEncoder:
    """Encoder for a byte-level BPE file of the ``tokenizers`` library, with the ids that library gives.

    The vocabulary is read by ``tokenizers``; merging is done by ``tiktoken``,
    which takes a tenth of the time.  This needs ids in merge order, as
    byte-level vocabularies have them.  One encoder is kept for each worker.  Special tokens in a text are plain text.
    """
    import tiktoken

    ranks, _ = read_vocabulary(path)
    encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return ChunkEncoder(lambda chunks: list(map(encoding.encode_ordinary, chunks)))
