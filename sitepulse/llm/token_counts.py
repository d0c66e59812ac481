"""Token counts of every prefix of a text, by dynamic programming over byte-level BPE.

The encoding of a prefix is the encoding of a shorter prefix and one more token.
That token is the only one ending there that stays apart from the token before
it when both are merged together.  So one walk over a text, with all vocabulary
entries ending at each byte at hand, gives the exact count of every prefix.

The stored counts answer later questions without encoding again: how many
tokens a text cut at some character has (:func:`tokens_within_chars`), and how
much of it fits a budget of tokens (:func:`chars_within_tokens`).
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import row_blocks
from sitepulse.llm.tokens import SPLIT_PATTERN, read_vocabulary

#: A word with all white space before it, or white space at the end.  What comes before such a
#: part has no influence on its tokens, nor on those of its prefixes.
PARTS = regex.compile(r"\s*\S+|\s+")
#: Parts longer than this are counted anew each time, and full tables are dropped, so memory stays bounded.
LONGEST_KEPT = 64
MOST_KEPT = 500_000
#: Rank of what the vocabulary lacks.
NEVER = 1 << 32


class PrefixCounter:
    """Counts the tokens of all prefixes of texts for one vocabulary.

    ``ranks`` maps byte strings to merge ranks; each of ``special`` is one
    token wherever its string stands in a text.
    """

    def __init__(self, ranks: dict[bytes, int], special: list[str]):
        self._ranks = ranks
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or "(?!)")
        self._split = regex.compile(SPLIT_PATTERN)
        self._spaces = regex.compile(r"\s*")
        self._endings = ahocorasick.Automaton()
        for token in ranks:
            self._endings.add_word(token.decode("latin-1"), token)
        self._endings.make_automaton()
        self._parts: dict[str, bytes] = {}
        self._tokens = functools.lru_cache(maxsize=MOST_KEPT)(self._count_token)
        self._apart = functools.lru_cache(maxsize=MOST_KEPT)(self._stay_apart)

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether merging the bytes of both tokens ends with exactly these two; ``left`` may be empty."""
        data, cuts = left + right, list(range(len(left) + len(right) + 1))
        while found := [self._ranks.get(data[a:b], NEVER) for a, b in zip(cuts, cuts[2:])]:
            first = min(found)
            if first == NEVER:
                break
            at = found.index(first) + 1
            if cuts[at] == len(left):
                return False
            del cuts[at]
        return len(cuts) == 2 + bool(left)

    def _count_token(self, text: str) -> list[int]:
        """Counts after each character of text that the split pattern leaves whole."""
        data, apart = text.encode(), self._apart
        last, counts = [b""] * (len(data) + 1), [0] * (len(data) + 1)
        for end, token in self._endings.iter(data.decode("latin-1")):
            end += 1
            if not last[end]:
                start = end - len(token)
                if apart(last[start], token):
                    last[end], counts[end] = token, counts[start] + 1
        if len(data) == len(text):
            return counts[1:]
        return [counts[end] for end in itertools.accumulate(len(c.encode()) for c in text)]

    def _count_part(self, part: str) -> bytes:
        counts: list[int] = []
        for token in self._split.findall(part):
            done = counts[-1] if counts else 0
            found = self._tokens(token) if len(token) <= LONGEST_KEPT else self._count_token(token)
            counts += [done + n for n in found] if done else found
            if len(token) == 3 and token[0] == "'" and token[1:].isalpha():
                counts[-2] = done + 2  # a contraction cut short is a sign and a letter
        if part[:1].isspace() and part[1:2].isspace():
            # at the end of a text, white space stays whole
            spaces = self._spaces.match(part).group()
            counts[:len(spaces)] = self._count_token(spaces)
        return np.array(counts, "<u4").tobytes()

    def _count_plain(self, text: str) -> np.ndarray:
        known, parts = self._parts, PARTS.findall(text)
        counts = list(map(known.get, parts))
        if None in counts:
            new = {p: self._count_part(p) for p in {p for p, c in zip(parts, counts) if c is None}}
            counts = [new[p] if c is None else c for p, c in zip(parts, counts)]
            if len(known) > MOST_KEPT:
                known.clear()
            known.update((p, c) for p, c in new.items() if len(p) <= LONGEST_KEPT)
        lengths = np.fromiter(map(len, counts), np.int64, len(counts)) // 4
        joined = np.frombuffer(b"".join(counts), "<u4")
        totals = joined[np.cumsum(lengths) - 1]
        return joined + np.repeat(np.cumsum(totals) - totals, lengths).astype("<u4")

    def count(self, text: str) -> np.ndarray:
        """The number of tokens of each prefix of a text, from its first character to all of it."""
        counts, start, done = [np.zeros(0, "<u4")], 0, 0
        for found in self._special.finditer(text):
            # up to its last character, a special string is plain text; then it is one token
            plain = self._count_plain(text[start:found.end()])
            before = found.start() - start
            plain[-1] = (plain[before - 1] if before else 0) + 1
            counts.append(plain + np.uint32(done))
            start, done = found.end(), int(counts[-1][-1])
        if start < len(text):
            counts.append(self._count_plain(text[start:]) + np.uint32(done))
        return np.concatenate(counts)


@functools.lru_cache(maxsize=1)
def load_counter(path: str) -> PrefixCounter:
    """The counter of a byte-level BPE file of the ``tokenizers`` library; one is kept for each worker."""
    return PrefixCounter(*read_vocabulary(path))


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every prefix of every text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``prefix_tokens``, an array of
    int with one count for each character: element k is the number of tokens
    of the first k characters.  Counts can go down by a character that
    completes a longer token.  Strings of special tokens count as that token.
    A null or empty text has no prefixes.  Repeated rows give repeated
    results; other columns of ``docs`` are ignored.
    """
    fields = pa.schema([("doc_id", to_arrow_type(docs.schema[id_col].dataType)), ("n_bytes", pa.int64()),
                        ("prefix_tokens", pa.list_(pa.int32()))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(tokenizer_path)
        for ids, texts in row_blocks(batches):
            counts = [counter.count((t or b"").decode("utf-8", "replace")) for t in texts]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            values = pa.array(np.concatenate(counts).view(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(ids, fields.field("doc_id").type),
                                              pa.array([len(t or b"") for t in texts], pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends), values)], schema=fields)

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"doc_id {id_type}, n_bytes long, prefix_tokens array<int>")


def tokens_within_chars(counts: Column, chars: Column | int) -> Column:
    """Tokens of the first ``chars`` characters of a text (of all of it, if it has fewer), from its stored counts."""
    at = F.least(F.size(counts), F.lit(chars) if isinstance(chars, int) else chars)
    return F.when(at > 0, F.element_at(counts, F.greatest(at, F.lit(1)))).otherwise(0).cast("long")


def chars_within_tokens(counts: Column, budget: Column | int) -> Column:
    """The most characters that a text can keep with at most ``budget`` tokens, from its stored counts."""
    budget = F.lit(budget) if isinstance(budget, int) else budget
    fitting = F.transform(counts, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    everything = tokens_within_chars(counts, F.size(counts)) <= budget
    return F.when(everything, F.size(counts)).otherwise(F.array_max(fitting)).cast("long")
