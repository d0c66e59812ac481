"""Finding license notices, also misspelt or slightly reworded ones.

Texts are searched as lower-case words joined by single spaces.  A notice may
differ from its wording by a few characters.  It is cut into one part more than
the errors allowed, so at least one part stands in the text unchanged: these
parts are looked up all at once, and only around a hit does the ``regex``
library match the whole notice with a bounded number of errors.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import row_blocks, word_pattern

WORDS = word_pattern(b"0123456789abcdefghijklmnopqrstuvwxyz")
#: Phrases that count wherever their words stand side by side.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Characteristic wording of common notices.
NOTICES = {
    "licensed under the apache license version": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "this work is licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution": "cc-by",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
    "licensed under a creative commons attribution noncommercial sharealike": "cc-by-nc-sa",
    "licensed under a creative commons attribution noderivatives": "cc-by-nd",
    "licensed under a creative commons attribution noncommercial noderivatives": "cc-by-nc-nd",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Names that a notice must hold as they are, since a few edits would turn one license into another.
NAMES = frozenset(["affero", "apache", "gnu", "lesser", "mit", "mozilla"])
#: One error is allowed for so many characters of a notice.
CHARS_PER_ERROR = 12


class Match(NamedTuple):
    """A place in a text: words from ``first_word`` to ``last_word``, with the edits it took."""

    label: str
    first_word: int
    last_word: int
    errors: int
    exact: bool
    score: float


def _all_places(pattern, words: str, low: int, high: int) -> list:
    """All matches in a part of ``words``: the best one, then those before and after it."""
    found, parts = [], [(low, high)]
    while parts:
        low, high = parts.pop()
        if low < high and (m := pattern.search(words, low, high)):
            found.append(m)
            parts += [(low, m.start()), (m.end(), high)]
    return sorted(found, key=lambda m: m.start())


def _outermost(matches: list[Match]) -> list[Match]:
    """Matches that no longer one holds: the full name of a license, not its beginning."""
    kept, last = [], -1
    for m in sorted(matches, key=lambda m: (m.first_word, -m.last_word, m.errors)):
        if m.last_word > last:
            kept.append(m)
            last = m.last_word
    return kept


class NoticeSearch:
    """Exact phrases and fuzzy notices over lower-case words joined by spaces."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        import ahocorasick
        import regex

        self.phrases = [(f" {p} ", label) for p, label in phrases.items()]
        self.notices = []
        self.parts = ahocorasick.Automaton()
        starts: dict[str, list[tuple[int, int]]] = {}
        for k, (notice, label) in enumerate(notices.items()):
            errors = len(notice) // CHARS_PER_ERROR
            self.notices.append((notice, label, errors, regex.compile(f"(?b)(?:{regex.escape(notice)}){{e<={errors}}}")))
            cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
            for start, end in zip(cuts, cuts[1:]):
                starts.setdefault(notice[start:end], []).append((k, start))
        for part, places in starts.items():
            self.parts.add_word(part, (len(part), places))
        if starts:
            self.parts.make_automaton()
        self.any_part = bool(starts)

    def search(self, words: str) -> list[Match]:
        """All places in ``words``, which has a space at either end."""
        found, notices = [], []
        spaces = functools.cache(lambda: np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), "<u4") == 32))
        for phrase, label in self.phrases:
            at = words.find(phrase)
            while at >= 0:
                first = int(np.searchsorted(spaces(), at))
                found.append(Match(label, first, first + phrase.count(" ") - 2, 0, True, 1.0))
                at = words.find(phrase, at + 1)
        places: dict[int, list[tuple[int, int]]] = {}
        for end, (length, starts) in self.parts.iter(words) if self.any_part else ():
            for k, start in starts:
                begin = end + 1 - length - start  # where the whole notice would begin without errors
                errors, size = self.notices[k][2], len(self.notices[k][0])
                spans = places.setdefault(k, [])
                low, high = max(0, begin - errors), begin + size + errors
                if spans and low <= spans[-1][1]:
                    spans[-1] = min(low, spans[-1][0]), max(high, spans[-1][1])
                else:
                    spans.append((low, high))
        for k, spans in places.items():
            notice, label, _, pattern = self.notices[k]
            for low, high in spans:
                for m in _all_places(pattern, words, low, high):
                    if not NAMES.intersection(notice.split()) <= set(m.group().split()):
                        continue
                    edits = sum(m.fuzzy_counts)
                    first = int(np.searchsorted(spaces(), m.start() + (words[m.start()] == " "))) - 1
                    notices.append(Match(label, first, first + m.group().strip().count(" "), edits, False, 1 - edits / len(notice)))
        return found + _outermost(notices)


@functools.lru_cache(maxsize=4)
def _prepared(phrases: tuple[tuple[str, str], ...], notices: tuple[tuple[str, str], ...]) -> NoticeSearch:
    return NoticeSearch(dict(phrases), dict(notices))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``matches`` for every text.

    ``matches`` is an array of structs: ``label``, ``first_word``,
    ``last_word`` (words count from 0), ``errors``, ``exact`` (a phrase, not a
    notice) and ``score``.  It is empty for texts without notice and for null
    texts.  Repeated rows give repeated results.
    """
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()),
                       ("exact", pa.bool_()), ("score", pa.float64())])
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema[id_col].dataType)), ("n_words", pa.int64()), ("matches", pa.list_(match))])
    wanted = tuple(phrases.items()), tuple(notices.items())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _prepared(*wanted)
        for ids, texts in row_blocks(batches):
            words = [WORDS.findall((t or b"").lower()) for t in texts]
            found = [searcher.search(f" {b' '.join(w).decode('utf-8', 'replace')} ") for w in words]
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "n_words": [len(w) for w in words],
                                              "matches": [[m._asdict() for m in f] for f in found]}, schema=schema)

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, matches array<struct<label: string, "
              "first_word: long, last_word: long, errors: long, exact: boolean, score: double>>")
