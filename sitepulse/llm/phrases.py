"""Collocations of each language, found by Toivonen's sampling method.

A sample of the texts proposes phrases that may be frequent.  One pass over all
texts then counts these phrases and their negative border, exactly: the border
is every other phrase whose two parts, without its first and without its last
word, were proposed.  A frequent phrase outside both would contain a frequent
phrase of the border.  So where the border holds frequent phrases, one more pass
counts what they open up.  It follows each opened phrase to full length at once,
rare continuations included, so nothing frequent is left to find after it.  The
sample decides whether this pass is needed and how much it counts, never the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import by_merge, row_blocks
from sitepulse.operators.joins import join_small, materialize, materialize_counted

#: Signs that end a piece of text, and the tab, which parts words like a space.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TRANSLATE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + PIECE_ENDS + b"\t", b"abcdefghijklmnopqrstuvwxyz" + b"." * 10 + b" ")
#: Words that a task counts at a time.
BLOCK_WORDS = 1 << 19
#: Share of the documents that proposes phrases.
SAMPLE_SHARE = 0.1
#: Bits of a phrase filter: 16 for each phrase, within these bounds.  A fuller filter lets more phrases be counted.
FEWEST_BITS, MOST_BITS = 1 << 20, 1 << 30
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word_hash(lang: bytes, word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word, len(lang)) ^ xxhash.xxh3_64_intdigest(lang)


class PhraseFilter:
    """A Bloom filter of phrases, asked by the hashes of their words."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits

    @staticmethod
    def places(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The two bits of each phrase in a filter of ``n_bits``, a power of two."""
        mixed = (hashes ^ (hashes >> np.uint64(31))) * _STEP
        return (mixed & np.uint64(n_bits - 1)).astype(np.int64), (mixed >> np.uint64(34)).astype(np.int64) & (n_bits - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        first, second = self.places(hashes, 8 * len(self._bits))
        return (self._bits[first >> 3] >> (first & 7) & self._bits[second >> 3] >> (second & 7) & 1).astype(bool)


def _phrase_hashes(langs: list[bytes], phrases: list[bytes]) -> np.ndarray:
    """One hash for each phrase, from those of its words in turn."""
    mask, out = (1 << 64) - 1, []
    for lang, phrase in zip(langs, phrases):
        found = 0
        for word in phrase.split(b" "):
            found = (found * int(_STEP) + _word_hash(lang, word)) & mask
        out.append(found)
    return np.array(out, np.uint64)


def build_filter(phrases: DataFrame, rows: int) -> PhraseFilter:
    """The filter of a table of phrases (``lang``, ``phrase``); its size is bounded."""
    n_bits = 1 << min(max(16 * rows, FEWEST_BITS), MOST_BITS).bit_length() - 1

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for langs, found in row_blocks(batches, 1 << 14):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(PhraseFilter.places(_phrase_hashes(langs, found), n_bits)))], ["at"])

    at = F.col("at") + 1  # bit positions are counted from 1
    parts = phrases.select("lang", "phrase").mapInArrow(places, "at long").groupBy(
        F.bitmap_bucket_number(at).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    bits = np.zeros(n_bits // 8, np.uint8)
    for part in parts:
        found = np.frombuffer(part["bits"], np.uint8)
        bits[(part["part"] - 1) * len(found):][:len(found)] = found
    return PhraseFilter(bits)


class _Words(dict):
    """Numbers for the words of one language in a block; 0 ends a piece."""

    def __init__(self, lang: int, names: list[bytes], of_word: list[int]):
        super().__init__({b".": 0})
        self._lang, self._names, self._of_word = lang, names, of_word

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self._names)
        self._names.append(word)
        self._of_word.append(self._lang)
        return number


class Block:
    """Texts as numbers of their words, until they are counted."""

    def __init__(self):
        self.size, self._names, self._of_word = 0, [b""], [0]
        self._known: dict[bytes, _Words] = {}
        self._runs: list[np.ndarray] = []

    def add(self, lang: bytes, text: bytes) -> None:
        words = text.translate(_TRANSLATE).replace(b".", b" . ").split()
        words.append(b".")
        if lang not in self._known:
            self._known[lang] = _Words(len(self._known), self._names, self._of_word)
        self._runs.append(np.fromiter(map(self._known[lang].__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def count(self, longest: int, known: PhraseFilter | None, counted: PhraseFilter | None) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases that ``known`` admits and ``counted`` did not.

        A phrase is admitted when both its parts, without its last and without
        its first word, are admitted and in a filter or new in this pass.
        Without filters, all are.
        """
        ids, of_word = np.concatenate(self._runs).astype(np.int64), np.array(self._of_word)
        names, keys = self._names, list(self._known)
        hashes = np.array([0, *(_word_hash(keys[lang], word) for lang, word in zip(self._of_word[1:], names[1:]))], np.uint64)
        yield from _count_grams(ids, names, hashes, of_word, keys, longest, known, counted)


def _count_grams(ids: np.ndarray, names: list[bytes], hashes: np.ndarray, of_word: np.ndarray, keys: list[bytes], longest: int,
                 known: PhraseFilter | None, counted: PhraseFilter | None) -> Iterator[pa.RecordBatch]:
    """Counts by phrase for texts in a row, given each word's name, hash and language (a place in ``keys``)."""
    def rows(which, phrases, counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(which)), phrases, pa.array(counts)],
                                          ["lang", "phrase", "n"])

    at = np.flatnonzero(ids)
    if counted is None:
        seen = np.bincount(of_word[ids[at]], minlength=len(keys))
        yield rows(np.arange(len(keys)), pa.array([b""] * len(keys)), seen)
    gram, phrases, last = ids.copy(), pa.array(names, pa.binary()), np.arange(len(names))
    key, old = hashes[ids], np.full(len(ids), counted is not None)  # all single words are counted at first
    for length in range(1, longest + 1):
        new = np.zeros(len(phrases), bool)
        new[gram[at[~old[at]]]] = True
        if new.any():
            yield rows(of_word[last[new]], phrases.filter(pa.array(new)), np.bincount(gram[at], minlength=len(new))[new])
        if length == longest:
            return
        inside = np.zeros(len(ids) + 1, bool)
        inside[at] = True if known is None else known.has(key[at])
        if counted is not None:
            before = counted.has(key[at])
            inside[at] |= before | ~old[at]  # what is new in this pass is followed whether frequent or not
            old[at] &= before
        at = np.flatnonzero(inside[:-1] & inside[1:])
        word = ids[at + length]
        code, pairs = pd.factorize(gram[at] * len(names) + word)
        last = pairs % len(names)
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(pairs // len(names))),
                                              pa.array(names, pa.binary()).take(pa.array(last)), b" ")
        both = old[at] & old[at + 1]
        gram[at], key[at], old[at] = code, key[at] * _STEP + hashes[word], both


def count_phrases(texts: DataFrame, longest: int, known: PhraseFilter | None = None,
                  counted: PhraseFilter | None = None) -> DataFrame:
    """How often each admitted phrase of up to ``longest`` words occurs, by language.

    ``texts`` has ``lang`` and ``text``.  The phrase without words stands for
    the number of all words.  Phrases that the filter ``counted`` admitted in
    an earlier pass are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = Block()
        for langs, found in row_blocks(batches):
            for lang, text in zip(langs, found):
                block.add(lang, text)
                if block.size >= BLOCK_WORDS:
                    yield from block.count(longest, known, counted)
                    block = Block()
        if block.size:
            yield from block.count(longest, known, counted)

    found = texts.select("lang", "text").mapInArrow(count, "lang binary, phrase binary, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select(
        F.col("lang").cast("string").alias("lang"), F.col("phrase").cast("string").alias("phrase"), "n")


def frequent_phrases(texts: DataFrame, least: int, longest: int, share: float = SAMPLE_SHARE) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more, with exact counts, by language."""
    expected = least * share
    enough = max(2, math.ceil(expected - 2 * math.sqrt(expected)))  # so low that few frequent phrases miss it
    often = lambda found, n: found.where((F.col("n") >= n) | (F.col("phrase") == ""))
    proposed, rows = materialize_counted(often(count_phrases(texts.sample(share, seed=1), longest), enough), "proposed-phrases")
    known = build_filter(proposed, rows)
    frequent = materialize(often(count_phrases(texts, longest, known), least), "frequent-phrases")
    opened, new = materialize_counted(_missing(frequent, known, longest), "border-failures")
    if not new:
        return frequent
    wider = build_filter(proposed.unionByName(opened), rows + new)
    return frequent.unionByName(materialize(often(count_phrases(texts, longest, wider, known), least), "opened-phrases"))


def _missing(found: DataFrame, known: PhraseFilter, longest: int) -> DataFrame:
    """Frequent phrases that were not proposed, and may be part of longer ones."""
    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.cast(pa.binary()).to_pylist() for c in batch.columns[:2]]
            yield batch.filter(pa.array(~known.has(_phrase_hashes(*columns)), pa.bool_()))

    words = F.size(F.split("phrase", " "))
    return found.where((F.col("phrase") != "") & (words < longest)).mapInArrow(missing, found.schema)


def score_collocations(frequent: DataFrame) -> DataFrame:
    """The weakest cut of each phrase of two or more words.

    Of all ways to cut a phrase in two, the one with the lowest score counts:
    1000 times the count of the phrase and that of all words, divided by those
    of both parts, rounded down; of equals, the one with the shortest first part.
    """
    parts = frequent.where("phrase != ''").select("lang", F.col("phrase").alias("part"), F.col("n").alias("count"))
    totals = frequent.where("phrase = ''").select("lang", F.col("n").alias("words"))
    cuts = frequent.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where("size(w) > 1")
    cuts = cuts.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("left"),
        F.array_join(F.slice("w", F.col("k") + 1, F.size("w")), " ").alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(by_merge(parts.withColumnsRenamed({"part": side, "count": count})), ["lang", side])
    cuts = join_small(cuts, totals, ["lang"], name="word-totals")
    exact = {c: f"cast({c} as decimal(38,0))" for c in ("a", "words", "l", "r")}  # products may pass 64 bits
    score = F.expr("(1000 * {a} * {words}) div ({l} * {r})".format(**exact)).alias("score")
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct(score, "k", "l", "r", F.col("words").alias("n"), "a")).alias("cut"))
    return weakest.select("lang", "phrase", *[f"cut.{c}" for c in ("a", "l", "r", "n", "score")])


def _outside_longer(scored: DataFrame) -> DataFrame:
    """Phrases that also occur outside every longer frequent phrase.

    A phrase inside a much longer one is also inside one with one more word,
    which occurs at least as often, so only those are compared.
    """
    words = F.split("phrase", " ")
    inner = scored.where(F.size(words) > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words)), " "))).alias("phrase"))
    rows = scored.select("lang", "phrase", F.struct("a", "l", "r", "n", "score").alias("own"), F.lit(0).cast("long").alias("longer"))
    rows = rows.unionByName(inner.select("lang", "phrase", F.col("a").alias("longer")), allowMissingColumns=True)
    kept = rows.groupBy("lang", "phrase").agg(F.max("own").alias("own"), F.max("longer").alias("longer"))
    return kept.where("own.a > longer").select("lang", "phrase", "own.*")


def mine_collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, share: float = SAMPLE_SHARE,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language.

    Texts are lower-cased (A to Z) and cut at ``.,;:!?`` and line ends into
    pieces, and these at spaces and tabs into words.  Phrases of two to
    ``longest`` words that occur at least ``least`` times are scored
    (:func:`score_collocations`), but for those that occur only inside longer
    ones.  Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (those of its parts), ``n`` (all words) and ``score``; ties go to the
    more frequent phrase, then to the first in byte order.

    A null language is ``und``; null and empty texts have no words.  Repeated
    rows count each time; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = _outside_longer(score_collocations(frequent_phrases(texts, least, longest, share)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for parts in (256, 16, 1):  # so no task ranks all phrases of a language
        group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(parts))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(group).cast("long")).where(F.col("rank") <= top)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
