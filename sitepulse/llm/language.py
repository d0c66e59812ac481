"""Language identification with a bit-sliced Bloom filter of character n-grams.

Each slot of the filter holds one bit for each language.  Looking an n-gram up
combines its slots with AND and so returns all languages that contain it at
once.  A text's bits are counted for each language, the counts are corrected
for the share of n-grams that the filter reports wrongly, and the language with
the largest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.corpus import row_blocks

UNKNOWN = "und"
#: Bytes in an n-gram; two-byte letters count as two.
NGRAM = 5
#: An n-gram belongs to a language if it makes up at least this share of the language's n-grams,
#: which bounds a language's entries by the inverse.
LEAST_SHARE = 2e-5
SLOT_BITS = 21
_SLICE = 1 << 20
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint8)


def text_ngrams(text: str, n: int = NGRAM) -> Iterator[np.ndarray]:
    """N-grams of the lower-cased letters of a text as integers, in slices of bounded size.

    Runs of anything but letters are one space, as are both ends.
    """
    for start in range(0, len(text), _SLICE):
        data = _LETTERS[np.frombuffer(text[max(0, start - n):start + _SLICE].lower().encode("utf-8", "replace"), np.uint8)]
        data = np.concatenate([[32], data, [32]]).astype(np.uint64)
        data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
        if len(data) < n:
            continue
        grams = data[:len(data) - n + 1].copy()
        for k in range(1, n):
            grams = grams << np.uint64(8) | data[k:len(data) - n + 1 + k]
        yield grams


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class LanguageFilter:
    """Bloom filter whose slots hold one bit for each of the languages."""

    def __init__(self, grams: dict[str, np.ndarray], slot_bits: int = SLOT_BITS):
        self.languages = sorted(grams)
        self.shift = np.uint64(64 - slot_bits)
        self.slots = np.zeros((-(-len(grams) // 64) or 1, 1 << slot_bits), np.uint64)
        for k, language in enumerate(self.languages):
            for slots in self._slots_of(grams[language]):
                self.slots[k // 64][slots] |= np.uint64(1 << k % 64)
        set_share = [np.count_nonzero(self._bit(self.slots[k // 64], k)) / (1 << slot_bits) for k in range(len(grams))]
        self.false_share = np.array(set_share) ** len(_MULTIPLIERS)

    def _slots_of(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        for m in _MULTIPLIERS:
            yield (grams ^ grams >> np.uint64(29)) * np.uint64(m) >> self.shift

    @staticmethod
    def _bit(words: np.ndarray, k: int) -> np.ndarray:
        return words & np.uint64(1 << k % 64)

    def contained(self, text: str) -> np.ndarray:
        """For each language, the share of the text's n-grams that it contains, corrected for false positives."""
        total, hits = 0, np.zeros(len(self.languages))
        for grams in text_ngrams(text):
            total += len(grams)
            slots = list(self._slots_of(grams))
            for w, words in enumerate(self.slots):
                masks = words[slots[0]] & words[slots[1]] & words[slots[2]]
                hits[64 * w:64 * (w + 1)] += [np.count_nonzero(self._bit(masks, k))
                                             for k in range(min(64, len(self.languages) - 64 * w))]
        return np.clip((hits / max(total, 1) - self.false_share) / (1 - self.false_share), 0, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that contains most of the text, with that share."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        shares = self.contained(text)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    least_share: float = LEAST_SHARE) -> LanguageFilter:
    """Count the n-grams of all labelled texts and build the filter from each language's common ones.

    Rows without language or text teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def add_up(lang: str) -> None:
            grams, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
            if lang in sums:
                grams, where = np.unique(np.concatenate([sums[lang][0], grams]), return_inverse=True)
                n = np.bincount(where, np.concatenate([sums[lang][1], n])).astype(np.int64)
            sums[lang] = grams, n

        sizes: dict[str, int] = {}
        for langs, texts in row_blocks(batches):
            for lang, text in zip(langs, texts):
                for grams in text_ngrams(text.decode("utf-8", "replace")):
                    held.setdefault(lang, []).append(grams)
                    sizes[lang] = sizes.get(lang, 0) + len(grams)
                    if sizes[lang] > 1 << 22:
                        add_up(lang)
                        sizes[lang] = 0
        for lang in list(held):
            add_up(lang)
        for lang, (grams, n) in sums.items():
            for at in range(0, len(grams), 100_000):
                part = grams[at:at + 100_000].view(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": [lang.decode()] * len(part), "gram": part, "n": n[at:at + 100_000]})

    labelled = docs.select(F.col(lang_col).cast("string"), text_col).dropna()
    counts = (labelled.mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    from sitepulse.operators.joins import materialize

    counts = materialize(counts, "language-ngrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = (counts.join(F.broadcast(totals), "lang")  # one row for each language
              .where(F.col("n") >= F.col("total") * least_share).select("lang", "gram").toPandas())
    return LanguageFilter({lang: rows["gram"].to_numpy(np.int64).view(np.uint64) for lang, rows in common.groupby("lang")})


def predict_language(model: LanguageFilter, docs: DataFrame, text: Column) -> Column:
    """Column of struct ``lang``, ``score`` for a text column of ``docs``.

    A null text or one without a letter is ``und`` with score 0.
    Languages that contain equally much of a text are told apart by their name, the
    first one wins; so a short text without any known n-gram has a language with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return predict(text)
