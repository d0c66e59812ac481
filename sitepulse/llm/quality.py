"""Quality rules and selection by importance weights over hashed n-grams.

Every word and every pair of neighbouring words is hashed into a fixed number
of buckets.  Two multinomials over the buckets are counted, one from trusted
texts and one from the whole corpus; a text's score is the mean log-likelihood
ratio of its n-grams.  The threshold is the score that nearly all trusted texts
reach, so the verdict on a text depends on its words alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import ASCII_SPACE, row_blocks

BUCKETS = 1 << 15
#: Share of trusted texts that the threshold keeps.
TRUSTED_KEPT = 0.995
FOLDS = 5
#: Scores are counted in steps of this size when the threshold is set.
SCORE_STEP = 0.0005
SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 8


def bucket_ids(words: list[bytes], buckets: int = BUCKETS) -> np.ndarray:
    """Buckets of a text's words, then of its pairs of neighbouring words."""
    one = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xD6E8FEB86659FD93)
    both = np.concatenate([one * np.uint64(0xD6E8FEB86659FD93), pairs])
    return (both >> np.uint64(64 - buckets.bit_length() + 1)).astype(np.int64)


def repeated_words(words: list[bytes], window: int = REPEAT_WORDS) -> int:
    """Words in windows of consecutive words that occur at least twice in the text."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    # ranks of ever longer windows: equal ranks are equal word sequences, without hashing
    length = 1
    while length < window:
        step = min(length, window - length)
        _, ids = np.unique(ids[:len(ids) - step] * (len(words) + 1) + ids[step:], return_inverse=True)
        length += step
    covered = np.zeros(len(words) + 1, np.int64)
    twice = np.flatnonzero(np.bincount(ids)[ids] > 1)
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + window, -1)
    return int(np.count_nonzero(np.cumsum(covered)))


def text_measures(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines with a word, words in repeated passages."""
    words = text.split()
    solid = text.translate(None, ASCII_SPACE)
    word_chars = len(solid) if solid.isascii() else len(solid.decode("utf-8", "replace"))
    lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
    return (len(words), word_chars, len(text) - len(text.translate(None, SYMBOLS)),
            lines.total() - len(lines), repeated_words(words))


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all the texts; each task adds up its own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for (block,) in row_blocks(batches):
            for text in block:
                total += np.bincount(bucket_ids((text or b"").split(), buckets), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    rows = texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    table = rows.toPandas()  # at most one row for each bucket
    out[table["bucket"]] = table["n"]
    return out


class ImportanceModel:
    """Mean log-likelihood ratio of a text's n-grams between two multinomials."""

    def __init__(self, trusted: np.ndarray, corpus: np.ndarray):
        share = [(counts + 1.0) / (counts.sum() + len(counts)) for counts in (trusted, corpus)]
        self.log_ratio = np.log(share[0]) - np.log(share[1])

    def score(self, words: list[bytes]) -> float:
        return float(self.log_ratio[bucket_ids(words, len(self.log_ratio))].mean()) if words else 0.0


def fit_importance(texts: DataFrame, trusted: DataFrame, text_col: str = "text") -> tuple[ImportanceModel, float]:
    """Model and threshold from the whole corpus and from its trusted texts.

    One trusted text in ``FOLDS`` sets the threshold and is not counted, since
    counted texts score higher than others of their kind.
    """
    fold = F.pmod(F.xxhash64(text_col), F.lit(FOLDS))
    model = ImportanceModel(bucket_counts(trusted.where(fold != 0), text_col), bucket_counts(texts, text_col))
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for (block,) in row_blocks(batches):
            seen.update(int(shared.value.score((t or b"").split()) // SCORE_STEP) for t in block)
        yield pa.RecordBatch.from_pydict({"step": pa.array(seen.keys(), pa.int64()), "n": pa.array(seen.values(), pa.int64())})

    table = (trusted.where(fold == 0).select(text_col).mapInArrow(steps, "step long, n long").groupBy("step").agg(F.sum("n").alias("n"))
             .toPandas().sort_values("step"))  # one row for each step of the score
    if table.empty:
        return model, float("-inf")
    below = table["n"].cumsum() / table["n"].sum()
    return model, float(table["step"][below > 1 - TRUSTED_KEPT].iloc[0] * SCORE_STEP)


def judge_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, rule verdict and importance verdict for every text.

    ``trusted`` holds texts of the wanted kind.  Returns ``doc_id``,
    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive),
    ``score`` and ``kept``.  A null text has no words and fails; repeated rows
    give repeated results; with no trusted text every text that passes the
    rules is kept.
    """
    model, least = fit_importance(docs, trusted, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema[id_col].dataType)), *((c, pa.int64()) for c in counts),
                        ("base_failed", pa.bool_()), ("score", pa.float64()), ("kept", pa.bool_())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in row_blocks(batches):
            rows = []
            for doc, text in zip(ids, texts):
                text = text or b""
                measures = text_measures(text)
                failed = measures[0] < 20 or 100 * measures[4] > 30 * measures[0]
                score = shared.value.score(text.split())
                rows.append((doc, *measures, failed, score, not failed and score >= least))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(id_col, text_col).mapInArrow(
        judge, f"doc_id {docs.schema[id_col].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
        + ", base_failed boolean, score double, kept boolean")
