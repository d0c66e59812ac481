"""Toxicity scores from two class-conditional Kneser-Ney language models.

One model is counted from toxic texts, one from ordinary ones.  A text counts
once for each of its words and word pairs, so that one text that repeats itself
proves little.  Both models discount their counts and give what is left to a
distribution that they share: in how many different contexts a word stands, in
either class.  An expression that neither class has seen often is thus about
equally likely in both and decides nothing.

A few insults make a long text toxic, so a text is judged by its most toxic
passage: the largest difference of the two log-likelihoods over a passage,
divided by the passage's number of words.  It is calibrated to a probability on
labelled texts that took no part in the counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sitepulse.llm.corpus import by_merge, row_blocks, word_pattern
from sitepulse.operators.joins import materialize

#: Taken from every count.  Larger than is usual for predicting words: a word in a handful of toxic texts is chance.
DISCOUNT = 4
#: Words in a passage.
PASSAGE = 5
#: Texts that an expression must stand in, in one class, to be counted by itself.
LEAST_TEXTS = 5
#: Most pairs of a model that are sent to every task.  Beyond that, the pairs of the texts are looked up in a join.
SHARED_PAIRS = 4_000_000
#: Texts are judged together until they hold so many words; longer ones are looked up in parts.
WORDS_AT_ONCE = 1 << 16
#: One labelled text in so many sets the calibration, the others the counts.
FOLDS = 5
RATIO_STEP = 0.02
CLASSES = ("ordinary", "toxic")
_WORDS = word_pattern(b"abcdefghijklmnopqrstuvwxyz0123456789'")


def word_keys(text: bytes | None) -> np.ndarray:
    """64-bit keys of a text's lower-cased words."""
    import xxhash

    words = _WORDS.findall((text or b"").lower())
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def for_calibration(text: bytes | None) -> bool:
    import xxhash

    return xxhash.xxh3_64_intdigest(text or b"") % FOLDS == 0


def number_words(vocabulary: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Numbers from 1 for words of the sorted vocabulary, 0 for all others.

    The keys are looked up in order, as jumping about in a large vocabulary takes several times as long.
    """
    numbers = np.zeros(len(keys), np.int64)
    if len(vocabulary):
        order = np.argsort(keys)
        keys = keys[order]
        at = np.minimum(np.searchsorted(vocabulary, keys), len(vocabulary) - 1)
        numbers[order] = np.where(vocabulary[at] == keys, at + 1, 0)
    return numbers


def pair_numbers(numbers: np.ndarray, size: int) -> np.ndarray:
    """One number for each word with the word before it; the first word follows number ``size``."""
    return np.concatenate([[size], numbers[:-1]]) * (size + 1) + numbers


def in_parts(function, keys: np.ndarray) -> np.ndarray:
    """A function of all keys, applied to a limited number at a time, so that a long text takes little memory."""
    return np.concatenate([function(part) for part in np.array_split(keys, max(len(keys) // WORDS_AT_ONCE, 1))])


def count_keys(labelled: DataFrame, keys_of) -> DataFrame:
    """In how many texts of each class each key occurs: ``key``, ``ordinary``, ``toxic``.

    Texts kept for the calibration are left out.  A task adds up its own texts
    before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = [[], []]
        size = 0

        def flush() -> Iterator[pa.RecordBatch]:
            for label, parts in enumerate(held):
                if parts:
                    keys, n = np.unique(np.concatenate(parts), return_counts=True)
                    for at in range(0, len(keys), 100_000):
                        part, some = keys[at:at + 100_000].astype(np.int64), n[at:at + 100_000]
                        yield pa.RecordBatch.from_pydict({"key": part, CLASSES[label]: some, CLASSES[1 - label]: some * 0})\
                            .select(["key", *CLASSES])
                    parts.clear()

        for texts, labels in row_blocks(batches):
            for text, label in zip(texts, labels):
                if not for_calibration(text):
                    held[label].append(keys := np.unique(keys_of(text)))
                    size += len(keys)
            if size > 1 << 23:
                yield from flush()
                size = 0
        yield from flush()

    schema = ", ".join(f"{c} long" for c in ("key", *CLASSES))
    return labelled.mapInArrow(count, schema).groupBy("key").agg(*[F.sum(c).alias(c) for c in CLASSES])


class ToxicityModel:
    """Kneser-Ney probabilities of both classes over numbered words."""

    def __init__(self, vocabulary: np.ndarray, word_n: np.ndarray, contexts: np.ndarray, after_n: np.ndarray, taken: np.ndarray,
                 table: DataFrame | None = None):
        """``contexts`` counts the different words before each word, in either class.

        ``word_n``, ``after_n`` (all pairs that begin with a word) and ``taken``
        (their counts after the discount) have a row for each class.  ``table``
        has the pairs if they are too many for every task.
        """
        self.vocabulary, self.after, self.table = vocabulary, after_n, table
        size = len(vocabulary) + 1
        shared = (contexts + 1) / (contexts.sum() + size)
        self.word_p = []
        for n in word_n:
            kept = np.maximum(n - DISCOUNT, 0) / max(n.sum(), 1)
            self.word_p.append(kept + (1 - kept.sum()) * shared)
        self.backoff = np.maximum(1 - taken / after_n, 1e-6)
        self.pairs = self.known_pairs(pa.table({name: pa.array([], pa.int64()) for name in ("key", *CLASSES)}))
        self.slope, self.base = 1.0, 0.0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"table": None}  # tables stay with the driver

    def known_pairs(self, counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Sorted pairs and their discounted probabilities in each class."""
        keys = counts["key"].to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        before = keys // (len(self.vocabulary) + 2)
        return keys, np.stack([(np.maximum(counts[c].to_numpy()[order] - DISCOUNT, 0) / after[before]).astype(np.float32)
                               for c, after in zip(CLASSES, self.after)])

    def wanted_pairs(self, text: bytes | None) -> np.ndarray:
        return pair_numbers(number_words(self.vocabulary, word_keys(text)), len(self.vocabulary) + 1)

    def ratios(self, texts: list[bytes | None], known: tuple[np.ndarray, np.ndarray] | None = None) -> list[float]:
        """For each text, toxic minus ordinary log-likelihood for each word of its most toxic passage; 0 without words.

        ``known`` has at least those pairs of the texts that the model knows; by default, all that every task has.
        """
        found: list[float] = []
        held: list[np.ndarray] = []
        size = 0
        for text in texts:
            held.append(word_keys(text))
            size += len(held[-1])
            if size >= WORDS_AT_ONCE:
                found += self._judge(held, known)
                held, size = [], 0
        return found + self._judge(held, known)

    def _judge(self, keys: list[np.ndarray], known: tuple[np.ndarray, np.ndarray] | None) -> list[float]:
        """The ratios of texts that are given by the keys of their words."""
        if not keys:
            return []
        ends = np.cumsum([len(k) for k in keys])[:-1]
        numbers = in_parts(lambda part: number_words(self.vocabulary, part), np.concatenate(keys))
        wanted = np.concatenate([pair_numbers(n, len(self.vocabulary) + 1) if len(n) else n for n in np.split(numbers, ends)])
        steps = in_parts(lambda part: self._steps(part, *(self.pairs if known is None else known)), wanted)
        ratios = []
        for text in np.split(steps, ends):
            total = np.concatenate([[0.0], np.cumsum(text)])
            ratios.append(float((total[PASSAGE:] - total[:-PASSAGE]).max() if len(total) > PASSAGE else total[-1]) / PASSAGE)
        return ratios

    def _steps(self, wanted: np.ndarray, pairs: np.ndarray, pair_p: np.ndarray) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of the second word of each wanted pair."""
        before, numbers = np.divmod(wanted, len(self.vocabulary) + 2)
        at = number_words(pairs, wanted)
        found = np.zeros((2, len(wanted)))
        found[:, at > 0] = pair_p[:, at[at > 0] - 1]
        likely = [np.log(pair + left[before] * word[numbers]) for pair, left, word in zip(found, self.backoff, self.word_p)]
        return likely[1] - likely[0]

    def ratio(self, text: bytes | None) -> float:
        return self.ratios([text])[0]

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.ratio(text) + self.base, -40, 40))))

    def calibrate(self, ratios: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> None:
        """Logistic regression of the class on the ratio, both classes weighing the same."""
        if not toxic.sum() or not ordinary.sum():
            return
        spread = max(ratios.std(), 1e-9)
        x = np.stack([ratios / spread, np.ones(len(ratios))])
        weights, target = np.concatenate([toxic / toxic.sum(), ordinary / ordinary.sum()]), np.repeat([1.0, 0.0], len(ratios))
        x, w = np.concatenate([x, x], axis=1), np.zeros(2)
        for _ in range(50):  # Newton steps with a little regularisation
            p = 1 / (1 + np.exp(-np.clip(w @ x, -40, 40)))
            gradient = x @ (weights * (p - target)) + 1e-3 * w
            w = w - np.clip(np.linalg.solve((x * weights * p * (1 - p)) @ x.T + 1e-3 * np.eye(2), gradient), -5, 5)
        self.slope, self.base = float(w[0] / spread), float(w[1])


def text_ratios(model: ToxicityModel, rows: DataFrame, keep: str, text_col: str, wanted=lambda text: True) -> DataFrame:
    """The column ``keep`` and the ``ratio`` of every text that is ``wanted``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema[keep].dataType
    schema, names = pa.schema([(keep, to_arrow_type(kind)), ("ratio", pa.float64())]), f"`{keep}` {kind.simpleString()}, ratio double"

    def judge(batches: Iterator[pa.RecordBatch], known=None) -> Iterator[pa.RecordBatch]:
        for kept, texts in row_blocks(batches):
            chosen = [(k, t) for k, t in zip(kept, texts) if wanted(t)]
            found = [k for k, _ in chosen], shared.value.ratios([t for _, t in chosen], known)
            yield pa.RecordBatch.from_arrays([pa.array(f, kind) for f, kind in zip(found, schema.types)], schema=schema)

    rows = rows.select(keep, text_col)
    if model.table is None:
        return rows.mapInArrow(judge, names)

    # written, so that each text stays in its block of 512
    blocks = materialize(rows.withColumn("__block", F.shiftright(F.monotonically_increasing_id(), 9)), "toxicity-texts")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, texts in row_blocks(batches, 512):
            for block in set(numbers):
                keys = np.unique(np.concatenate([shared.value.wanted_pairs(t) for n, t in zip(numbers, texts) if n == block]))
                yield pa.RecordBatch.from_pydict({"__block": np.full(len(keys), block, np.int64), "key": keys.astype(np.int64)})

    asked = blocks.select("__block", text_col).mapInArrow(look_up, "__block long, key long")
    answers = asked.join(by_merge(model.table), "key").select("__block", "key", *CLASSES).distinct()

    def judge_block(texts: pa.Table, counts: pa.Table) -> pa.Table:
        return pa.Table.from_batches(judge(texts.select([keep, text_col]).to_batches(), shared.value.known_pairs(counts)), schema)

    return blocks.groupBy("__block").cogroup(answers.groupBy("__block")).applyInArrow(judge_block, names)


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Count both classes over all labelled texts (label 1: toxic, 0: ordinary; others are skipped)."""
    spark = labelled.sparkSession
    rows = labelled.select(text_col, F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    words = materialize(count_keys(rows, lambda t: word_keys(t).view(np.int64)), "toxicity-words")
    totals = np.array([words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in CLASSES]).first()], float)[0]
    often = " or ".join(f"{c} >= {LEAST_TEXTS}" for c in CLASSES)
    common = words.where(often).toArrow().to_pandas()
    common["key"] = common["key"].to_numpy(np.int64).view(np.uint64)
    common = common.sort_values("key")
    vocabulary = common["key"].to_numpy()
    size = len(vocabulary) + 1
    word_n = np.stack([np.append(total - common[c].sum(), common[c]) for c, total in zip(CLASSES, totals)])

    numbering = spark.sparkContext.broadcast(vocabulary)
    pairs = materialize(count_keys(rows, lambda t: pair_numbers(number_words(numbering.value, word_keys(t)), size)), "toxicity-pairs")
    contexts, after_n, taken = np.zeros(size), np.ones((2, size + 1)), np.zeros((2, size + 1))
    seen = pairs.groupBy((F.col("key") % (size + 1)).alias("word")).count().toArrow().to_pandas()
    contexts[seen["word"]] = seen["count"]
    seen = pairs.groupBy(F.expr(f"key div {size + 1}").alias("word")).agg(
        *[F.sum(c).alias(c) for c in CLASSES], *[F.sum(F.greatest(F.col(c) - DISCOUNT, F.lit(0))).alias(f"{c}_taken") for c in CLASSES]).toArrow().to_pandas()
    after_n[:, seen["word"]] = np.maximum(seen[list(CLASSES)].to_numpy(float).T, 1)
    taken[:, seen["word"]] = seen[[f"{c}_taken" for c in CLASSES]].to_numpy(float).T
    kept = pairs.where(often)
    many = kept.count() > SHARED_PAIRS
    model = ToxicityModel(vocabulary, word_n, contexts, after_n, taken, kept if many else None)
    if not many:
        model.pairs = model.known_pairs(kept.toArrow())

    steps = text_ratios(model, rows, "label", text_col, for_calibration)
    table = (steps.groupBy(F.floor(F.col("ratio") / RATIO_STEP).alias("step"))
             .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).toPandas())  # a row for each step
    model.calibrate(table["step"].to_numpy(float) * RATIO_STEP, table["toxic"].to_numpy(float), table["ordinary"].to_numpy(float))
    return model


def score_toxicity(model: ToxicityModel, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every text.

    A null text or one without words gets the score of a text that speaks for
    neither class.  Repeated rows give repeated results.
    """
    score = 1 / (1 + F.exp(-F.greatest(F.least(model.slope * F.col("ratio") + model.base, F.lit(40.0)), F.lit(-40.0))))
    return text_ratios(model, docs, id_col, text_col).select(F.col(id_col).alias("doc_id"), score.alias("score"))
