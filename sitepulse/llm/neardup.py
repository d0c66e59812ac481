"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A sketch takes the few smallest hashes among a text's runs of five words, each
labelled with how often it occurred before, and keeps them in the order of the
text.  Texts with an equal sketch share these runs in the same order, which
favours texts that a few edits turn into each other.

Texts with an equal sketch form a bucket.  Its members are not compared with
each other but with the few that share most sketches with other texts.  Members
that match none of them form smaller buckets, by one sketch more.  This links
most copies cheaply, but not all: a bucket may still hold several groups.

The texts of such buckets are then searched without gaps.  If the runs of all
texts are put in one order, two similar texts share one of their first runs, a
fifth of all.  With the rarest runs first, texts that merely have a long passage
in common don't meet.  Exact copies are one text from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import by_merge, row_blocks
from sitepulse.llm.substrings import run_digests, word_digests
from sitepulse.operators.joins import materialize, materialize_counted

SHINGLE = 5
SIMILARITY = 0.8
SKETCHES = 16
#: Runs in a sketch.  At the least similarity two texts share 0.8 ** 4 = 0.41 of their sketches; all 16 differ once in 5,000 pairs.
RUNS = 4
#: Members of a bucket that the others are compared with.
LEADERS = 3
#: Buckets are made smaller until one in this many of their places is left.  The search without gaps costs less for these than further turns.
FEW_LEFT = 100
#: Texts of which more than one in this many are copies are joined apart from the others.
HOT_SHARE = 1000
#: Pairs of texts that are compared first for two groups; if none is similar, 16 times as many follow, until all are done.
FIRST_PAIRS = 4
_SEEDS = np.random.default_rng(20).integers(1, 1 << 63, SKETCHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def labelled_runs(runs: np.ndarray) -> np.ndarray:
    """Digests that also tell how often the same run occurred before."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    starts = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    seen = np.arange(len(runs)) - np.repeat(starts, np.diff(np.append(starts, len(runs))))
    out = np.empty_like(runs)
    out[order] = ordered + seen.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return out


def order_sketches(text: bytes) -> list[int]:
    """The sketches of a text; none if it has fewer words than a run."""
    runs = run_digests(word_digests(text.split()), SHINGLE)
    if not len(runs):
        return []
    runs = labelled_runs(runs)
    out = []
    for number, seed in enumerate(_SEEDS):
        mixed = (runs ^ runs >> np.uint64(32)) * seed
        mixed ^= mixed >> np.uint64(29)
        at = np.argpartition(mixed, RUNS - 1)[:RUNS] if len(runs) > RUNS else np.arange(len(runs))
        value = number
        for run in runs[np.sort(at)].tolist():
            value = (value * 0x100000001B3 ^ run) * 0x9E3779B97F4A7C15 & (1 << 64) - 1
        out.append(value - (1 << 63))
    return out


def banded_common(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence whose pairs lie within ``band`` places of each other.

    One integer holds a bit for each place of ``a`` in the band, 0 where the
    length grows.
    """
    places: dict[int, list[int]] = {}
    for i, x in enumerate(a.tolist()):
        places.setdefault(x, []).append(i)
    low, high, bits, passed = 0, 0, 0, 0
    for j, x in enumerate(b.tolist()):
        if (shift := max(0, j - band) - low) > 0:
            passed += shift - (bits & (1 << shift) - 1).bit_count()
            bits >>= shift
            low += shift
        if (end := min(len(a), j + band + 1)) > high:
            bits |= (1 << end - low) - (1 << max(high, low) - low)
            high = end
        match = 0
        for i in places.get(x, ()):
            if low <= i < high:
                match |= 1 << i - low
        if match:
            both = bits & match
            bits = (bits + both | bits - both) & (1 << high - low) - 1
    return passed + high - low - bits.bit_count()


def similar(one: bytes, two: bytes, least: float = SIMILARITY) -> bool:
    """Whether the aligned runs of two texts are at least ``least`` of all their runs."""
    a, b = (run_digests(word_digests(t.split()), SHINGLE) for t in (one, two))
    needed = int(np.ceil(least * (len(a) + len(b)) / (1 + least) - 1e-9))
    if not len(a) or not len(b) or min(len(a), len(b)) < needed:
        return False
    if np.isin(a, b).sum() < needed:
        return False
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[:short] != b[:short])
    head = int(differs[0]) if len(differs) else short
    a, b = a[head:], b[head:]
    short = min(len(a), len(b))
    differs = np.flatnonzero(a[::-1][:short] != b[::-1][:short])
    tail = int(differs[0]) if len(differs) else short
    a, b, needed = a[:len(a) - tail], b[:len(b) - tail], needed - head - tail
    if needed <= 0:
        return True
    common, at, order = np.intersect1d(a, b, return_indices=True)
    at = at[np.argsort(order)]
    if len(common) >= needed and (np.diff(at) > 0).all():
        return True  # already aligned as they stand
    return banded_common(a, b, max(len(a), len(b)) - needed) >= needed


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc``, ``digest`` of the words and ``sketches`` for every text with a word."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        for ids, texts in row_blocks(batches):
            yield pa.RecordBatch.from_pydict(
                {"doc": ids, "digest": [xxhash.xxh3_128_digest(b" ".join(t.split())) for t in texts],
                 "sketches": [order_sketches(t) for t in texts]},
                schema=pa.schema([("doc", pa.int64()), ("digest", pa.binary()), ("sketches", pa.list_(pa.int64()))]))

    return docs.mapInArrow(sketch, "doc long, digest binary, sketches array<long>")


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (``doc``, ``leader``) with whether their texts are similar."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, leaders, one, two in row_blocks(batches, 64):
            yield pa.RecordBatch.from_pydict({"doc": docs, "leader": leaders, "same": [similar(a, b) for a, b in zip(one, two)]},
                                             schema=pa.schema([("doc", pa.int64()), ("leader", pa.int64()), ("same", pa.bool_())]))

    both = (pairs.join(by_merge(texts.select("doc", F.col("text").alias("one"))), "doc")
            .join(by_merge(texts.select(F.col("doc").alias("leader"), F.col("text").alias("two"))), "leader"))
    return both.select("doc", "leader", "one", "two").mapInArrow(compare, "doc long, leader long, same boolean")


def _first_runs(texts: DataFrame) -> DataFrame:
    """The rarest runs of each text, of which any similar text has at least one among its own.

    Each ``run`` comes with ``doc``, ``group``, the number of all runs of the
    text (``size``) and of those from this one on (``rest``).
    """

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, groups, block in row_blocks(batches):
            found = [labelled_runs(run_digests(word_digests(t.split()), SHINGLE)) for t in block]
            lengths = np.array([len(r) for r in found], np.int64)
            yield pa.RecordBatch.from_pydict({
                "run": np.concatenate(found).view(np.int64), "doc": np.repeat(np.array(docs, np.int64), lengths),
                "group": np.repeat(np.array(groups, np.int64), lengths), "size": np.repeat(lengths, lengths)})

    runs = texts.select("doc", "group", "text").mapInArrow(all_runs, "run long, doc long, group long, size long")
    counted = runs.withColumn("n", F.count("*").over(Window.partitionBy("run")))
    place = F.row_number().over(Window.partitionBy("doc").orderBy("n", "run"))
    return (counted.withColumn("rest", F.col("size") + 1 - place).drop("n")
            .where(F.col("rest") >= F.ceil(SIMILARITY * F.col("size") - 1e-9)))


def _possible_pairs(texts: DataFrame) -> DataFrame:
    """Pairs from different groups that may be similar (``doc``, ``leader``) and how many first runs they ``share``.

    ``texts`` has ``doc``, ``group`` and ``text``.
    """
    runs = materialize(_first_runs(texts), "first-runs")
    # of two texts from different groups, at least one is outside the largest group that has the run
    largest = (runs.groupBy("run", "group").count().groupBy("run")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1"))
    runs = materialize(runs.join(by_merge(largest.select("run", "largest")), "run"), "shared-runs")
    one = runs.where("group != largest").drop("largest")
    two = runs.select("run", *[F.col(c).alias(f"{c}2") for c in ("doc", "group", "size", "rest")], (F.col("group") == F.col("largest")).alias("in_largest"))
    # what both have from this run on must be enough
    enough = F.least("rest", "rest2") >= F.ceil(SIMILARITY * (F.col("size") + F.col("size2")) / (1 + SIMILARITY) - 1e-9)
    met = one.join(by_merge(two), "run").where((F.col("group") != F.col("group2")) & (F.col("in_largest") | (F.col("doc") < F.col("doc2"))) & enough)
    return met.groupBy(F.least("doc", "doc2").alias("doc"), F.greatest("doc", "doc2").alias("leader")).agg(F.count("*").alias("share"))


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are in different groups, with both groups (``low``, ``high``)."""
    for c in ("doc", "leader"):
        pairs = pairs.join(by_merge(groups.select(F.col("doc").alias(c), F.col("group").alias(f"{c}_group"))), c, "left")
    one, two = (F.coalesce(f"{c}_group", c) for c in ("doc", "leader"))
    return pairs.where(one != two).withColumns({"low": F.least(one, two), "high": F.greatest(one, two)}).drop("doc_group", "leader_group")


def find_groups(texts: DataFrame, sketched: DataFrame) -> DataFrame:
    """The group of each text that has near duplicates: ``doc``, ``group``."""
    links, buckets, texts = find_links(texts, sketched)
    groups = connect(links)
    placed = buckets.join(by_merge(groups), "doc", "left").select("doc", "bucket", F.coalesce("group", "doc").alias("group"))
    several = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("bucket")
    unsettled, n = materialize_counted(placed.join(by_merge(several), "bucket", "left_semi").select("doc", "group").distinct(), "unsettled-texts")
    if not n:
        return groups
    pairs = _with_groups(_possible_pairs(texts.join(by_merge(unsettled), "doc")), groups)
    place = F.row_number().over(Window.partitionBy("low", "high").orderBy(F.col("share").desc(), "doc", "leader"))
    pairs, left = materialize_counted(pairs.select("doc", "leader", place.alias("place")), "possible-pairs")
    most = FIRST_PAIRS
    while left:
        checked = materialize(_verify(pairs.where(F.col("place") <= most).select("doc", "leader"), texts), "checked-pairs")
        good = checked.where("same").select("doc", "leader")
        if not good.isEmpty():
            # the groups stand for all links so far
            groups = connect(groups.where("doc != group").toDF("doc", "leader").union(good))
        rest = _with_groups(pairs.where(F.col("place") > most), groups).select("doc", "leader", "place")
        pairs, left = materialize_counted(rest, "possible-pairs")
        most *= 16
    return groups


def find_links(texts: DataFrame, sketched: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of similar texts (``doc``, ``leader``) that connect most near duplicates.

    Also returns all buckets (``doc``, ``bucket``) and the texts in them.
    """
    members = sketched.select("doc", F.posexplode("sketches").alias("number", "bucket"), "sketches")
    links = []
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "bucket"), "sketch-buckets")
    weight = members.groupBy("doc").agg(F.sum("size").alias("weight"))
    members, places = materialize_counted(members.join(weight, "doc").select("doc", "number", "bucket", "sketches", "weight"), "sketch-members")
    texts = materialize(texts.join(by_merge(weight.select("doc")), "doc", "left_semi"), "sketch-texts")
    buckets = members.select("doc", "bucket")
    for turn in range(1, SKETCHES + 1):
        order = Window.partitionBy("bucket").orderBy(F.col("weight").desc(), "doc")
        leaders = (members.select("bucket", "weight", "doc").withColumn("place", F.row_number().over(order))
                   .where(F.col("place") <= LEADERS).select("bucket", F.col("doc").alias("leader")))
        candidates = materialize(members.select("doc", "number", "bucket").join(leaders, "bucket").where("doc != leader"), "sketch-candidates")
        pairs = candidates.select("doc", "leader").distinct()
        checked, n = materialize_counted(_verify(pairs, texts), "sketch-pairs")
        if not n:
            break
        good = checked.where("same").select("doc", "leader")
        links.append(good)
        # who matched no leader of a bucket meets the others again in smaller buckets
        matched = candidates.join(good, ["doc", "leader"]).select("doc", "number").distinct()
        alone = candidates.select("doc", "number").distinct().join(matched, ["doc", "number"], "left_anti")
        finer = (members.join(alone, ["doc", "number"])
                 .withColumn("bucket", F.xxhash64("bucket", F.element_at("sketches", (F.col("number") + turn) % SKETCHES + 1))))
        several = finer.groupBy("bucket").count().where("count > 1").select("bucket")
        members, left = materialize_counted(finer.join(several, "bucket", "left_semi"), "sketch-members")
        if left * FEW_LEFT <= places:
            break
    none = texts.select("doc", F.col("doc").alias("leader")).limit(0)
    return materialize(reduce(DataFrame.union, links, none), "sketch-links"), buckets, texts


def connect(links: DataFrame) -> DataFrame:
    """The smallest id that each linked text is connected to: ``doc``, ``group``."""
    # a text needs one link only, if its other partners are linked to that one
    first = links.groupBy("doc").agg(F.min("leader").alias("first"))
    others = links.join(by_merge(first), "doc").where("leader != first").select("leader", "first")
    links = first.union(others).toDF("doc", "leader").distinct()
    both = materialize(links.union(links.select("leader", "doc")).toDF("doc", "other").distinct(), "links")
    groups = materialize(both.groupBy("doc").agg(F.least("doc", F.min("other")).alias("group")), "groups")
    while True:
        # the smallest group among the neighbours, then the group of that group
        near = both.join(groups.select(F.col("doc").alias("other"), "group"), "other").groupBy("doc").agg(F.min("group").alias("near"))
        step = groups.join(near, "doc").select("doc", F.col("group").alias("old"), F.least("group", "near").alias("group"))
        jump = step.join(groups.select(F.col("doc").alias("group"), F.col("group").alias("far")), "group", "left")
        groups = materialize(jump.select("doc", "old", F.least("group", F.coalesce("far", "group")).alias("group")), "groups")
        if groups.where("group != old").isEmpty():
            return groups.select("doc", "group")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``group_id`` (the smallest id in its group of near duplicates) for every row with an id.

    Texts are near duplicates if at least 0.8 of all their runs of five words
    can be aligned; groups are closed under this.  Texts with equal words are
    always one group; texts without words, null ones included, are groups of
    their own.  Ids must be whole numbers; rows that share an id should have
    been merged before, and each is grouped by its own text.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    has_word = F.col("text").rlike(r"[^ \t\n\r\x0B\f]")
    worded = texts.where(has_word)
    sketched, n_texts = materialize_counted(sketch_texts(worded), "sketches")
    copies = sketched.groupBy("digest").agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    # joined by id as well, so that the copies of one text are spread over the tasks
    firsts = materialize(sketched.join(copies.select("digest", F.col("first").alias("doc")), ["digest", "doc"]).dropDuplicates(["doc"]), "first-copies")
    groups = find_groups(worded.dropDuplicates(["doc"]), firsts.where("size(sketches) > 0").select("doc", "sketches"))
    of_text = materialize(copies.join(groups, copies["first"] == groups["doc"], "left").select(
        "digest", "copies", F.coalesce("group", "first").alias("group")), "text-groups")
    # the few texts with very many copies go to every task, so that their copies stay where they are
    hot = F.col("copies") * HOT_SHARE > n_texts
    many = F.broadcast(of_text.where(hot).select("digest", F.col("group").alias("hot_group")))
    placed = sketched.select("doc", "digest").join(many, "digest", "left")
    rest = placed.where("hot_group IS NULL").join(by_merge(of_text.where(~hot)), "digest").select("doc", "group")
    grouped = placed.where("hot_group IS NOT NULL").select("doc", F.col("hot_group").alias("group")).union(rest)
    alone = texts.where(~F.coalesce(has_word, F.lit(False))).select("doc", F.col("doc").alias("group"))
    return grouped.union(alone).toDF("doc_id", "group_id")
