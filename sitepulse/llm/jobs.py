"""Corpus jobs: each reads the tables in a folder and returns one operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import (bpe, clustering, language, licenses, lines, neardup, neighbours, packing, phrases, quality, substrings,
                           token_counts, toxicity)
from sitepulse.llm.corpus import bounded_labels, read_corpus


def fold(modulus: int):
    """A document's fold: the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training windows of 1024 tokens, one row per piece."""
    return packing.pack_documents(read_corpus(spark, data_dir), packing.default_tokenizer(), keep_ids=False)


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded by the multilingual rank table and decoded again."""
    return bpe.encode_documents(read_corpus(spark, data_dir), bpe.default_ranks(), keep_ids=False)


def judge_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of all documents; documents labelled as good quality are the trusted ones."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    trusted = docs.join(bounded_labels(labels.where("quality = 1").select("doc_id")), "doc_id", "left_semi")
    return quality.judge_quality(docs, trusted)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents, learned from three folds in four of the labelled ones."""
    docs = read_corpus(spark, data_dir)
    model = language.learn_languages(docs.where(fold(4) != 2))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language.predict_language(model, docs, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_corpus_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four folds in five of the labelled ones."""
    docs, labels = read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    labelled = docs.where(fold(5) != 0).join(bounded_labels(labels.select("doc_id", "toxic")), "doc_id")
    scored = toxicity.score_toxicity(toxicity.learn_toxicity(labelled), docs)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that five or more of them share."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", F.coalesce(
        F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)).alias("line_ends"))
    kept = lines.drop_repeated_lines(docs)
    return kept.select("doc_id", (F.col("line_ends") + 1).cast("long").alias("n_lines"), "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def scan_corpus_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    base = F.filter("matches", lambda m: m["exact"])
    firsts = F.transform(base, lambda m: m["first_word"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    return licenses.scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0)).alias("score"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    rows = read_corpus(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def drop_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages of 50 words that an earlier document has; the digest is of the words joined by one space."""
    kept = substrings.drop_repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[ \t\n\r\x0B\f]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of all documents."""
    return neardup.near_duplicates(read_corpus(spark, data_dir))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of all embeddings after five rounds, from starting vectors picked by a hash of their id."""
    rows = read_corpus(spark, data_dir, "embeddings")
    return clustering.cluster_vectors(rows, 40, 5, lambda i: F.sha2(F.concat(F.lit("2:"), i.cast("string")).cast("binary"), 256))


def mine_corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return phrases.mine_collocations(read_corpus(spark, data_dir))


def count_corpus_tokens(spark: SparkSession, data_dir: str, window: int = 1024) -> DataFrame:
    """Bytes and tokens of all documents, and how many characters of each fit a window."""
    counts = token_counts.count_prefix_tokens(read_corpus(spark, data_dir), packing.default_tokenizer())
    tokens = token_counts.tokens_within_chars(F.col("prefix_tokens"), F.size("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > window).alias("over_limit"),
                         token_counts.chars_within_tokens(F.col("prefix_tokens"), window).alias("chars_in_limit"))
