"""The columns of the corpus jobs against plain Python, over a small corpus made up for the tests."""

import hashlib
import os
import random
import re
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import tiktoken
from tokenizers import Tokenizer

from sitepulse.llm import bpe, jobs, packing
from sitepulse.llm.tokens import SPLIT_PATTERN

SPACE = "[ \t-\r]"
LINES = ["Subscribe to our newsletter for the latest news.", "x" * 39, "é" * 40, "All rights reserved by the owners of this page"]


def made_up():
    rng = random.Random(12)
    passage = " ".join(f"p{i}" for i in range(70))
    texts = {1: None, 2: "", 3: " \n\t\x0b", 4: "\n\n", 5: "12 345 !?", 6: "ok", 7: "a b c d e f g h " * 12, 8: "w " * 19, 9: "CC  by-CC BY\xa04.0",
             10: "General Public\nLicense général public license all rights, reserved", 11: "long" * 4000, 12: "中文 \U0001F600 <|endoftext|>"}
    for i in range(20, 90):
        parts = [" ".join(rng.choice(["und", "Haus", "der", "Weg"] if i % 2 else ["the", "House", "of", "way"]) + str(rng.randrange(99) or "")
                          for _ in range(rng.randrange(1, 60)))]
        parts += [rng.choice(["  ", ""]) + rng.choice([LINES[k], LINES[k].upper()]) + rng.choice(["\t", ""]) for k in range(4) if rng.random() < 0.3]
        parts += [passage] * (i % 9 == 0)
        rng.shuffle(parts)
        texts[i] = rng.choice(["\n", "\n\n"]).join(parts) + ("!!# $5" if i % 5 == 0 else "")
    texts[95] = texts[94] = texts[21]
    return texts


TEXTS = made_up()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, [None, "en", "de"][1 + i % 2 if i >= 20 else 0], "made up") for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in TEXTS if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def results(frame) -> dict:
    rows = [r.asDict() for r in frame.collect()]
    assert len(rows) == len(TEXTS)
    return {r.pop("doc_id"): r for r in rows}


def words_of(text):
    return re.findall("[^ \t-\r]+", text or "")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_lines(spark, corpus):
    def key(line):
        return ascii_lower(re.sub(f"^{SPACE}+|{SPACE}+$", "", line))

    holders = defaultdict(set)
    for i, text in TEXTS.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    dropped = {k: max(found) for k, found in holders.items() if len(found) >= 5}
    assert len(dropped) == 5  # only A to Z are lower-cased, so É and é differ
    got = results(jobs.drop_corpus_lines(spark, corpus))
    for i, text in TEXTS.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if dropped.get(key(line), i) == i]
        assert got[i] == {"n_lines": len(lines), "n_dropped": len(lines) - len(kept), "kept_sha256": sha("\n".join(kept))}


def test_passages(spark, corpus):
    got, seen = results(jobs.drop_corpus_passages(spark, corpus)), set()
    for i, text in sorted(TEXTS.items()):
        words, gone = words_of(text), set()
        own = [tuple(words[p:p + 50]) for p in range(len(words) - 49)]
        for p, window in enumerate(own):
            gone.update(range(p, p + 50) if window in seen else ())
        seen.update(own)
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert got[i] == {"n_words": len(words), "n_removed": len(gone), "kept_sha256": sha(kept)}, i


def test_quality(spark, corpus):
    got = results(jobs.judge_corpus(spark, corpus))
    for i, text in TEXTS.items():
        words, lines = words_of(text), [line for line in (text or "").split("\n") if words_of(line)]
        windows = Counter(tuple(words[p:p + 8]) for p in range(len(words) - 7))
        repeated = {q for p in range(len(words) - 7) if windows[tuple(words[p:p + 8])] > 1 for q in range(p, p + 8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want = {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
                "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "base_failed": failed}
        assert {k: got[i][k] for k in want} == want, i
        assert not (failed and got[i]["kept"])


def test_licenses(spark, corpus):
    phrases = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    got = results(jobs.scan_corpus_licenses(spark, corpus))
    for i, text in TEXTS.items():
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", ascii_lower(text))
        found = [(p, label) for phrase, label in phrases.items() for p in range(len(words))
                 if words[p:p + len(phrase.split())] == phrase.split()]
        starts = [p for p, _ in found] or [None]
        base = sorted({label for _, label in found})
        want = {"n_words": len(words), "n_base": len(found), "first_word": min(starts), "last_word": max(starts), "base_labels": ",".join(base)}
        assert {k: got[i][k] for k in want} == want, i
        labels = [label for label in got[i]["labels"].split(",") if label]
        assert labels == sorted({*labels, *base}) and 0 <= got[i]["score"] <= 1


def test_folds_and_scores_of_learned_models(spark, corpus):
    languages, toxic = results(jobs.identify_languages(spark, corpus)), results(jobs.score_corpus_toxicity(spark, corpus))
    for i, text in TEXTS.items():
        found = languages[i]
        assert found["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= found["score"] <= 1
        assert found["lang_pred"] in (("en", "de") if any(map(str.isalpha, text or "")) else ("und",))
        assert toxic[i]["held_out"] == (crc32(str(i).encode()) % 5 == 0)
        assert 0 <= toxic[i]["score"] <= 1 and toxic[i]["predicted"] == int(toxic[i]["score"] >= 0.5)


def test_exact_copies_share_a_group(spark, corpus):
    got = results(jobs.group_near_duplicates(spark, corpus))
    assert got[21]["group_id"] == got[94]["group_id"] == got[95]["group_id"] == 21
    assert got[22]["group_id"] == 22


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def library_ids():
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    tokenizer.encode_special_tokens = True
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in TEXTS.items()}


def test_packed_pieces(spark, corpus):
    ids, covered, windows = library_ids(), defaultdict(int), defaultdict(list)
    for r in sorted(jobs.pack_corpus(spark, corpus).collect(), key=lambda r: (r["doc_id"], r["start"])):
        own = [*ids[r["doc_id"]], 0]
        assert r["start"] == covered[r["doc_id"]] and r["doc_tokens"] == len(own) and r["length"] > 0
        assert r["ids_crc32"] == crc32(as_bytes(own[r["start"]:r["start"] + r["length"]]))
        covered[r["doc_id"]] += r["length"]
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    assert covered == {i: len(own) + 1 for i, own in ids.items()}
    for pieces in windows.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024


def test_token_counts(spark, corpus):
    ids, got = library_ids(), results(jobs.count_corpus_tokens(spark, corpus))
    for i, text in TEXTS.items():
        tokens = len(Tokenizer.from_file(packing.default_tokenizer()).encode(text or "", add_special_tokens=False).ids) if i == 12 else len(ids[i])
        assert (got[i]["n_bytes"], got[i]["n_tokens"], got[i]["over_limit"]) == (len((text or "").encode()), tokens, tokens > 1024), i


def test_byte_bpe(spark, corpus):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = results(jobs.encode_corpus(spark, corpus))
    for i, text in TEXTS.items():
        ids = library.encode_ordinary(text or "")
        assert got[i] == {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(as_bytes(ids)).hexdigest(), "decoded_sha256": sha(text or "")}, i
