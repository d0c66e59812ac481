import hashlib
import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sitepulse.llm import bpe, packing
from sitepulse.llm.tokens import SPLIT_PATTERN, tokenizer_encoder

TEXTS = ["", " ", "  a  b\n\n c", "it's\x1c \x1d x", "a　b   c²³ ½", "\n\n\n", "tab\t\tx \ty  ", "a" * 3000, " \n a\r\n b\x85c\xa0 d",
         "1234567 don't we'll I'D <|endoftext|>", "Straße, où ça? 中文 \U0001F600"]


def test_ids_are_those_of_the_tokenizer_library():
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    encoder = tokenizer_encoder(path)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_byte_bpe_encodes_like_tiktoken_and_decodes_to_the_text():
    ranks = bpe.read_ranks(bpe.default_ranks())
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    model = bpe.ByteBpe(ranks)
    for text in TEXTS:
        assert model.encode(text).tolist() == other.encode_ordinary(text)
        assert model.decode(model.encode(text)) == text.encode()


def test_byte_bpe_merges_the_new_words_of_a_text_in_one_call(monkeypatch):
    ranks = bpe.read_ranks(bpe.default_ranks())
    other = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = np.random.default_rng(3)
    words = ["".join(map(chr, rng.integers(97, 123, 9))) for _ in range(2500)]
    text = " ".join(words[:900]) + "\n" + "\n\r\n\t".join(w + "ß's²," for w in words[900:])
    assert bpe.ByteBpe(ranks).encode(text).tolist() == other.encode_ordinary(text)
    model, calls = bpe.ByteBpe(ranks), []
    merge = model._model.encode
    monkeypatch.setattr(model._model, "encode", lambda texts, **options: calls.append(texts) or merge(texts, **options))
    assert model.encode(" ".join(words[:900])).tolist() == other.encode_ordinary(" ".join(words[:900]))
    assert len(calls) == 1 and isinstance(calls[0], str)
    few = bpe.ByteBpe({b"a": 0, b"b": 1, b"ab": 2})
    assert few.encode("abab").tolist() == [2, 2] and few.decode(few.encode("abab")) == b"abab"
    for text in ("abc", "c", "ab c ab"):  # bytes that the table lacks are never dropped in silence
        with pytest.raises(OverflowError):
            few.encode(text)


def test_encode_documents(spark, odd, empty):
    rows = bpe.encode_documents(odd, bpe.default_ranks()).collect()
    assert len(rows) == odd.count() and all(r["n_tokens"] == len(r["ids"]) for r in rows)
    assert {r["doc_id"] for r in rows if r["n_tokens"] == 0} == {1, 2}
    assert next(r for r in rows if r["doc_id"] == 7)["decoded_sha256"] == hashlib.sha256(b"x" * 20_000).hexdigest()
    assert bpe.encode_documents(empty, bpe.default_ranks()).count() == 0


def test_packer_takes_the_level_with_the_smallest_sum_of_squares():
    rng = np.random.default_rng(5)
    packer = packing.SquaresPacker(16)
    for length in rng.integers(1, 17, 500):
        length = int(length)
        costs = {}
        for level in range(17 - length):
            if level and not packer.counts[level]:
                continue
            after = packer.counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 16
            costs[level] = int((after[:16] ** 2).sum())
        assert costs[packer.level_for(length)] == min(costs.values())
        packer.add((0, 0, b"\0\0\0\0" * length, length))


@pytest.mark.parametrize("size", [8, 1024])
def test_windows_hold_every_token_once(odd, size):
    rows = packing.pack_documents(odd, packing.default_tokenizer(), size=size).toPandas()
    encoder = tokenizer_encoder(packing.default_tokenizer())
    for doc_id, text in ((r["doc_id"], r["text"]) for r in odd.dropDuplicates(["doc_id"]).collect()):
        pieces = rows[rows["doc_id"] == doc_id].sort_values("start")
        copies = 2 if doc_id == 4 else 1
        ids = [*np.frombuffer(encoder.encode(text or ""), "<u4").tolist(), 0]
        assert sorted(i for p in pieces["ids"] for i in p) == sorted(ids * copies)
        assert (pieces["doc_tokens"] == len(ids)).all()
        if copies == 1:
            assert [i for p in pieces["ids"] for i in p] == ids
    for _, window in rows.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == [0, *window["length"].cumsum()[:-1]]
        total = int(window["length"].sum())
        assert total == size or total.bit_count() == 1 and total < size


def test_packing_an_empty_table(empty):
    assert packing.pack_documents(empty, packing.default_tokenizer()).count() == 0
    assert os.path.exists(packing.default_tokenizer())
