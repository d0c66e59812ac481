from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sitepulse.llm import packing, token_counts

TEXTS = ["", " ", "  a  b\n\n c", "it's\x1c \x1d x", "a　b   c²³ ½", "\n\n\n", "tab\t\tx \ty  ", "a" * 300, " \n a\r\n b\x85c\xa0 d",
         "1234567 don't we'll they're I'D", "Straße, où ça? 中文 \U0001F600", "a<|endoftext|><|endoftext|> b <|endof", "'r ''re 'll\t'v"]


def check(text):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    counts = token_counts.load_counter(packing.default_tokenizer()).count(text).tolist()
    assert counts == [len(tokenizer.encode(text[:k], add_special_tokens=False).ids) for k in range(1, len(text) + 1)]


def test_every_prefix_has_the_count_of_the_tokenizer_library():
    for text in TEXTS:
        check(text)


@settings(max_examples=60, deadline=None)
@given(st.text(st.sampled_from("abehlnrstv' \n\t.,1é中<|endoftext|>"), max_size=40))
def test_any_text(text):
    check(text)


def test_stored_counts_answer_cuts_and_budgets(spark, odd, empty):
    counts = token_counts.count_prefix_tokens(odd, packing.default_tokenizer())
    assert counts.count() == odd.count()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    length = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    prefix = F.col("prefix_tokens")
    rows = counts.join(odd.select("doc_id", "text").distinct(), "doc_id").select(
        "text", "n_bytes", token_counts.tokens_within_chars(prefix, 9).alias("cut"),
        token_counts.chars_within_tokens(prefix, 3).alias("budget")).collect()
    for row in rows:
        text = row["text"] or ""
        assert row["n_bytes"] == len(text.encode()) and row["cut"] == length(text[:9])
        assert row["budget"] == max(k for k in range(min(len(text), 400) + 1) if length(text[:k]) <= 3)
    assert token_counts.count_prefix_tokens(empty, packing.default_tokenizer()).count() == 0
