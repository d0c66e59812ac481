import pytest

# made-up rows for the tests: missing, empty and repeated texts, and columns whose names could clash
ODD = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t", None, None), (4, "one two", "en", "b"), (4, "one two", "en", "b"),
       (5, "§ ½ ³ \U0001F600 中文", "zh", "c"), (6, "word " * 3000, "en", "c"), (7, "x" * 20_000, None, "c")]


@pytest.fixture()
def odd(spark):
    rows = [(*r, "kept", 0.5, "mine") for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, doc string, score double, `key` string")


@pytest.fixture()
def empty(odd):
    return odd.where("doc_id < 0")
