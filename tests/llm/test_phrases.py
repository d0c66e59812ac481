import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import phrases


def brute_force(rows, least, longest, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in often.items():
            if any(b >= a and len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(n, seed):
    """Made-up texts with set phrases among random words."""
    rng = np.random.default_rng(seed)
    sets = ["as a matter of fact", "New York City", "in spite of", "à la carte"]
    signs = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n", "!"]
    for _ in range(n):
        words = [sets[rng.integers(4)] if rng.random() < 0.2 else f"w{int(rng.exponential(8))}" for _ in range(rng.integers(0, 60))]
        yield ["en", "fr", None][rng.integers(3)], "".join(w + signs[rng.integers(10)] for w in words)


@pytest.mark.parametrize("share", [0.05, 0.5, 1.0])
def test_collocations_are_those_of_brute_force(spark, share):
    rows = [*made_up(400, 3), ("en", None), ("en", ""), (None, "a a a a a a a a a a a a a")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5).withColumn("phrase", F.lit("clash"))
    found = phrases.mine_collocations(docs, least=8, longest=5, top=40, share=share)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 8, 5, 40)


def test_a_border_failure_is_followed_to_full_length(spark):
    rows = [("en", "one two three four five.")] * 30
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    # the sample is empty, so the border is all single words
    found = phrases.frequent_phrases(docs, least=30, longest=5, share=1e-9)
    assert {r["phrase"]: r["n"] for r in found.collect()}["one two three four five"] == 30
    assert found.count() == 1 + 5 + 4 + 3 + 2 + 1


def test_blocks_add_up(spark):
    texts = [(lang or "und", text) for lang, text in made_up(50, 4)]
    blocks = Counter()
    for lang, text in texts:
        block = phrases.Block()
        block.add(lang.encode(), text.encode())
        for batch in block.count(3, None, None):
            for row in batch.to_pylist():
                blocks[row["lang"].decode(), row["phrase"].decode()] += row["n"]
    whole = phrases.count_phrases(spark.createDataFrame(texts, "lang string, text string"), 3)
    assert {(r["lang"], r["phrase"]): r["n"] for r in whole.collect()} == dict(blocks)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 10 ** 13 + 7
    rows = [("en", "", 10 ** 15 + 3), ("en", "a", big), ("en", "b", big - 2), ("en", "a b", big - 5)]
    found = phrases.score_collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()[0]
    assert found["score"] == 1000 * (big - 5) * (10 ** 15 + 3) // (big * (big - 2))


def test_odd_and_empty_tables(odd, empty):
    assert phrases.mine_collocations(empty).count() == 0
    found = phrases.mine_collocations(odd, least=2000, longest=3).collect()
    assert {(r["lang"], r["phrase"], r["a"]) for r in found} == {("en", "word word", 2999), ("en", "word word word", 2998)}
