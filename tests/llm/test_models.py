import random

import numpy as np

from sitepulse.llm import language, licenses, neighbours, quality, toxicity

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ter"]}


def prose(rng, lang, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_language_of_held_out_texts(spark, odd, empty):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 80"))
    found = docs.where("doc_id >= 80").select("lang", language.predict_language(model, docs, docs["text"]).alias("found")).collect()
    assert all(r["lang"] == r["found"]["lang"] and r["found"]["score"] > 0.5 for r in found)
    predicted = {r["doc_id"]: r["found"]["lang"] for r in odd.select("doc_id", language.predict_language(model, odd, odd["text"]).alias("found")).collect()}
    assert {predicted[i] for i in (1, 2, 3)} == {"und"} and predicted[4] != "und"
    assert language.learn_languages(empty).predict("some text") == ("und", 0.0)


def test_toxicity_of_held_out_texts(spark, odd, empty):
    # invented words stand for insults
    rng = random.Random(2)
    rows = []
    for i in range(1200):
        words = prose(rng, "aa", 60).split()
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["grumblefoot", "snarkwit"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(docs.where("doc_id < 900"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(model, docs.where("doc_id >= 900")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in scores]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(model, odd).collect())
    nothing = toxicity.learn_toxicity(empty.selectExpr("text", "1 as toxic"))
    assert 0 <= nothing.score(b"any text") <= 1


def test_rare_insult_among_many_toxic_texts(spark, monkeypatch):
    # an invented word stands for an insult
    filler = " ".join(f"w{i}" for i in range(500))
    docs = spark.range(5000).selectExpr("id", f"concat('{filler} ', id, if(id < 18 and id % 2 = 1, ' grumblefoot', '')) as text", "id % 2 as toxic")
    model = toxicity.learn_toxicity(docs)
    assert toxicity.number_words(model.vocabulary, toxicity.word_keys(b"grumblefoot"))[0] > 0
    assert model.ratio(b"w1 w2 grumblefoot") > model.ratio(b"w1 w2 unheard")
    some = docs.where("id < 40")
    scores = lambda m: [r["score"] for r in toxicity.score_toxicity(m, some, "id").orderBy("doc_id").collect()]
    monkeypatch.setattr(toxicity, "SHARED_PAIRS", 0)
    joined = toxicity.learn_toxicity(docs)
    assert joined.table is not None and np.allclose(scores(joined), scores(model))


def test_toxicity_of_texts_judged_together(spark, monkeypatch):
    # invented words stand for insults
    rng = random.Random(6)
    text = lambda i, n: " ".join(rng.choice(["ka", "lo", "mi", "tu", "snarkwit" if i % 2 else "sol"]) for _ in range(n))
    model = toxicity.learn_toxicity(spark.createDataFrame([(text(i, 30), i % 2) for i in range(200)], "text string, toxic int"))
    texts = [None, b"", b"!?", b"ka", b"unheard", *[text(i, i).encode() for i in range(40)]]
    texts += texts

    def alone(words):
        numbers = [toxicity.number_words(model.vocabulary, toxicity.word_keys(w))[0] for w in words]
        size, pairs, steps = len(model.vocabulary) + 1, model.pairs[0].tolist(), []
        for before, word in zip([size, *numbers], numbers):
            pair = before * (size + 1) + word
            known = model.pairs[1][:, pairs.index(pair)] if pair in pairs else (0, 0)
            ordinary, toxic = (np.log(known[c] + model.backoff[c][before] * model.word_p[c][word]) for c in (0, 1))
            steps.append(toxic - ordinary)
        return max(sum(steps[i:i + 5]) for i in range(max(len(steps) - 4, 1))) / 5

    expected = [alone((t or b"").replace(b"!?", b"").split()) for t in texts]
    assert len(set(expected)) > 30 and np.allclose(model.ratios(texts), expected) and model.ratios([]) == []
    looked_up = []
    number_words = toxicity.number_words
    monkeypatch.setattr(toxicity, "number_words", lambda table, keys: looked_up.append(len(keys)) or number_words(table, keys))
    together = model.ratios(texts)
    assert len(looked_up) == 2  # words and pairs, each once for all texts
    monkeypatch.setattr(toxicity, "WORDS_AT_ONCE", 7)
    assert model.ratios(texts) == together == [model.ratio(t) for t in texts]


def test_repeated_words_against_brute_force():
    rng = random.Random(4)
    for _ in range(80):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(60))]
        windows = [tuple(words[p:p + 8]) for p in range(len(words) - 7)]
        covered = {q for p, w in enumerate(windows) if windows.count(w) > 1 for q in range(p, p + 8)}
        assert quality.repeated_words(words) == len(covered)


def test_quality_rules_and_verdict(spark, odd, empty):
    assert quality.text_measures("ab c#\nab c#\n\n é".encode()) == (5, 9, 2, 1, 0)
    rng = random.Random(5)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb")) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.judge_quality(docs, docs.where("doc_id % 2 = 1 and doc_id < 100")).collect()}
    assert not any(r["base_failed"] for r in got.values())
    assert np.mean([r["kept"] == (i % 2 == 1) for i, r in got.items()]) > 0.95
    judged = quality.judge_quality(odd, empty).collect()
    assert len(judged) == odd.count() and not any(r["kept"] for r in judged)


def test_license_notices(spark, odd, empty):
    texts = ["Released under the MIT License.", "x released undr the MIT licence y", "All  rights-reserved, CC BY 4.0 cc by", "released by a license", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["matches"] for r in licenses.scan_licenses(docs).collect()}
    assert [(m["label"], m["first_word"], m["last_word"], m["errors"]) for m in got[0]] == [("mit", 0, 4, 0)]
    assert [(m["label"], m["first_word"], m["errors"] > 0) for m in got[1]] == [("mit", 1, True)]
    assert sorted((m["label"], m["first_word"]) for m in got[2]) == [("cc-by", 3), ("cc-by", 7), ("reserved", 0)]
    assert not got[3] and not got[4]
    assert licenses.scan_licenses(odd).count() == odd.count() and licenses.scan_licenses(empty).count() == 0


def test_misspelt_notice_before_an_exact_copy():
    # the spelling mistakes are deliberate
    search = licenses.NoticeSearch({}, licenses.NOTICES).search
    found = search(" released undr the mit licence released under the mit license released under teh mit license ")
    assert [(m.label, m.first_word, m.errors > 0) for m in found] == [("mit", 0, True), ("mit", 5, False), ("mit", 10, True)]


def test_similar_licenses_are_told_apart():
    search = licenses.NoticeSearch({}, licenses.NOTICES).search
    assert search(" released under the mpl license ") == []
    for name, label in {"4 0": "cc-by", "sharealike 4 0": "cc-by-sa", "noncommercial 4 0": "cc-by-nc", "noncomercial sharealike 4 0": "cc-by-nc-sa",
                        "noncommercial noderivatives 4 0": "cc-by-nc-nd"}.items():
        assert [m.label for m in search(f" this is licensed under a creative commons attribution {name} license ")] == [label]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 1500)] + 0.4 * rng.normal(size=(1500, 16))).astype(np.float32)
    vectors[100:160] = vectors[100]  # many equal rows, some of them queries
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).toPandas()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query in range(0, 1500, 50):
        score = np.round(unit @ unit[query], 12)
        best = [i for i in np.lexsort((np.arange(1500), -score)) if i != query][:5]
        found = got[got["query_id"] == query].sort_values("rank")
        assert found["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(found["score"], unit[found["vec_id"]] @ unit[query])
        hits += len({*best} & {*found["vec_id"]})
        if query in (100, 150):
            assert found["vec_id"].tolist() == best
    assert hits / 150 >= 0.9 and got["query_id"].nunique() == 30
    assert neighbours.nearest_neighbours(table.where("vec_id >= 2000"), table).count() == 0


def test_vectors_of_other_lengths_have_neighbours_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 7)  # so that queries come in several batches
    rng = np.random.default_rng(7)
    rows = {i: rng.normal(size=7 if i % 10 == 3 else 1 if i == 5 else 8).astype(np.float32) for i in range(40)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table, recall=1.0).toPandas()
    for query, vector in rows.items():
        scores = {i: v.astype(float) @ vector / np.linalg.norm(v.astype(float)) / np.linalg.norm(vector.astype(float))
                  for i, v in rows.items() if i != query and len(v) == len(vector)}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:5]
        assert got[got["query_id"] == query].sort_values("rank")["vec_id"].tolist() == best
