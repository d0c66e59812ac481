import random

import numpy as np
from pyspark.sql import functions as F

from sitepulse.llm import lines, neardup, substrings

LONG = "a line of some forty characters or rather more"


def made_up(rng, words):
    return [f"w{rng.randrange(5000)}" for _ in range(words)]


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rows = [(i, f"own {i}\n  {LONG.upper()} \nshort") for i in range(6)] + [(9, None), (10, "")]
    kept = {r["doc_id"]: r for r in lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [kept[i]["text"] for i in (0, 9, 10)] == ["own 0\nshort", None, ""]
    assert kept[5]["text"] == rows[5][1] and [kept[i]["n_dropped"] for i in (0, 5, 9)] == [1, 0, 0]


def test_line_index_is_reversible(spark):
    rows = [(i, f"{LONG}\n{LONG} {i % 2}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    state = lambda index: sorted((bytes(r["key"]), r["n_docs"], r["keeper"]) for r in index.counts.collect())
    first = lines.build_index(docs.where("doc_id < 5"))
    second = lines.change_index(first, added=docs.where("doc_id >= 5"))
    assert state(second) == state(lines.build_index(docs)) and len(state(second)) == 2
    back = lines.change_index(second, removed=docs.where("doc_id >= 5"))
    assert state(back) == state(first) and len(state(first)) == 1
    (marks,) = [lines.CuckooFilter(data=bytes(r["marks"])) for r in back.filters.collect()]
    assert marks.contains([k for k, _, _ in state(first)]).all() and np.count_nonzero(marks.table) == 1


def test_references_sent_to_their_filter(spark, monkeypatch):
    for name, value in {"FILTER_BYTES": 0, "SHARD_LINES": 4, "FILTER_ROWS": 10}.items():
        monkeypatch.setattr(lines, name, value)
    rows = [(i, "\n".join(f"{LONG} {k}" for k in range(30) if i % 6 < 5 or k < 3)) for i in range(12)]
    docs = spark.createDataFrame(rows + [(None, LONG)], "doc_id long, text string")
    index = lines.build_index(docs)
    assert index.shards > 5 and {r["key"] for r in lines._possible(index).collect()} == {r["key"] for r in index.counts.collect()}
    got = {r["doc_id"]: r["text"] for r in lines.drop_repeated_lines(docs, index).collect()}
    assert got == {**{i: "" for i in range(10)}, 10: "\n".join(f"{LONG} {k}" for k in range(3, 30)), 11: "\n".join(f"{LONG} {k}" for k in range(3)),
                   None: LONG}


def test_cuckoo_filter():
    keys = [random.Random(i).randbytes(16) for i in range(3000)]
    table = lines.CuckooFilter(2000)
    assert all(map(table.insert, keys[:2000])) and table.contains(keys[:2000]).all()
    assert table.contains(keys[2000:]).mean() < 0.01
    for key in keys[:1000]:
        table.delete(key)
    assert table.contains(keys[1000:2000]).all() and table.contains(keys[:1000]).mean() < 0.01


def test_passages_against_brute_force(spark):
    rng = random.Random(3)
    shared = [made_up(rng, n) for n in (49, 50, 51, 120)]
    texts = {i: made_up(rng, rng.randrange(80)) for i in range(40)}
    for i in texts:
        for _ in range(rng.randrange(3)):
            texts[i] += rng.choice(shared) + made_up(rng, rng.randrange(4))
    texts[40], texts[41] = ["same"] * 200, ["same"] * 60
    rows = [(i, " ".join(w)) for i, w in texts.items()] + [(50, None), (None, " ".join(shared[3]))]
    got = {r["doc_id"]: r for r in substrings.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for i, words in texts.items():
        gone = set()
        own = [tuple(words[p:p + 50]) for p in range(len(words) - 49)]
        for p, window in enumerate(own):
            if window in seen:
                gone.update(range(p, p + 50))
        seen.update(own)
        assert got[i]["text"].split() == [w for p, w in enumerate(words) if p not in gone]
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))
    assert got[50]["text"] == "" and got[None]["n_removed"] == 0


def test_white_space_outside_removed_passages_stays(spark):
    passage = "\n".join(made_up(random.Random(7), 60))
    texts = [f"Title\n\n  {passage}\n", f"\tOther title\n\n{passage}\n\n  the end\n", " a\n\n  b  \n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in substrings.drop_repeated_passages(docs).collect()}
    assert got == {0: texts[0], 1: "\tOther title\n\n\n\n  the end\n", 2: texts[2]}


def test_aligned_runs_against_full_table():
    rng = np.random.default_rng(1)
    for _ in range(60):
        a, b = (rng.integers(0, 6, rng.integers(1, 30)).astype(np.uint64) for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert neardup.banded_common(a, b, 30) == best[-1, -1]


def test_near_duplicates_are_grouped(spark):
    rng = random.Random(8)
    rows, number = [], 0
    for group in range(12):
        words = made_up(rng, 300)
        for copy in range(4):
            edited = list(words)
            for at in rng.sample(range(300), copy * 2):
                edited[at] = "edit"
            rows.append((number, " ".join(edited)))
            number += 1
        rows.append((number, " ".join(words[150:] + made_up(rng, 150))))  # shares half its words
        number += 1
    rows += [(900, None), (901, ""), (902, "tiny text"), (903, "tiny  text")]
    got = {r["doc_id"]: r["group_id"] for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = {i: i // 5 * 5 if i % 5 < 4 else i for i in range(number)} | {900: 900, 901: 901, 902: 902, 903: 902}
    assert got == expected


def test_pairs_among_many_texts_with_a_long_common_passage(spark):
    rng = random.Random(11)
    common, rows = made_up(rng, 250), []
    for pair in range(100):  # two texts of a pair are 0.82 alike, all others 0.71
        both = made_up(rng, 20)
        rows += [(2 * pair + k, " ".join(common + both + made_up(rng, 30))) for k in range(2)]
    got = {r["doc_id"]: r["group_id"] for r in neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i // 2 * 2 for i in range(200)}


def test_odd_rows_and_empty_tables(odd, empty):
    for run in (lines.drop_repeated_lines, substrings.drop_repeated_passages):
        result = run(odd)
        assert result.count() == odd.count() and set(odd.columns) < set(result.columns)
        assert result.where(F.col("doc") == "kept").count() == odd.count()
        assert run(empty).count() == 0
    assert neardup.near_duplicates(odd).count() == odd.count()
    assert neardup.near_duplicates(empty).count() == 0


def test_passage_that_all_documents_share_over_many_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_CHARS", 2000)
    rng = random.Random(5)
    shared = made_up(rng, 90)
    rows = [(i, " ".join(made_up(rng, i % 7 * 10) + shared + [f"end{i}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["n_removed"] for r in substrings.drop_repeated_passages(docs).collect()}
    assert got == {i: 90 if i else 0 for i in range(60)}


def pairs_with_a_common_passage(pairs):
    rng = random.Random(12)
    common, rows = made_up(rng, 250), []
    for pair in range(pairs):  # two texts of a pair are 0.82 alike, all others 0.71
        both = made_up(rng, 20)
        rows += [(2 * pair + k, " ".join(common + both + made_up(rng, 30))) for k in range(2)]
    return rows


def test_groups_are_formed_from_few_tables(spark, monkeypatch):
    connect, tables = neardup.connect, []

    def watched(links):
        tables.append(links._jdf.queryExecution().analyzed().toString().count("Relation"))
        return connect(links)

    monkeypatch.setattr(neardup, "connect", watched)
    docs = spark.createDataFrame(pairs_with_a_common_passage(60), "doc_id long, text string")
    assert neardup.near_duplicates(docs).where("group_id = doc_id - doc_id % 2").count() == 120
    assert tables and max(tables) <= 2  # the groups so far and the new links


def test_runs_of_texts_stay_out_of_the_driver(spark, monkeypatch):
    def refused(self):
        raise AssertionError("a table was sent to the driver")

    docs = spark.createDataFrame(pairs_with_a_common_passage(60), "doc_id long, text string")
    monkeypatch.setattr(type(docs), "toArrow", refused)
    assert neardup.near_duplicates(docs).where("group_id = doc_id - doc_id % 2").count() == 120
