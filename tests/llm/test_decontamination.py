"""Benchmark passages against a search word by word."""

import random
import re
from hashlib import sha256

import pytest

from petaspark.llm import decontamination
from petaspark.llm.decontamination import contamination_report, find_passages, index_documents

COLUMNS = "doc_id long, text string, row string, words string"


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(documents, items):
    out = []
    for doc_id, text, *_ in documents:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            sought = words_of(item)
            for start in range(max(len(sought) - 10, 0) + 1) if sought else ():
                passage = sought[start:start + 10]
                for at in range(len(words) - len(passage) + 1):
                    if words[at:at + len(passage)] == passage:
                        hit.update(range(at, at + len(passage)))
                        found.update([] if item_id is None else [str(item_id)])
        out.append((doc_id, len(words), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    return sorted(out, key=str)


@pytest.mark.parametrize("pass_words, places", [(2 ** 22, 2 ** 21), (20, 3)])
def test_same_hits_as_a_plain_search(spark, monkeypatch, pass_words, places):
    monkeypatch.setattr(decontamination, "PASS_WORDS", pass_words)
    monkeypatch.setattr(decontamination, "PLACES", places)
    rng = random.Random(3)

    def line(n):
        return " ".join(rng.choices(["a", "b", "The", "c3", "é"], k=n))

    items = [(i, line(rng.choice([1, 4, 9, 10, 11, 14]))) for i in range(12)] + [(20, None), (21, ""), (None, "only here"), (23, "... !")]
    items += [items[0], (10, "z")]
    documents = [(i, line(rng.randint(0, 40)) + rng.choice(["", " ", ", ", "\n"]) + rng.choice(items)[1].__str__().upper(), "x", "y") for i in range(60)]
    documents += [(100, None, "x", "y"), (None, "", "x", "y"), documents[0], documents[0], (101, "Only\x00here " * 3 + "b " * 50_000, "x", "y"),
                  (102, "only", "x", "y"), (103, "here", "x", "y")]
    table = spark.createDataFrame(documents, COLUMNS).repartition(3)
    report = contamination_report(table, spark.createDataFrame(items, "item_id long, text string")).drop("n_near_items")
    assert sorted((tuple(r) for r in report.collect()), key=str) == plain_report(documents, items)


def test_near_passages(spark):
    item = "one two three four five six seven eight nine ten"
    texts = [item, item.replace("three four", "four three"), item.replace("five", "five and a"), item.replace("ten", "x y z ten"), item.replace("six", "")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in find_passages(index_documents(documents), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()}
    assert [found[i]["items"] for i in range(5)] == [["7"], [], [], [], []]
    assert [found[i].near_items for i in range(5)] == [[], ["7"], ["7"], [], []]
    assert [(r.start, r.end) for r in found[0].runs] == [(0, 10)]


def test_empty_tables(spark):
    nothing, item = spark.createDataFrame([], COLUMNS), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert contamination_report(nothing, item).count() == 0
    rows = contamination_report(spark.createDataFrame([(1, "a b", "x", "y")], COLUMNS), item.limit(0)).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]
