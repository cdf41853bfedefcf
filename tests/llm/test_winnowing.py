"""Benchmark passages against a direct search for every window of words."""

import random
import re

import pytest

from stopledger.llm import winnowing
from tests.llm.conftest import table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(texts, items):
    windows = {}
    for name, text in items:
        own = words(text)
        size = min(len(own), winnowing.SPAN_WORDS)
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(name))
    found = []
    for number, text in enumerate(texts):
        own, hit, names = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if match := windows.get(tuple(own[i : i + size])):
                    names |= match
                    hit.update(range(i, i + size))
        found.append((number, len(own), len(hit), sorted(names)))
    return found


@pytest.mark.parametrize(("filter_bits", "surroundings"), [(27, 64), (10, 64), (27, 1), (27, 0)])
def test_equals_direct_search_however_hits_are_extended(spark, monkeypatch, filter_bits, surroundings):
    """With a large and a full filter, and with some or all fingerprints too frequent to be extended."""
    monkeypatch.setattr(winnowing, "MOST_FILTER_BITS", filter_bits)
    monkeypatch.setattr(winnowing, "MOST_SURROUNDINGS", surroundings)
    random.seed(filter_bits)
    vocabulary = ["a", "b", "É-c", "D", "7."]
    texts = [None, "", *[" ".join(random.choices(vocabulary, k=random.randint(0, 60))) for _ in range(30)]]
    items = [(i, " ".join(random.choices(vocabulary, k=k))) for i, k in enumerate([0, 3, 9, 10, 12, 16, 400])] + [(9, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = winnowing.find_benchmark_passages(table(spark, texts), benchmark, ["doc_id"]).collect()
    assert sorted((r["doc"]["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in rows) == expected(texts, items[:-1])


def test_hits_end_where_words_differ_and_never_leave_a_text(spark):
    item = [f"w{i}" for i in range(30)]
    texts = [
        " ".join(["x", *item[3:13], "y"]),
        " ".join(["x", *item[3:12], "y", *item[13:22]]),
        " ".join(item[20:]),
        " ".join(item[21:]),
        " ".join([*item, *item[:10]]),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item[:15]))], "item_id long, text string")
    rows = winnowing.find_benchmark_passages(table(spark, texts), benchmark, ["doc_id"]).collect()
    found = {r["doc"]["doc_id"]: ([tuple(s) for s in r["spans"]], r["items"]) for r in rows}
    assert found == {0: ([(1, 11)], ["1", "2"]), 1: ([], []), 2: ([(0, 10)], ["1"]), 3: ([], []), 4: ([(0, 40)], ["1", "2"])}


def test_rows_with_one_id_or_none_all_stay_and_items_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "one two three"), (1, "four"), (1, "four"), (None, "two three"), (None, "five")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "Two three"), (4, "four")], "item_id long, text string")
    rows = winnowing.find_benchmark_passages(docs, benchmark, ["doc_id", "text"]).collect()
    found = sorted((r["doc"]["text"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]]) for r in rows)
    assert found == [("five", 0, [], []), *[("four", 1, ["4"], [(0, 1)])] * 2, ("one two three", 2, [], [(1, 3)]), ("two three", 2, [], [(0, 2)])]


def test_empty_tables(spark, odd, none):
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in winnowing.find_benchmark_passages(odd, no_items, ["doc", "id"]).collect()} == {0}
    assert winnowing.find_benchmark_passages(none, no_items, ["doc_id"]).count() == 0
