"""Importance resampling against the formulas in plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from stopledger.llm import resampling
from tests.llm.conftest import ODD, table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, most_words):
    words = WORD.findall(bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()))
    return len(words), [b" ".join(words[i : i + k]) for k in range(1, most_words + 1) for i in range(len(words) - k + 1)]


def plain_draw(rows, target, percent, seed, most_words=1, buckets=10_000, least_words=20):
    def count(texts):
        return Counter(zlib.crc32(f) % buckets for text in texts for f in plain_features(text, most_words)[1])

    source, goal = count(t for _, t in rows), count(target)
    s_all, t_all = sum(source.values()), sum(goal.values())
    out, able = [], []
    for doc_id, text in rows:
        n_words, features = plain_features(text, most_words)
        weight = 0
        for feature in features:
            b = zlib.crc32(feature) % buckets
            weight += math.floor(1000 * math.log((goal[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(features), weight, score, None])
        if n_words >= least_words:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(str, map(tuple, out)))


def drawn(docs, target, percent, seed, **options):
    found = resampling.draw_like(docs, target, ["doc_id"], percent, seed, **options)
    return sorted(str((r["doc"]["doc_id"], *tuple(r)[1:])) for r in found.collect())


@pytest.mark.parametrize("most_words, percent", [(1, 10), (3, 35), (2, 100)])
def test_draw_equals_the_formulas(spark, most_words, percent):
    rows = [(i, f"Ünit {i % 7} says: word{i % 13}, word{i % 5}! " * (i % 12)) for i in range(400)]
    target = ["word1 word2 unit", None, "word3 says word4"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    found = drawn(docs, table(spark, target), percent, 9, most_words=most_words, buckets=50)
    assert found == plain_draw(rows, target, percent, 9, most_words, 50)


def test_odd_rows_and_empty_tables(spark, odd, none):
    rows = [*enumerate(ODD), (5, ODD[5]), (None, None)]
    assert drawn(odd, table(spark, ["a b c"]), 50, 1) == plain_draw(rows, ["a b c"], 50, 1)
    assert drawn(odd, none, 50, 1) == plain_draw(rows, [], 50, 1)
    assert drawn(none, odd, 50, 1) == []


def test_long_texts_are_cut_between_words(monkeypatch):
    text = "".join(f"wörd{i % 31} Of {i}," for i in range(3000)).encode()
    whole = resampling.text_features(text, 3)
    monkeypatch.setattr(resampling.split_pieces, "__defaults__", (100,))
    n_words, counts = resampling.text_features(text, 3)
    assert (n_words, +counts) == whole
