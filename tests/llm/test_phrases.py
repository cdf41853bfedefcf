"""Phrase mining against plain counting over small made-up texts."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stopledger.llm import phrases
from tests.llm.conftest import ODD, table

SCHEMA = "lang string, text string"
#: Made-up chatter: one text repeats a phrase that no other has, so a sample can miss it.
TEXTS = [
    ("en", "The red car stopped, the RED car left. Red car!\nthe red car"),
    ("en", "a red car; a blue car a blue car\ta blue car: " * 4),
    ("en", "only here and only now " * 9),
    (None, "the red car the red car the red car"),
    ("de", "Über\x1fdas Auto. über das AUTO, über das auto? über das auto"),
    ("de", None),
    ("fr", ""),
    ("und", "the red car"),
] + [("en", f"filler {i % 3} words and more words {i}") for i in range(30)]


def plain_counts(rows, most):
    counts = Counter()
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und", ""] += len(words)
            for size in range(1, most + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und", " ".join(words[i : i + size])] += 1
    return counts


def plain_collocations(counts, least, top):
    found = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        if len(words) < 2 or a < least:
            continue
        longer = [c for (other, p), c in counts.items() if other == lang and len(p) > len(phrase) and c >= least and f" {phrase} " in f" {p} "]
        if max(longer, default=0) >= a:
            continue
        n = counts[lang, ""]
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, phrase.encode(), (phrase, a, left, right, n, score)))
    return {(lang, i + 1, *row[-1]) for lang, rows in found.items() for i, row in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("share", [0.0, 0.3, 1.0])
def test_counts_are_exact_whatever_the_sample_misses(spark, share):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    found = phrases.frequent_phrases(docs, most_words=4, least=3, share=share)
    expected = {k: c for k, c in plain_counts(TEXTS, 4).items() if c and (k[1] == "" or c >= 3)}
    assert {(r["lang"], r["phrase"]): r["count"] for r in found.collect()} == expected


def test_collocations_equal_plain_scoring(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    frequent = phrases.frequent_phrases(docs, least=3, share=0.5)
    for top in (2, 100):
        found = phrases.collocations(frequent, least=3, top=top)
        assert {tuple(r) for r in found.collect()} == plain_collocations(plain_counts(TEXTS, 5), 3, top)


def test_sample_failures_are_followed_to_longer_phrases(spark):
    """Nothing is proposed, so the expansion pass has to find every phrase of two words and more."""
    docs = spark.createDataFrame([("en", "one two three four five six")] * 5, SCHEMA)
    found = phrases.frequent_phrases(docs, least=5, share=0.0)
    assert found.where("words > 0").count() == 6 + 5 + 4 + 3 + 2


def test_scores_beyond_64_bits(spark):
    big = 10**15
    rows = [("en", "", 0, 3 * big), ("en", "a", 1, big), ("en", "b", 1, big + 1), ("en", "a b", 2, big - 1)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, words int, count long"))
    assert found.first()["score"] == 1000 * (big - 1) * 3 * big // (big * (big + 1))


def test_odd_and_empty_tables(spark, odd, none):
    docs = odd.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    found = phrases.frequent_phrases(docs, most_words=2, least=50)
    texts = [("en" if i % 2 == 0 else None, t) for i, t in enumerate(ODD)] + [(None, ODD[5])]
    expected = {k: c for k, c in plain_counts(texts, 2).items() if c and (k[1] == "" or c >= 50)}
    assert {(r["lang"], r["phrase"]): r["count"] for r in found.collect()} == expected
    nothing = phrases.frequent_phrases(none.withColumn("lang", F.lit("en")))
    assert nothing.isEmpty() and phrases.collocations(nothing).isEmpty()
    assert phrases.collocations(phrases.frequent_phrases(table(spark, [None, ""]).withColumn("lang", F.lit("en")))).isEmpty()
