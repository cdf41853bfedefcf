"""Measurements against plain Python, and policies read from the bits alone."""

import random
import re
from collections import Counter

from stopledger.llm import rule_ledger
from tests.llm.conftest import ODD, table


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measurements(spark, odd, none):
    random.seed(8)
    texts = ODD + ["".join(random.choices("ab \n\t#é", k=random.randint(0, 300))) for _ in range(200)]
    rows = rule_ledger.rule_ledger(table(spark, texts), ["doc_id"]).collect()
    assert {r["doc"]["doc_id"]: tuple(r[m] for m in rule_ledger.MEASURES[:5]) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert rule_ledger.rule_ledger(odd, ["id", "score"]).count() == odd.count()
    assert rule_ledger.rule_ledger(none, ["doc_id"]).count() == 0


def test_ablation_counts_what_each_rule_removes(spark):
    bits = {name: 1 << bit for name, (bit, _) in rule_ledger.RULES.items()}
    failures = [0, bits["few_words"], bits["few_words"] | bits["repeated_windows"], bits["symbols"], bits["repeated_windows"]]
    ledger = spark.createDataFrame([(f,) for f in failures], "failures long")
    assert ledger.where(rule_ledger.fails(rule_ledger.BASE_POLICY)).count() == 3
    found = {r["rule"]: (r["failing"], r["only_this_rule"]) for r in rule_ledger.ablation(ledger, rule_ledger.BASE_POLICY).collect()}
    assert found == {"few_words": (2, 1), "repeated_windows": (2, 1)}
