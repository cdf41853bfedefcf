"""Repeated text against a direct search for every 50-byte string."""

import random

import pytest

from stopledger.llm import suffix_dedup
from tests.llm.conftest import ODD, table

SPAN = suffix_dedup.SPAN_BYTES


def expected(rows):
    earliest = {}
    for number, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - SPAN + 1):
            string = data[at : at + SPAN]
            earliest[string] = min(number, earliest.get(string, number))
    found = []
    for number, text in rows:
        data = (text or "").encode()
        removed = bytearray(len(data))
        for at in range(len(data) - SPAN + 1):
            if earliest[data[at : at + SPAN]] < number:
                removed[at : at + SPAN] = b"\1" * SPAN
        spans = []
        for at, gone in enumerate(removed):
            if gone and (at == 0 or not removed[at - 1]):
                spans.append([at, at + 1])
            elif gone:
                spans[-1][1] = at + 1
        found.append((number, len(data), spans, bytes(b for b, gone in zip(data, removed) if not gone)))
    return sorted(found)


def actual(df, **options):
    rows = suffix_dedup.remove_repeated_text(df, ["doc_id"], **options).collect()
    return sorted((r["doc"]["doc_id"], r["n_bytes"], [[s["start"], s["end"]] for s in r["spans"]], bytes(r["kept"])) for r in rows)


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgh é\n"])
def test_equals_direct_search_over_several_blocks(spark, monkeypatch, alphabet):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 900)
    random.seed(alphabet)
    parts = ["".join(random.choices(alphabet, k=random.randint(30, 130))) for _ in range(6)]
    texts = ["".join(random.choice([random.choice(parts), random.choice(parts)[:70], random.choice(alphabet)]) for _ in range(random.randint(0, 5))) for _ in range(40)]
    rows = list(enumerate(texts))
    assert actual(table(spark, texts)) == expected(rows)


def test_odd_rows_and_valid_characters(spark, odd, none):
    rows = [*enumerate(ODD), (5, ODD[5])]
    assert actual(odd.where("doc_id is not null")) == expected(rows)
    assert odd.count() == suffix_dedup.remove_repeated_text(odd, ["id", "doc", "kept"]).count()
    assert actual(none) == []
    for _, _, _, kept in actual(odd.where("doc_id is not null"), whole_characters=True):
        kept.decode()
