"""Exact deduplication against grouping in plain Python."""

import hashlib
import re

import numpy as np
import pytest

from stopledger.llm import exact_dedup
from tests.llm.conftest import ODD


def plain_groups(rows):
    """Per distinct normalised text: smallest id (missing ones last) and number of rows."""
    groups = {}
    for doc_id, text in rows:
        digest = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).digest()
        groups.setdefault(digest, []).append(doc_id)
    return {d: (min((i for i in ids if i is not None), default=None), len(ids)) for d, ids in groups.items()}


def check(found, rows):
    expected = plain_groups(rows)
    found = found.collect()
    assert sorted(str(r["doc"]["doc_id"]) for r in found) == sorted(str(i) for i, _ in rows)
    kept = {}
    for r in found:
        digest = bytes(r["digest"])
        assert (r["keep_id"], r["group_size"]) == expected[digest]
        if r["kept"]:
            assert digest not in kept and r["doc"]["doc_id"] == r["keep_id"]
            kept[digest] = True
    assert set(kept) == set(expected)


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_groups_equal_plain_grouping(spark, parts):
    rows = [(i, ["same  text", "same text", " same text", f"own {i % 90}", f"\t{i % 7}\n"][i % 5]) for i in range(600, 0, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    check(exact_dedup.group_equal_texts(docs, ["doc_id"]), rows)


def test_odd_rows(spark, odd, none):
    rows = [*enumerate(ODD), (5, ODD[5]), (None, None)]
    check(exact_dedup.group_equal_texts(odd, ["doc_id", "id", "doc"]), rows)
    assert exact_dedup.group_equal_texts(none, ["doc_id"]).isEmpty()
    unnamed = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b")], "doc_id long, text string")
    check(exact_dedup.group_equal_texts(unnamed, ["doc_id"]), [(None, "a"), (None, "a"), (None, "b")])


def test_long_white_space(spark):
    rows = [(1, "a" + " \n" * 1_000_000 + "b"), (2, "a b"), (3, "a" + " " * 3_000_000)]
    check(exact_dedup.group_equal_texts(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]), rows)


def test_merged_runs_compare_whole_digests():
    """Made-up digests that differ in the last byte only, or end in zero bytes."""
    run = np.array([(b"x" * 31 + b"\1", 5, 1, 1), (b"x" * 31, 3, 2, 1), (b"x" * 31, 2, 3, 4)], exact_dedup.ENTRY)
    merged = exact_dedup.merge_runs([run[:2], run[2:], run[:0]])
    assert merged[["id", "size"]].tolist() == [(2, 5), (5, 1)]
