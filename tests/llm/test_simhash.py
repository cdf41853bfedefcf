"""Fingerprints against a plain implementation, and groups against all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from stopledger.llm import simhash_dedup
from stopledger.llm.components import smallest_reachable
from tests.llm.conftest import table


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(links, nodes):
    smallest = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_fingerprints_and_groups(spark, odd):
    random.seed(4)
    base = [f"w{random.randint(0, 400)}" for _ in range(300)]
    texts = ["", None, "one", "one two"]
    for _ in range(60):
        copy = list(base)
        for _ in range(random.randint(0, 3)):
            copy[random.randrange(len(copy))] = "CHANGED"
        texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i, x in enumerate(prints) for j, y in enumerate(prints[:i]) if (x ^ y).bit_count() <= 2]
    rows = simhash_dedup.near_duplicate_groups(table(spark, texts), ["doc_id"]).collect()
    found = {r["doc"]["doc_id"]: (r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in rows}
    smallest = groups_of(links, range(len(texts)))
    assert found == {i: (p, smallest[i]) for i, p in enumerate(prints)}
    assert len(set(smallest.values())) > 3
    assert simhash_dedup.near_duplicate_groups(odd, ["doc_id", "block"]).count() == odd.count()


def test_rows_without_an_id_link_others(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "add_fingerprints", lambda docs, *_: docs.select(F.struct("doc_id").alias("doc"), "fingerprint"))
    docs = spark.createDataFrame([(5, 0b1111), (None, 0b0011), (3, 0), (None, 0xFFFF)], "doc_id long, fingerprint long")
    rows = simhash_dedup.near_duplicate_groups(docs, ["doc_id"]).collect()
    assert {(r["fingerprint"], r["component_id"]) for r in rows} == {(0b1111, 3), (0b0011, 3), (0, 3), (0xFFFF, None)}


def test_empty_table(none):
    assert simhash_dedup.near_duplicate_groups(none, ["doc_id"]).count() == 0


def test_tiles_find_every_close_pair():
    generator = np.random.default_rng(2)
    centre = generator.integers(0, 1 << 62, 5, np.uint64)
    prints = np.unique([int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centre for a, b in generator.integers(0, 64, (60, 2))]).astype(np.uint64)
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    root = simhash_dedup.link_tiles(np.zeros(len(prints), np.int64), prints, 2, tile=7)
    links = [(i, j) for i in range(len(prints)) for j in range(i) if int(prints[i] ^ prints[j]).bit_count() <= 2]
    assert dict(enumerate(root.tolist())) == groups_of(links, range(len(prints)))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_crowded_fingerprints_lose_no_link(spark, radius):
    random.seed(radius)
    centres = [random.getrandbits(64) for _ in range(4)]
    flips = [sum(1 << bit for bit in random.sample(range(64), random.randint(0, 4))) for _ in range(400)]
    prints = sorted({random.choice(centres) ^ flip for flip in flips})
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "node long, fingerprint long")
    links = [(i, j) for i, x in enumerate(prints) for j, y in enumerate(prints[:i]) if (x ^ y).bit_count() <= radius]
    expected = groups_of(links, range(len(prints)))
    for most_together in (3, 10_000):
        found = [tuple(r) for r in simhash_dedup.link_near(nodes, radius, most_together).collect()]
        assert groups_of(found, range(len(prints))) == expected


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(201, 200), (201, 200), (7, 7)]
    found = {r["a"]: r["b"] for r in smallest_reachable(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = groups_of(links, {n for link in links for n in link})
    assert found == {n: low for n, low in expected.items() if n != low}
