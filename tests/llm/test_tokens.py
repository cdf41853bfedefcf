"""Token ids, their attribution and packing, against encoding each text in one piece."""

import random

import numpy as np
import regex
import tiktoken

from stopledger.llm import bpe_tree, packing, token_attribution
from stopledger.llm.token_ids import SPLIT_PATTERN, encoder
from tests.llm.conftest import ODD, table


def test_tree_equals_one_piece(ranks):
    bpe = encoder(ranks.value)
    random.seed(6)
    for _ in range(3000):
        text = "".join(random.choices("ab'rest  \n\t\xa0　é漢1.#\x1c", k=random.randint(0, 40)))
        whole = bpe._encoding.encode_ordinary(text)
        for leaf in (1, 5):
            ids = bpe_tree.encode_tree(bpe, text, leaf)
            assert ids.tolist() == whole, text
            assert bpe_tree.decode_tree(bpe, ids, leaf) == text.encode()


def test_round_trip_of_odd_texts(spark, ranks, odd, none):
    assert isinstance(encoder(ranks.value)._encoding, tiktoken.Encoding) and SPLIT_PATTERN
    rows = bpe_tree.encode_and_decode(odd, ranks, ["doc_id", "doc"]).collect()
    assert len(rows) == odd.count()
    for row in rows:
        text = ODD[row["doc"]["doc_id"]] if row["doc"]["doc_id"] is not None else None
        assert bytes(row["decoded"]) == (text or "").encode()
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoder(ranks.value)._encoding.encode_ordinary(text or "")
    assert bpe_tree.encode_and_decode(none, ranks, ["doc_id"]).count() == 0


def test_sections_share_out_every_token(spark, ranks, odd, none):
    bpe = encoder(ranks.value)
    for rule in ("first", "middle"):
        for row in token_attribution.count_section_tokens(odd, ranks, ["doc_id"], rule=rule).collect():
            text = (ODD[row["doc"]["doc_id"]] if row["doc"]["doc_id"] is not None else None) or ""
            assert row["n_tokens"] == len(bpe.encode(text)) == sum(s["n_tokens"] for s in row["sections"])
            assert "".join(text[s["start"] : s["end"]] for s in row["sections"]) == text
    assert token_attribution.count_section_tokens(none, ranks, ["doc_id"]).count() == 0


def test_tokens_across_a_border_follow_the_rule(ranks):
    bpe = encoder(ranks.value)
    text = "one\n\n\n\ntwo"
    ends = np.cumsum(bpe.lengths[bpe.encode(text)])
    borders = np.array([0, 4, 5, 6, 7, 10])
    for rule, place in (("first", ends - bpe.lengths[bpe.encode(text)]), ("middle", (2 * ends - bpe.lengths[bpe.encode(text)] - 1) // 2)):
        expected = [int(((place >= a) & (place < b)).sum()) for a, b in zip(borders, borders[1:])]
        assert token_attribution.attribute(bpe, text, borders, rule).tolist() == expected


def test_fields_of_a_record(spark, ranks):
    rows = spark.createDataFrame([(1, "a title", None, "a body\nin lines")], "key int, title string, lead string, body string")
    row = token_attribution.count_field_tokens(rows, ranks, ["title", "lead", "body"], ["key"]).first()
    assert row["doc"]["key"] == 1 and len(row["sections"]) == 3
    assert sum(s["n_tokens"] for s in row["sections"]) == row["n_tokens"]


def test_packed_rows_hold_every_token_once(spark, ranks, odd, none):
    bpe = encoder(ranks.value)
    packed = packing.pack_tokens(odd, ranks, row_tokens=64)
    found = {}
    for row in packed.collect():
        ids = np.frombuffer(row["ids"], "<u2")
        assert len(ids) == 64 and row["n_tokens"] == row["segment_ends"][-1] and not ids[row["n_tokens"] :].any()
        for i, (number, at) in enumerate(zip(row["doc_ids"], row["doc_offsets"])):
            found.setdefault(number, []).append((at, ids[row["segment_ends"][i] : row["segment_ends"][i + 1]].tolist()))
    for number, text in enumerate(ODD):
        own = bpe.encode(text or "").tolist()
        pieces = sorted(found.get(number, []))
        if number == 5:  # the repeated row is packed as well
            pieces = pieces[::2]
        assert [t for _, piece in pieces for t in piece] == own
    table = packed.toArrow()
    ids, positions = packing.matrices(table)
    assert ids.shape == positions.shape == (table.num_rows, 64)
    for row, ends in zip(positions, table["segment_ends"].to_pylist()):
        assert row[: ends[-1]].tolist() == [i for a, b in zip(ends, ends[1:]) for i in range(b - a)]
    assert packing.pack_tokens(none, ranks).count() == 0


def test_best_fit_takes_the_tightest_row():
    random.seed(1)
    lengths = np.array([random.randint(1, 50) for _ in range(400)])
    rooms, expected = [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = [room for room in rooms if room >= lengths[piece]]
        room = min(fitting) if fitting else 50
        if fitting:
            rooms.remove(room)
        rooms.append(room - lengths[piece])
        expected[piece] = room
    rows = packing.best_fit_decreasing(lengths, 50)
    filled = np.bincount(rows, weights=lengths)
    assert filled.max() <= 50 and sorted(50 - filled) == sorted(rooms)


#: Longer than the pattern's matcher can take, alone and between words.
SPACED = [" " * 3_000_000, "\n" * 3_000_000, "a" + " " * 3_000_000 + "b", "a\n" + "\n " * 1_500_000 + "!", "a" + " " * 3_000_000 + "\nb c"]


def test_long_white_space(spark, ranks):
    bpe = encoder(ranks.value)
    docs = table(spark, SPACED)
    coded = {r["doc"]["doc_id"]: r for r in bpe_tree.encode_and_decode(docs, ranks, ["doc_id"]).collect()}
    counts = {r["doc"]["doc_id"]: r for r in token_attribution.count_section_tokens(docs.where("doc_id != 1 and doc_id != 3"), ranks, ["doc_id"]).collect()}
    packed = packing.pack_tokens(docs, ranks).groupBy().sum("n_tokens").first()[0]
    total = 0
    for i, text in enumerate(SPACED):
        expected = [t for piece in regex.findall(SPLIT_PATTERN, text) for t in bpe._encoding._encode_single_piece(piece)]
        assert np.frombuffer(coded[i]["ids"], "<u4").tolist() == expected and bytes(coded[i]["decoded"]) == text.encode()
        assert i not in counts or counts[i]["n_tokens"] == len(expected)
        total += len(expected)
    assert packed == total
