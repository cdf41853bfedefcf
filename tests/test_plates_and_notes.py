"""Plate pairs and note search against direct computations over made-up stops."""

import math
import random
import re

from stopledger.operators import notes, plates
from stopledger.session import new_run_folder
from tests.builders import stops_frame


def one_error_apart(a, b):
    if len(a) == len(b):
        wrong = [i for i in range(len(a)) if a[i] != b[i]]
        return len(wrong) == 1 or (len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_pairs_equal_comparing_all_plates(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choices("AB-é", k=pick.randint(1, 5))) for _ in range(150)]
    stops = [{"vehicle_number": t} for t in texts] + [{"vehicle_number": t} for t in (None, " ", "TEMP-0000", "temp 0000 ", " ab\t", "xy z", "XY-Z")]
    found = plates.stop_plates(stops_frame(spark, stops))
    counts = {}
    for row in found.collect():
        counts[row.plate] = counts.get(row.plate, 0) + 1
    assert {"AB", "XY-Z"} <= set(counts) and not {"", "TEMP-0000"} & set(counts) and counts["XY-Z"] == 2
    expected = [(a, b, counts[a], counts[b]) for a in counts for b in counts if a < b and one_error_apart(a, b)]
    assert sorted(map(tuple, plates.mistyped_plates(found).collect())) == sorted(expected)


def test_plate_keys_are_shuffled_once(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = plates.mistyped_plates(plates.stop_plates(stops_frame(spark, [{"vehicle_number": t} for t in ("AB-1", "AB-2", "BA-1")])))
        assert len(found.collect()) == 2
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert final.count("ReusedExchange") == 1


def test_the_note_index_is_cut_by_its_size(spark, monkeypatch):
    monkeypatch.setattr(notes, "RANGE_WORDS", 100)
    index = new_run_folder(spark, "t")
    notes.index_notes(stops_frame(spark, [{"stop_id": i, "violation_raw": f"tow {i} tow"} for i in range(200)]), index)
    words = spark.read.parquet(f"{index}/words")
    assert words.select("_metadata.file_path").distinct().count() > 3
    assert words.count() == 400 and {r.times for r in words.where("word = 'tow'").collect()} == {2}


def test_best_notes_equal_scoring_every_note(spark):
    pick = random.Random(4)
    texts = [" ".join(pick.choices(["Tow", "tow,", "license", "LICENSE-suspended", "über", "light", "a", "b2"], k=pick.randint(0, 12))) for _ in range(120)]
    stops = [{"stop_id": i, "violation_raw": t} for i, t in enumerate(texts)] + [{"stop_id": 500}, {"stop_id": 3, "violation_raw": "tow tow tow"}]
    index = new_run_folder(spark, "t")
    notes.index_notes(stops_frame(spark, stops), index)
    searches = ["tow license", "LICENSE Tow tow", "ÜBER b2", "nothing here", "..."]
    words = {i: re.findall(r"[^\W_]+", t.lower()) for i, t in enumerate(texts)}
    mean = sum(map(len, words.values())) / len(words)
    expected = []
    for search in searches:
        scores = {}
        for w in set(re.findall(r"[^\W_]+", search.lower())):
            n = sum(w in own for own in words.values())
            for i, own in words.items():
                if f := own.count(w):
                    scores[i] = scores.get(i, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean)
        ranked = sorted((-round(score, 6), i) for i, score in scores.items())[:4]
        expected += [(search, place, i, -score, texts[i]) for place, (score, i) in enumerate(ranked, 1)]
    found = notes.search_notes(spark, index, searches, top=4)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
