"""Remove text that already occurs in an earlier document, by sorting suffixes.

A byte goes if it lies in a string of ``SPAN_BYTES`` bytes that also starts in a document with a
smaller id.  Only suffixes that can have such a twin are sorted:

1. Every possible start is assigned to the smallest ``GRAM_BYTES``-gram of its string (its anchor),
   which equal strings share.  Neighbouring starts mostly share an anchor too and travel as one
   segment of text.
2. Blocks of documents report the anchors they have; anchors of one document alone are dropped.
3. Segments meet by anchor and their suffixes are sorted deep-shallow: multikey sorting on the
   first ``SHALLOW_WORDS`` words of 8 bytes, then blind tries over the groups that still agree.
4. Each block gets back which of its strings occur in an earlier document, and cuts them.

Within a block equal segments are sent once, for the earliest document, so a passage that a third of
all documents share costs one segment per block.  All passes read one shuffle of the documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import binary_lists, text_bytes, total_bytes
from stopledger.llm.word_hashes import covered, mix

SPAN_BYTES = 50
GRAM_BYTES = 24
#: Starts whose strings can share one anchor.
WINDOW = SPAN_BYTES - GRAM_BYTES + 1
#: Words of 8 bytes that multikey sorting compares before blind tries take over.
SHALLOW_WORDS = 2
#: Where each 8-byte word of a string begins; the last one overlaps, so that it ends with the string.
WORD_AT = (0, 8, 16, 24, 32, 40, SPAN_BYTES - 8)
#: Text per block of documents; the number of blocks follows the input.
BLOCK_BYTES = 6 << 20
#: Starts handled at once, so that working arrays stay in the processor's cache.
_STEP = 1 << 17

#: Marks a run of starts whose answer does not depend on another one's.
_ALONE = np.uint32(0xFFFFFFFF)

RESULT = [
    T.StructField("n_bytes", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("kept", T.BinaryType()),
]
ANCHORS = "bucket long, block long, anchors binary"
SEGMENTS = "bucket long, block long, starts binary, counts binary, documents binary, likes binary, bytes binary"
ANSWERS = "block long, starts binary, repeats binary, likes binary"


class Segments(NamedTuple):
    """Runs of starts with one anchor: its hash, the first start and the number of starts."""

    anchor: np.ndarray
    start: np.ndarray
    count: np.ndarray


def _load_words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from every place on as one big-endian number (zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def segments(data: np.ndarray, starts: np.ndarray) -> Segments:
    """Every start of a whole string within a document, in runs that share an anchor."""
    found = []
    last_start = np.repeat(starts[1:], np.diff(starts)) - SPAN_BYTES if len(data) else np.zeros(0, np.int64)
    for low in range(0, len(data) - SPAN_BYTES + 1, _STEP):
        high = min(low + _STEP, len(data) - SPAN_BYTES + 1)
        word = _load_words(data[low : high + SPAN_BYTES])
        grams = high - low + WINDOW - 1
        full = word[:grams] * np.uint64(0x9E3779B97F4A7C15)
        full ^= word[8 : 8 + grams] * np.uint64(0xC2B2AE3D27D4EB4F)
        full = mix(full + word[16 : 16 + grams] * np.uint64(0x165667B19E3779F9))
        # Smallest hash, then leftmost place: the place fits into the low 18 bits.
        ranked = (full & ~np.uint64((1 << 18) - 1)) | np.arange(grams, dtype=np.uint64)
        size = 1
        while 2 * size <= WINDOW:
            ranked = np.minimum(ranked[:-size], ranked[size:])
            size *= 2
        if size < WINDOW:
            ranked = np.minimum(ranked[: high - low], ranked[WINDOW - size : WINDOW - size + high - low])
        place = (ranked & np.uint64((1 << 18) - 1)).astype(np.int64)
        whole = np.arange(low, high) <= last_start[low:high]
        new = np.ones(high - low, bool)
        new[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, high - low))
        own = whole[first]
        found.append((full[place[first[own]]], first[own] + low, count[own]))
    if not found:
        return Segments(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Segments(*map(np.concatenate, zip(*found)))


class _Block(NamedTuple):
    """Texts of one block in order of their ids, back to back."""

    order: pa.Array
    data: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


def _read_block(table: pa.Table) -> _Block:
    order = pc.sort_indices(table.select(["id", "text"]), sort_keys=[("id", "ascending"), ("text", "ascending")])
    return _Block(order, *text_bytes(table["text"].take(order)), table["id"].take(order).to_numpy())


def _places(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor in the high 32 bits, and in the low ones what tells it from others there.

    Anchors that agree in both are sorted together needlessly, nothing more.
    """
    return (((anchor >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32)) | (anchor & np.uint64(0xFFFFFFFF))


def _shares(place: np.ndarray) -> list[tuple[int, slice]]:
    """The buckets in sorted ``place`` values, and the part that each one has."""
    bucket, first = np.unique(place >> np.uint64(32), return_index=True)
    return [(int(b), slice(x, y)) for b, x, y in zip(bucket, first, np.append(first[1:], len(place)))]


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [f.split() for f in schema.split(", ")]
    types = {"long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(values, types[kind]) for (name, kind), values in zip(fields, columns)})


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def report_anchors(docs: pa.Table, buckets: int) -> pa.Table:
    """The distinct anchors of a block, dealt to buckets."""
    block = _read_block(docs)
    place = np.unique(_places(segments(block.data, block.starts).anchor, buckets))
    number = docs["block"][0].as_py()
    return _table(ANCHORS, [(b, number, place[own].astype(np.uint32).tobytes()) for b, own in _shares(place)])


def shared_anchors(reports: pa.Table) -> pa.Table:
    """Of each block's anchors in a bucket, those that another block has too."""
    own = [np.frombuffer(x, np.uint32) for x in reports["anchors"].to_pylist()]
    values, counts = np.unique(np.concatenate(own), return_counts=True)
    several = values[counts > 1]
    rows = []
    for bucket, block, anchors in zip(reports["bucket"].to_pylist(), reports["block"].to_pylist(), own):
        shared = np.intersect1d(anchors, several, assume_unique=True)
        if len(shared):
            rows.append((bucket, block, shared.tobytes()))
    return _table(ANCHORS, rows)


def _whole_strings(word: np.ndarray, start: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
    """Words that together hold every byte of each segment."""
    return [word[x + at] for x in (start, start + count - 1) for at in WORD_AT]


def send_segments(docs: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """Text around every anchor that more than one document has, dealt to the anchors' buckets.

    Of equal segments in the block only the first goes.  Documents are in order of their ids, so
    a copy in a later document is a repeat as it stands; one in the same document is answered
    like the first.  Both are noted in a row for the block itself, with a negative bucket.
    """
    if docs.num_rows == 0:
        return _table(SEGMENTS, [])
    block = _read_block(docs)
    runs = segments(block.data, block.starts)
    place = _places(runs.anchor, buckets)
    document = block.ids[np.searchsorted(block.starts, runs.start, "right") - 1]

    order = np.argsort(place, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = place[order][1:] != place[order][:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(order)) - 1
    if len(first):
        several = np.zeros(len(order), bool)
        several[order] = np.repeat(document[order][first] != document[order][last], last - first + 1)
        known = [np.frombuffer(x, np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, x in zip(shared["bucket"].to_pylist(), shared["anchors"].to_pylist())]
        several |= np.isin(place, np.concatenate(known)) if known else False
        chosen = np.flatnonzero(several)
    else:
        chosen = first
    place, start, count, document = place[chosen], runs.start[chosen], runs.count[chosen], document[chosen]

    word = _load_words(block.data)
    content = count.astype(np.uint64)
    for part in _whole_strings(word, start, count):
        content = mix(content * np.uint64(0x9E3779B97F4A7C15) + part)
    order = np.lexsort((start, content))
    place, start, count, document, content = place[order], start[order], count[order], document[order], content[order]
    copy = np.zeros(len(order), bool)
    copy[1:] = (content[1:] == content[:-1]) & (count[1:] == count[:-1])
    for part in _whole_strings(word, start, count):
        copy[1:] &= part[1:] == part[:-1]
    del word
    leader = np.maximum.accumulate(np.where(copy, 0, np.arange(len(order))))
    likes = np.where(copy & (document == document[leader]), start[leader], _ALONE).astype(np.uint32)

    number = docs["block"][0].as_py()
    rows = []
    if copy.any():
        own = (start[copy].astype(np.uint32), count[copy].astype(np.uint8), np.zeros(0, np.int64), likes[copy])
        rows.append((-1 - number, number, *[x.tobytes() for x in own], b""))
    sent = np.flatnonzero(~copy)
    sent = sent[np.argsort(place[sent], kind="stable")]
    for bucket, part in _shares(place[sent]):
        own = sent[part]
        length = count[own] + SPAN_BYTES - 1
        at = np.repeat(start[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        columns = (start[own].astype(np.uint32), count[own].astype(np.uint8), document[own].astype(np.int64), np.zeros(0, np.uint32), block.data[at])
        rows.append((bucket, number, *[x.tobytes() for x in columns]))
    return _table(SEGMENTS, rows)


def _tied(group: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts each group by ``word``, without suffixes that tie with no other, and the groups of ties."""
    order = np.lexsort((word, group)) if len(group) and group[-1] else np.argsort(word)
    group, word = group[order], word[order]
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (group[1:] == group[:-1]) & (word[1:] == word[:-1])
    tied = same[:-1] | same[1:]
    return order[tied], np.cumsum(~same[:-1][tied]) - 1


def equal_strings(word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes (indexes into ``at``) whose first ``SPAN_BYTES`` bytes some other one has, and their groups.

    ``word`` has the 8 bytes from every place of the text on.  The groups come in sorted runs.
    """
    chosen, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for depth in range(SHALLOW_WORDS):
        order, group = _tied(group, word[at[chosen] + WORD_AT[depth]])
        chosen = chosen[order]

    # Blind tries, one level at a time for all groups: a node is the first word in which a group's
    # members differ; what they share before it is skipped, not sorted.
    done_chosen, done_group, offset = [], [], 0
    while len(chosen):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        sizes = np.diff(np.append(first, len(group)))
        branch = np.full(len(first), len(WORD_AT))
        for depth in range(len(WORD_AT) - 1, SHALLOW_WORDS - 1, -1):
            own = word[at[chosen] + WORD_AT[depth]]
            branch[np.logical_or.reduceat(own != np.repeat(own[first], sizes), first)] = depth
        equal = np.repeat(branch == len(WORD_AT), sizes)
        done_chosen.append(chosen[equal])
        done_group.append(group[equal] + offset)
        offset += len(first)
        chosen, group, depth = chosen[~equal], group[~equal], np.repeat(branch, sizes)[~equal]
        if len(chosen):
            order, group = _tied(group + 1, word[at[chosen] + np.array(WORD_AT)[depth]])
            chosen = chosen[order]
    if not done_chosen:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(done_chosen), np.concatenate(done_group)


def find_repeats(sent: pa.Table) -> pa.Table:
    """For every segment of a bucket, which of its strings occur in an earlier document, as bits."""
    if sent["bucket"][0].as_py() < 0:
        count = _joined(sent["counts"], np.uint8).astype(np.uint32)
        like = _joined(sent["likes"], np.uint32)
        repeats = np.where(like == _ALONE, (np.uint32(1) << count) - np.uint32(1), np.uint32(0)).astype(np.uint32)
        return _table(ANSWERS, [(sent["block"][0].as_py(), sent["starts"][0].as_py(), repeats.tobytes(), like.tobytes())])
    count = _joined(sent["counts"], np.uint8).astype(np.int64)
    document = _joined(sent["documents"], np.int64)
    length = count + SPAN_BYTES - 1
    owner = np.repeat(np.arange(len(count)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = np.repeat(np.cumsum(length) - length, count) + nth
    chosen, group = equal_strings(_load_words(_joined(sent["bytes"], np.uint8)), at)
    repeats = np.zeros(len(count), np.uint32)
    if len(chosen):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        own = document[owner[chosen]]
        earliest = np.repeat(np.minimum.reduceat(own, first), np.diff(np.append(first, len(group))))
        late = chosen[own > earliest]
        repeats = np.bincount(owner[late], weights=np.exp2(nth[late]), minlength=len(count)).astype(np.uint32)
    rows, done = [], 0
    for block, starts in zip(sent["block"].to_pylist(), sent["starts"].to_pylist()):
        own_starts = np.frombuffer(starts, np.uint32)
        own = repeats[done : done + len(own_starts)]
        done += len(own_starts)
        if own.any():
            rows.append((block, own_starts[own > 0].tobytes(), own[own > 0].tobytes(), np.full((own > 0).sum(), _ALONE).tobytes()))
    return _table(ANSWERS, rows)


def cut_repeats(docs: pa.Table, answers: pa.Table, whole_characters: bool) -> pa.Table:
    """A block's rows with their removed spans and the bytes that stay."""
    block = _read_block(docs)
    start, repeats, like = (_joined(answers[name], np.uint32) for name in ("starts", "repeats", "likes"))
    order = np.argsort(start, kind="stable")
    start, repeats, like = start[order].astype(np.int64), repeats[order].copy(), like[order]
    asks = np.flatnonzero(like != _ALONE)
    if len(asks):
        found = np.minimum(np.searchsorted(start, like[asks]), len(start) - 1)
        repeats[asks] = np.where(start[found] == like[asks], repeats[found], 0)
    late = np.concatenate([start[(repeats >> np.uint32(n)) & np.uint32(1) > 0] + n for n in range(WINDOW)])
    removed = covered(len(block.data), late, late + SPAN_BYTES)
    if whole_characters and len(removed):
        character = np.flatnonzero((block.data & 0xC0) != 0x80)
        removed = np.repeat(np.logical_and.reduceat(removed, character), np.diff(np.append(character, len(removed))))

    before, after = np.zeros(len(removed) + 1, bool), np.zeros(len(removed) + 1, bool)
    before[1:], after[:-1] = removed, removed
    before[block.starts] = after[block.starts] = False
    span_start, span_end = np.flatnonzero(removed & ~before[:-1]), np.flatnonzero(removed & ~after[1:]) + 1
    first_span = np.searchsorted(span_start, block.starts)
    row_start = np.repeat(block.starts[:-1], np.diff(first_span))
    spans = pa.ListArray.from_arrays(
        pa.array(first_span, pa.int32()),
        pa.StructArray.from_arrays([pa.array(span_start - row_start), pa.array(span_end - row_start)], ["start", "end"]),
    )
    kept_before = np.concatenate([[0], np.cumsum(~removed)])[block.starts]
    kept = binary_lists(block.data[~removed], np.diff(kept_before))
    rows = docs["doc"].take(block.order)
    return pa.table({"doc": rows, "n_bytes": pa.array(np.diff(block.starts)), "spans": spans, "kept": kept})


def remove_repeated_text(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """``doc``, ``n_bytes``, removed ``spans`` (byte offsets) and the bytes ``kept`` per row.

    Null texts count as empty; rows with one id as one document, so nothing in them is removed
    for the other's sake; a null id as the largest one.  Strings never cross documents and are
    judged on the whole input, not on what is left of it.  With ``whole_characters`` a character
    of which only a part is covered stays, so that what is kept is valid UTF-8.
    """
    blocks = max(1, -(-total_bytes(docs, text) // BLOCK_BYTES))
    buckets = 2 * blocks
    number = F.col(f"`{key}`").cast("long")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc"),
        F.col(f"`{text}`").cast("string").alias("text"),
        F.coalesce(number, F.lit(2**63 - 1)).alias("id"),
        F.pmod(F.xxhash64(number), F.lit(blocks)).alias("block"),
    )
    by_block = rows.groupBy("block")
    anchors = by_block.applyInArrow(lambda table: report_anchors(table, buckets), ANCHORS)
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, ANCHORS)
    sent = by_block.cogroup(shared.groupBy("block")).applyInArrow(lambda table, known: send_segments(table, known, buckets), SEGMENTS)
    answers = sent.groupBy("bucket").applyInArrow(find_repeats, ANSWERS)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(
        lambda table, found: cut_repeats(table, found, whole_characters), T.StructType([rows.schema["doc"], *RESULT])
    )
