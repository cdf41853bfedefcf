"""Pack token ids into rows of one length for training, without losing or padding between texts.

Texts longer than a row are split; the pieces are packed best-fit-decreasing: longest first, each into
the open row with the least room that still holds it.  A segment tree over room sizes finds that row in
a number of steps that depends on the row length alone.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns, total_bytes
from stopledger.llm.token_ids import encoder

ROW_TOKENS = 2048
#: Text per group that is packed together; the number of groups follows the input.
GROUP_BYTES = 8 << 20

IDS = T.StructType([T.StructField("ids", T.BinaryType())])
PACKED = (
    "pack_group long, row long, n_tokens int, ids binary, positions binary, segment_ends array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class RoomTree:
    """Open rows by the room they have left; finds the smallest sufficient room."""

    def __init__(self, most: int):
        self._size = 1 << most.bit_length()
        self._open = [0] * (2 * self._size)  # open rows below each node
        self._rows: dict[int, list[int]] = {}

    def add(self, room: int, row: int) -> None:
        self._rows.setdefault(room, []).append(row)
        self._count(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, row) with the least room of at least ``needed``."""
        node = needed + self._size
        if not self._open[node]:
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._size:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._size
        self._count(room, -1)
        return room, self._rows[room].pop()

    def _count(self, room: int, change: int) -> None:
        node = room + self._size
        while node:
            self._open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, row_tokens: int) -> np.ndarray:
    """The row of every piece; pieces of one length keep their order."""
    rows, tree, opened = np.zeros(len(lengths), np.int64), RoomTree(row_tokens), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = tree.take(length)
        if found is None:
            found = row_tokens, opened
            opened += 1
        room, rows[piece] = found
        if room > length:
            tree.add(room - length, int(rows[piece]))
    return rows


def pack_group(table: pa.Table, row_tokens: int, id_type: str) -> pa.Table:
    """Pack one group's documents; every token lands in exactly one row."""
    table = table.sort_by([("id", "ascending"), ("ids", "ascending")])
    ids = [np.frombuffer(x, id_type) for x in table["ids"].to_pylist()]
    names = table["id"].to_pylist()
    pieces = [(d, at, min(row_tokens, len(x) - at)) for d, x in enumerate(ids) for at in range(0, len(x), row_tokens)]
    rows = best_fit_decreasing(np.array([length for _, _, length in pieces], np.int64), row_tokens)
    group = table["pack_group"][0].as_py()
    contents: list[list[tuple[int, int, int]]] = [[] for _ in range(int(rows.max()) + 1 if len(rows) else 0)]
    for piece, row in zip(pieces, rows.tolist()):
        contents[row].append(piece)
    packed = [[group] * len(contents), range(len(contents)), [], [], [], [], [], []]
    for content in contents:
        ends = np.cumsum([length for _, _, length in content])
        matrix = np.zeros((2, row_tokens), id_type)
        matrix[0, : ends[-1]] = np.concatenate([ids[d][at : at + length] for d, at, length in content])
        matrix[1, : ends[-1]] = np.concatenate([np.arange(length) for _, _, length in content])
        packed[2].append(int(ends[-1]))
        packed[3].append(matrix[0].tobytes())
        packed[4].append(matrix[1].tobytes())
        packed[5].append([0, *ends.tolist()])
        packed[6].append([names[d] for d, _, _ in content])
        packed[7].append([at for _, at, _ in content])
    types = [pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
    return pa.table([pa.array(values, kind) for values, kind in zip(packed, types)], [f.split()[0] for f in PACKED.split(", ")])


def pack_tokens(docs: DataFrame, ranks: Broadcast, key: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` token ids, of which the first ``n_tokens`` are used and the others 0.

    Per row: the ``ids`` and their ``positions``, which start again with every segment (both
    little-endian, 16 bits each if the vocabulary and ``row_tokens`` allow, else 32), the
    cumulative ``segment_ends`` starting with 0, and for every segment its document and the
    offset of its first token there.  ``matrices`` turns rows into arrays.  Documents are
    packed in groups of about ``GROUP_BYTES`` of text, chosen by a hash of their id, so the result
    does not depend on how the table is partitioned.  Null and empty texts have no tokens and
    appear in no row; a null id stays null.
    """
    groups = max(1, -(-total_bytes(docs, text) // GROUP_BYTES))
    id_type = "<u2" if max(row_tokens, len(encoder(ranks.value).lengths)) <= 1 << 16 else "<u4"

    def compute(texts: pa.Array) -> list[pa.Array]:
        bpe = encoder(ranks.value)
        return [pa.array([bpe.encode(t.as_py() or "").astype(id_type).tobytes() for t in texts], pa.binary())]

    number = F.col(f"doc.`{key}`").cast("long")
    encoded = add_columns(docs, compute, IDS, [key], text).select(
        number.alias("id"), "ids", F.pmod(F.xxhash64(number), F.lit(groups)).alias("pack_group")
    )
    return encoded.groupBy("pack_group").applyInArrow(lambda table: pack_group(table, row_tokens, id_type), PACKED)


def matrices(packed: pa.Table, id_type: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    """Packed rows as one matrix of ids and one of positions."""
    ids, positions = (np.frombuffer(b"".join(packed[name].to_pylist()), id_type).reshape(packed.num_rows, -1) for name in ("ids", "positions"))
    return ids, positions
