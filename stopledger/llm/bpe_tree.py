"""Byte-level BPE as a reduction over a tree of text halves.

A text is encoded by halves, recursively.  Two neighbours are joined by encoding only a window
around their border again.  The window grows outwards until both of its ends lie where a
visible character is followed by white space: the split pattern never matches across such a
place and looks no further back, so all tokens outside the window are those of the whole text.
Decoding concatenates the bytes of halves up the same tree.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns
from stopledger.llm.token_ids import SPACES, TokenEncoder, encoder

#: Characters that a leaf of the tree encodes at once.
LEAF_CHARS = 4096
_FIRST_WINDOW = 64
_CUT = re.compile(f"[^{SPACES}](?=[{SPACES}])")

CODED = T.StructType(
    [T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())]
)


def _last_cut(text: str) -> int:
    """Where the window into the left half starts: its last certain border, or 0 without one."""
    size = _FIRST_WINDOW
    while True:
        begin = max(0, len(text) - size)
        cuts = [m.end() for m in _CUT.finditer(text, begin)]
        if cuts or begin == 0:
            return cuts[-1] if cuts else 0
        size *= 2


def _first_cut(text: str) -> int:
    """Where the window into the right half ends: its first certain border, or its end."""
    size = _FIRST_WINDOW
    while True:
        found = _CUT.search(text, 0, size)
        if found or size >= len(text):
            return found.end() if found else len(text)
        size *= 2


def join_ids(bpe: TokenEncoder, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
    """Ids of ``left + right`` from the ids of both; only a window around the border is encoded."""
    a, b = _last_cut(left), _first_cut(right)
    stable = len(left_ids) - len(bpe.encode(left[a:]))
    skipped = len(bpe.encode(right[:b]))
    return np.concatenate([left_ids[:stable], bpe.encode(left[a:] + right[:b]), right_ids[skipped:]])


def encode_tree(bpe: TokenEncoder, text: str, leaf: int = LEAF_CHARS) -> np.ndarray:
    """Ids of ``text``, the same as encoding it in one piece."""
    if len(text) <= max(1, leaf):
        return bpe.encode(text)
    left, right = text[: len(text) // 2], text[len(text) // 2 :]
    return join_ids(bpe, left, encode_tree(bpe, left, leaf), right, encode_tree(bpe, right, leaf))


def decode_tree(bpe: TokenEncoder, ids: np.ndarray, leaf: int = LEAF_CHARS) -> bytes:
    """Bytes of ``ids``, halves joined up the tree."""
    if len(ids) <= max(1, leaf):
        return bpe.decode(ids)
    half = len(ids) // 2
    return decode_tree(bpe, ids[:half], leaf) + decode_tree(bpe, ids[half:], leaf)


def encode_and_decode(docs: DataFrame, ranks: Broadcast, keep: list[str], leaf: int = LEAF_CHARS) -> DataFrame:
    """``doc``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` (the ids' bytes) per row.

    Null and empty texts give no ids and no bytes; repeated rows are each encoded.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        bpe = encoder(ranks.value)
        ids, decoded = [], []
        for text in texts:
            found = encode_tree(bpe, text.as_py() or "", leaf)
            ids.append(found.astype("<u4").tobytes())
            decoded.append(decode_tree(bpe, found, leaf))
        return [pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())]

    return add_columns(docs, compute, CODED, keep)

