"""Token counts per section, from one encoding of the whole document.

Encoding sections by themselves gives other tokens than the document has.  Here the document is
encoded once, every token gets its span, and spans are joined with the sections' intervals.  A token
that crosses a border goes to one section by a stated rule, so the counts add up to the document's.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns
from stopledger.llm.token_ids import TokenEncoder, encoder

#: A section is a line with its newline.
LINES = r"[^\n]*\n|[^\n]+"
#: Between the fields of a record.
FIELD_BREAK = "\n"

COUNTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField(
            "sections",
            T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("n_tokens", T.LongType())])),
        ),
    ]
)
_SECTIONS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())]))


def attribute(bpe: TokenEncoder, text: str, borders: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section; ``borders`` has the sections' starts in characters and the text's length.

    ``rule`` says which byte of a token decides: its ``first`` one, or its ``middle`` one, which lies
    in the section that holds most of the token (the earlier one of two equals).
    """
    ends = np.cumsum(bpe.lengths[bpe.encode(text)])
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    place = {"first": starts, "middle": (starts + ends - 1) // 2}[rule]
    if not text.isascii():
        data = np.frombuffer(text.encode(), np.uint8)
        place = np.cumsum((data & 0xC0) != 0x80)[place] - 1  # from bytes to characters
    return np.bincount(np.searchsorted(borders, place, "right") - 1, minlength=len(borders) - 1)[: len(borders) - 1]


def count_section_tokens(
    docs: DataFrame, ranks: Broadcast, keep: list[str], text: str = "text", sections: str = LINES, rule: str = "first"
) -> DataFrame:
    """``doc``, ``n_tokens`` and per section its span in characters and its tokens.

    ``sections`` is a pattern whose matches, one after another, cover the text.  Null and empty
    texts have no tokens and no sections.  A section whose characters all belong to tokens of its
    neighbours has zero tokens.
    """
    pattern = re.compile(sections)

    def compute(texts: pa.Array) -> list[pa.Array]:
        bpe = encoder(ranks.value)
        totals, found = [], []
        for text in texts:
            text = text.as_py() or ""
            borders = np.array([*(m.start() for m in pattern.finditer(text)), len(text)])
            counts = attribute(bpe, text, borders, rule).tolist() if text else []
            totals.append(sum(counts))
            found.append([{"start": a, "end": b, "n_tokens": n} for a, b, n in zip(borders[:-1].tolist(), borders[1:].tolist(), counts)])
        return [pa.array(totals, pa.int64()), pa.array(found, _SECTIONS)]

    return add_columns(docs, compute, COUNTS, keep, text)


def count_field_tokens(records: DataFrame, ranks: Broadcast, fields: list[str], keep: list[str], rule: str = "first") -> DataFrame:
    """Like ``count_section_tokens`` for records whose ``fields`` are joined, a newline after each.

    ``sections`` has one entry per field, in their order; the newline counts to the field before it.
    Newlines inside a field become spaces; null fields are empty.
    """
    values = [F.translate(F.coalesce(F.col(f"`{f}`").cast("string"), F.lit("")), "\n", " ") for f in fields]
    whole = F.concat(*[part for value in values for part in (value, F.lit(FIELD_BREAK))])
    record = records.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept"), whole.alias("record"))
    return count_section_tokens(record, ranks, ["kept"], "record", LINES, rule).withColumn("doc", F.col("doc.kept"))
