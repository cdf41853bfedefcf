"""Quality rules as a ledger of failure bits.

``rule_ledger`` measures every text once and stores the measurements with one bit per failed
rule.  Policies are versioned sets of rules: applying one, or asking what each rule alone
removes, reads only the bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.llm.arrow_text import add_columns, in_slices
from stopledger.llm.word_hashes import NOT_SPACE, SpanHasher, covered, gram_hashes, mix, row_sums, split_words

#: Words in a window of the repetition measure.
WINDOW_WORDS = 8

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC3)
_CONTINUES = (np.arange(256) & 0xC0) == 0x80

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_letters", "n_upper", "n_lines", "n_stuttered"]

#: Every rule by name: bit number and the condition on the measurements that fails a text.
#: Bits are never renumbered, so old ledgers stay readable.
RULES: dict[str, tuple[int, str]] = {
    "few_words": (0, "n_words < 20"),
    "repeated_windows": (1, "100 * n_repeat_words > 30 * n_words"),
    "symbols": (2, "10 * n_symbols > 3 * n_words"),
    "repeated_lines": (3, "2 * n_dup_lines > n_lines"),
    "upper_case": (4, "2 * n_upper > n_letters"),
    "word_length": (5, "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    "few_letters": (6, "2 * n_letters < word_chars"),
    "stuttering": (7, "10 * n_stuttered > 3 * n_words"),
}


@dataclass(frozen=True)
class Policy:
    """A named, versioned set of rules; a text passes if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES[name][0] for name in self.rules)


#: Texts too short or too repetitive to judge.
BASE_POLICY = Policy("base-1", ("few_words", "repeated_windows"))
#: Everything a training set should leave out.
TRAINING_POLICY = Policy("training-1", tuple(RULES))


def measure(data: np.ndarray, starts: np.ndarray) -> tuple:
    """All measurements of the rows, in the order of ``MEASURES``."""
    words = split_words(data, starts, NOT_SPACE)
    spans = SpanHasher(data)
    n_words = np.diff(words.first)
    in_word = NOT_SPACE[data]
    characters = ~_CONTINUES[data]

    # Lines end at a newline or with their row; a line counts if it holds a word.
    newline = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([starts[:-1], newline + 1]))
    line_end = np.sort(np.concatenate([newline, starts[1:]]))
    has_word = np.searchsorted(words.start, line_end) > np.searchsorted(words.start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_row = np.searchsorted(starts, line_start, side="right") - 1
    repeats = _equal_earlier(spans(line_start, line_end), line_row)

    # Windows of words inside one row that occur there twice or more.
    row = words.row
    hashes = spans(words.start, words.end)
    stuttered = np.zeros(len(row), bool)
    stuttered[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    grams = gram_hashes(hashes, WINDOW_WORDS)
    at = np.flatnonzero(row[: len(grams)] == row[WINDOW_WORDS - 1 :]) if len(grams) else np.zeros(0, np.int64)
    again = at[_occurs_again(grams[at], row[at])]
    repeated = covered(len(row), again, again + WINDOW_WORDS)

    rows = len(starts) - 1
    return (
        n_words,
        row_sums(in_word & characters, starts),
        row_sums(_SYMBOL[data], starts),
        np.bincount(line_row[repeats], minlength=rows),
        row_sums(repeated, words.first),
        row_sums(_LETTER[data], starts),
        row_sums(_UPPER[data], starts),
        np.bincount(line_row, minlength=rows),
        row_sums(stuttered, words.first),
    )


def _grouped(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts equal hashes of one row together, and whether each equals the one before."""
    key = mix(hashes + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = np.zeros(len(key) + 1, bool)
    same[1:-1] = key[order][1:] == key[order][:-1]
    return order, same


def _equal_earlier(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    order, same = _grouped(hashes, row)
    return order[same[:-1]]


def _occurs_again(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    order, same = _grouped(hashes, row)
    return order[same[:-1] | same[1:]]


def rule_ledger(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """``doc``, the measurements and ``failures`` (bit i is set if rule i fails) for every row.

    Null and empty texts have no words and so fail ``few_words``.  Lines and windows are compared
    by 64-bit hashes within one text.  Memory follows the longest single text.
    """
    result = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(values, pa.int64()) for values in in_slices(texts, measure)]

    measured = add_columns(docs, compute, result, keep, text)
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(0) for bit, condition in RULES.values()]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: Policy, failures: str = "failures") -> Column:
    """Whether a ledger row fails any rule of ``policy``."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that only this rule removes.

    The ledger is first counted per combination of bits, so its rows are read once and at most
    2**rules counts are shuffled from each task.
    """
    combinations = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed")).agg(F.count("*").alias("texts"))
    rules = F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << RULES[n][0]).cast("long").alias("bit")) for n in policy.rules]))
    return (
        combinations.select("failed", "texts", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("texts")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("texts")).otherwise(0)).alias("only_this_rule"),
        )
    )
