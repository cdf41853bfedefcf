"""Token ids of whole texts by a byte-level BPE rank file."""

import base64
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the split pattern sees it.
SPACES = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The pattern's matcher keeps a place for every character of a run of white space and runs out of
#: them at about a million, so runs from this length on are cut out first.
LONG_RUN = 100_000
_LONG_RUNS = re.compile(f"(?<![{SPACES}])[{SPACES}]{{{LONG_RUN},}}")


class TokenEncoder:
    """Encodes and decodes texts; ``lengths`` has the number of bytes of every token id."""

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as unsigned 32-bit integers; strings of special tokens are ordinary text."""
        ids, at = array("I"), 0
        for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
            # The pattern takes a run as one piece, without its last character if text follows.
            end = run.end() - (run.end() < len(text))
            ids.extend(self._encoding.encode_ordinary(text[at : run.start()]))
            ids.extend(self._encoding._encode_single_piece(text[run.start() : end]))
            at = end
        ids.extend(self._encoding.encode_ordinary(text[at:]))
        return np.frombuffer(ids, np.uint32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self._encoding.decode_bytes(ids.tolist())


@lru_cache(maxsize=1)
def encoder(rank_lines: bytes) -> TokenEncoder:
    """The worker's encoder, built once however many tasks it runs."""
    return TokenEncoder(rank_lines)


def broadcast_ranks(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> Broadcast:
    """The rank file (about 1 MB, whatever the corpus) for every task; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as ranks:
        return spark.sparkContext.broadcast(ranks.read())
