"""Small tables of documents, made up for the tests, with the odd rows that every operator must take."""

import pytest

from stopledger.llm.token_ids import broadcast_ranks

#: Columns named like the operators' own working columns and results.
SCHEMA = "doc_id long, text string, n_chars long, id string, block string, score string, doc string, kept string"

LONG = " ".join(f"wörd{i % 977} of, a-long text\n"[: 6 + i % 20] for i in range(20_000))
ODD = [None, "", " \n\t ", "a", "é" * 70, "same line\n" * 40, "x" * 5000, LONG, LONG[100:], "漢字 and　wide\xa0spaces \t's"]


def table(spark, texts, first=0):
    rows = [(i + first, t, None if i % 3 else len(t or ""), "i", "b", "s", "d", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd(spark):
    """Odd texts, one repeated row and a row whose every column is null."""
    rows = table(spark, ODD)
    return rows.union(rows.where("doc_id = 5")).union(spark.createDataFrame([(None,) * 8], SCHEMA))


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def ranks(spark):
    return broadcast_ranks(spark)
