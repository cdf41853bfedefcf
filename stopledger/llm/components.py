"""Connected components of a large graph, with Spark joins only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopledger.session import new_run_folder


def _written(links: DataFrame, folder: str, step: int) -> tuple[DataFrame, tuple]:
    """The links as a table in the shared folder, so that neither lineage nor lost executors matter."""
    path = f"{folder}/{step}"
    links.write.parquet(path)
    stored = links.sparkSession.read.schema("a long, b long").parquet(path)
    return stored, tuple(stored.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest of them and ``a``.

    A node's smallest neighbour is an aggregate that every task begins on its own rows, so a
    node with very many neighbours is no burden for one task.
    """
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("smallest"))
    joined = links.join(smallest, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
    return joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("smallest").alias("b")).where("a > b")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` of long ids: every node ``a`` that can reach a smaller one, and the smallest, ``b``.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest.  Links never grow in number and become stars in a number of
    rounds that grows with the logarithm of the longest path.
    """
    folder = new_run_folder(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, state = _written(links, folder, 0)
    step = 0
    while state[0]:
        step += 1
        both_ways = links.union(links.select("b", "a").toDF("a", "b"))
        large = _toward_smallest(both_ways, larger_only=True).distinct()
        small = _toward_smallest(large, larger_only=False).distinct()
        links, found = _written(small, folder, step)
        if found == state:
            break
        state = found
    return links
