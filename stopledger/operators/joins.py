"""Join helpers that keep broadcasts to sides of a checked size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows.  A larger side is returned unmarked, and
    Spark's adaptive execution picks a shuffle join for it at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
