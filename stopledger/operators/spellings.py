"""Give the spelling variants of one value a single spelling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopledger.functions import fold_text, strip_spaces
from stopledger.operators.cleaning import FOLDABLE_COLUMNS

#: Changed spellings of one column that are sent to every task at most.
MOST_BROADCAST = 100_000


def _spelling(name: str) -> Column:
    """The value without white space around it, or null when nothing else is in it."""
    return F.nullif(strip_spaces(F.col(name)), F.lit(""))


def spelling_changes(stops: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, spelling, unified`` for every spelling that is not its variants' most frequent one.

    Spellings are variants when they differ only in case and accents; in plates, a space also equals
    a hyphen.  Ties go to the smallest spelling by code point.
    """
    columns = columns or FOLDABLE_COLUMNS
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _spelling(c).alias("spelling")) for c in columns])
    counts = (
        stops.select(F.inline(cells)).where("spelling is not null").groupBy("column_name", "spelling").agg(F.count(F.lit(1)).alias("rows"))
    )
    plate = F.col("column_name") == "vehicle_number"
    keyed = counts.withColumn("key", fold_text(F.when(plate, F.translate("spelling", " ", "-")).otherwise(F.col("spelling"))))
    best = keyed.groupBy("column_name", "key").agg(F.min(F.struct(-F.col("rows"), "spelling"))["spelling"].alias("unified"))
    return keyed.join(best, ["column_name", "key"]).where("spelling != unified").select("column_name", "spelling", "unified")


def unify_spellings(stops: DataFrame, changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The same rows with every spelling replaced by its entry in ``changes``, if it has one.

    White space around values goes, and values of only white space become null.  ``changes`` is read
    once to count each column's entries and once for each column that has any, so pass a written table.
    Up to ``MOST_BROADCAST`` entries travel to the stops; only a column with more, such as plates, is
    shuffled.  Frequent values are rarely in it, as they are what others change to; adaptive execution
    splits the tasks that hold them.
    """
    columns = columns or FOLDABLE_COLUMNS
    entries = {r["column_name"]: r["count"] for r in changes.groupBy("column_name").count().collect()}
    unified = stops.withColumns({name: _spelling(name) for name in columns})
    for name in [c for c in columns if c in entries]:
        own = changes.where(F.col("column_name") == name).select(F.col("spelling").alias("_spelling"), F.col("unified").alias("_unified"))
        unified = (
            unified.join(F.broadcast(own) if entries[name] <= MOST_BROADCAST else own, F.col(name) == F.col("_spelling"), "left")
            .withColumn(name, F.coalesce("_unified", name))
            .drop("_spelling", "_unified")
        )
    return unified.select(*stops.columns)
