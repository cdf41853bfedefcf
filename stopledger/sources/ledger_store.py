"""Writing the ledger: create, append by position, and rewrite with a swap after completion.

The ledger is a Parquet table.  Appends go through Spark's file commit protocol, so a failed
task or a lost executor never leaves a half-written file visible.  Rewrites never write into
the location they read: they write a complete new copy elsewhere and only then point the
published name at it, which readers see as one catalog change.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stopledger.schema import LEDGER_SCHEMA


def ledger_ddl(schema: T.StructType = LEDGER_SCHEMA) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_ledger(spark: SparkSession, table: str, location: str, schema: T.StructType = LEDGER_SCHEMA) -> None:
    """Create the typed ledger table at ``location`` unless a table of that name exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ledger_ddl(schema)}) USING parquet LOCATION '{location}'")


def to_ledger_columns(df: DataFrame) -> DataFrame:
    """The sixteen ledger columns in storage order, cast to the ledger's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def append_stops(batch: DataFrame, target: str) -> None:
    """Append a batch to a ledger folder, sixteen columns by position, with no deduplication."""
    to_ledger_columns(batch).write.mode("append").parquet(target)


def append_to_table(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Append a batch to the ledger table by column position (``insertInto`` matches by order)."""
    to_ledger_columns(batch).write.insertInto(table)


def append_jdbc(batch: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append a batch to a ledger kept in a relational database, sixteen columns in order.

    ``properties`` pass straight through to Spark's JDBC writer (user, password, driver,
    ``batchsize``, ``numPartitions``); each task inserts its rows in batches.
    """
    to_ledger_columns(batch).write.jdbc(url=url, table=table, mode="append", properties=properties)


def retype(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The same rows with the named columns cast to new types; null stays null."""
    return df.withColumns({name: F.col(name).cast(kind) for name, kind in types.items()})


def publish(spark: SparkSession, name: str, location: str) -> None:
    """Make ``name`` read the completely written Parquet files at ``location``.

    ``name`` is a view over one version folder.  Replacing the view is a single catalog
    update that also carries a changed schema, so readers switch from the old version to the
    new one at once and never see a half-written copy.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")


def retype_ledger(
    spark: SparkSession, source: DataFrame, new_location: str, table: str, types: dict[str, str] | None = None
) -> DataFrame:
    """Rewrite the ledger with changed column types and swap it in once the copy is complete.

    The default change makes ``stop_duration`` and ``vehicle_number`` text.  The copy is
    written with mode ``errorifexists`` to a location that nothing reads, and ``table`` (a
    view) is switched to it only after Spark has committed every file.
    """
    types = types or {"stop_duration": "string", "vehicle_number": "string"}
    retype(source, types).write.mode("errorifexists").parquet(new_location)
    publish(spark, table, new_location)
    return spark.table(table)


def write_snapshot(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` once to a new location and return a reader of that copy.

    Later steps read the written copy, so they see exactly the rows that were written and
    the lineage behind them is cut; a lost executor only repeats reading files.
    """
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)
