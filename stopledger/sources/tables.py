"""Read the ledger and its neighbouring tables with declared schemas.

A table is a Parquet file or a folder of Parquet files named ``<table>.parquet`` inside a
tables folder.  Reads never infer a schema: the declared one is handed to the reader, so
Spark plans column pruning and filter pushdown against known types from the start.
"""

from pyspark.sql import DataFrame, SparkSession

from stopledger.schema import TABLE_SCHEMAS


class EmptyLedgerError(RuntimeError):
    """The ledger has no rows, so the dashboard has nothing to show."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a tables folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known table from a tables folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_stops(spark: SparkSession, folder: str) -> DataFrame:
    """The stop ledger, every row and column, lazily."""
    return read_table(spark, folder, "stop_log")


def require_rows(df: DataFrame, what: str = "ledger") -> DataFrame:
    """Raise ``EmptyLedgerError`` when ``df`` has no rows; the check reads at most one row."""
    if df.isEmpty():
        raise EmptyLedgerError(f"the {what} is empty")
    return df


def scan_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row and column with the declared schema; an empty ledger is an error."""
    return require_rows(read_stops(spark, folder))


def read_jdbc_stops(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a ledger kept in a relational database and project it onto the declared schema.

    ``properties`` passes straight through to Spark's JDBC reader (user, password, driver,
    and partitioning options such as ``partitionColumn``/``numPartitions`` for parallel reads).
    """
    from stopledger.schema import STOP_LOG_SCHEMA

    raw = spark.read.jdbc(url=url, table=table, properties=properties)
    lowered = raw.toDF(*[c.lower() for c in raw.columns])
    present = [f for f in STOP_LOG_SCHEMA.fields if f.name in lowered.columns]
    return lowered.select(*[lowered[f.name].cast(f.dataType).alias(f.name) for f in present])
