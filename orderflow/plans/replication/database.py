"""Copy tables to and from a live database over JDBC.

Connection properties come from the settings `spark.orderflow.jdbc.<property>`, for example `.user`
and `.password`, so that credentials can be kept in a protected properties file.
"""

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.jdbc import Database, extract_table
from orderflow.sources.tables import load_tables

JDBC_SETTINGS_PREFIX = "spark.orderflow.jdbc."


def _connect(spark: SparkSession, url: str) -> Database:
    properties = {
        setting.removeprefix(JDBC_SETTINGS_PREFIX): value
        for setting, value in spark.conf.getAll.items()
        if setting.startswith(JDBC_SETTINGS_PREFIX)
    }
    return Database(url, properties)


def extract_database_table(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str,
    key: str,
    ranges: int = 8,
    name: str | None = None,
) -> DataFrame:
    """Extract a table from the JDBC URL `source` in parallel, range-partitioned by `key`.

    Requires only read access. Each range is read in its own transaction, so if the table changes
    during the extract, the copy is consistent only after its change feed has been applied.
    """
    database = _connect(spark, source)
    return extract_table(spark, database, table, key, output, ranges=ranges, name=name)


def seed_database_table(
    spark: SparkSession,
    source: str,
    *,
    name: str,
    url: str,
    table: str,
    connections: int = 8,
) -> DataFrame:
    """Insert table `name` from `source` into a database table and return the inserted rows.

    Each task commits independently. Define a primary key on the target table, so that a task
    retried after committing fails instead of inserting duplicates.
    """
    df = load_tables(spark, source)[name]
    _connect(spark, url).append(df, table, connections)
    return df
