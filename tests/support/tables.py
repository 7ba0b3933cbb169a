"""Helpers for writing small test tables and reading back results."""

from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from orderflow.operators.skew import HOT_KEY_ROWS_SETTING
from orderflow.schema import FLAG, SCHEMAS, TEXT, TIME

DEFAULT_TIMESTAMP = datetime(2024, 1, 1)

# Spark settings that force small tables through the code paths meant for large datasets.
STRESS_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/New_York",
}

NULLABLE_COLUMNS = {
    "title",
    "middle_name",
    "company_name",
    "sales_person",
    "email_address",
    "phone",
    "parent_product_category_id",
    "product_category_id",
    "ship_date",
    "purchase_order_number",
    "account_number",
    "ship_to_address_id",
    "bill_to_address_id",
    "credit_card_approval_code",
    "order_comment",
    "payload",
    "order_count",
}


def _cell(row, field):
    if field.name in row:
        value = row[field.name]
    elif field.name in NULLABLE_COLUMNS:
        value = None
    else:
        value = {TEXT: "x", TIME: DEFAULT_TIMESTAMP, FLAG: False}.get(field.dataType, 0)
    is_decimal = isinstance(field.dataType, DecimalType) and value is not None
    return Decimal(str(value)) if is_decimal else value


def append_table_file(data_dir, name, rows):
    """Append `rows` to a table as one Parquet file, filling missing columns with defaults."""
    schema = SCHEMAS[name]
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    filled_rows = [{field.name: _cell(row, field) for field in schema} for row in rows]
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".new"
    pq.write_table(
        pa.Table.from_pylist(filled_rows, to_arrow_schema(schema)), temp_path
    )
    temp_path.rename(path)


def write_folder(data_dir, files=1, **tables):
    """Write every table, split into `files` part files. Omitted tables are written empty."""
    for name in SCHEMAS:
        for part in range(files):
            append_table_file(data_dir, name, tables.get(name, [])[part::files])
    return str(data_dir)


def read_rows(data_dir, name):
    """Read a table from a plain Parquet directory as a list of dictionaries."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, optionally selecting only `columns`."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is None, v) for v in row])


def connect_duckdb(data_dir, **dataframes):
    """Return a DuckDB connection with views over the Parquet tables and named DataFrames."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, "documents"):
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


@contextmanager
def settings(spark, overrides):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
