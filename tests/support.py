"""Test helpers for building small tables and comparing results."""

import csv
import datetime
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from langcensus.schemas import INPUT_SCHEMAS
from langcensus.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY

# Force large-scale query plans on small tables: disable broadcasts and lower the threshold for skewed keys.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES_KEY: "-1",
    TASK_ROWS_KEY: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Input table set name -> (data directory fixture, whether to apply LARGE_SCALE_CONF).
TABLE_SETS = {
    "sample": ("sample_dir", False),
    "awkward": ("awkward_dir", False),
    "awkward as if huge": ("awkward_dir", True),
    "empty": ("empty_dir", False),
}


def at(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.UTC)


def make_arrow_table(name, records):
    """Build an Arrow table from dicts using the named input schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def make_dataframe(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records))


def write_tables(folder, **tables):
    """Write all input tables as Parquet and return their directory. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def exported(warehouse, export_path):
    """Yield the rows of a CSV export, parsed with Python's csv module."""
    for part_file in sorted(
        Path(warehouse.root.removeprefix("file:"), export_path).rglob("*.csv")
    ):
        with part_file.open(encoding="utf-8", newline="") as file:
            yield from csv.DictReader(file)


def collect_dicts(result):
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def rows(result):
    """Return the rows of a DataFrame, Arrow table or iterable as tuples in a deterministic order."""
    if isinstance(result, (DataFrame, pa.Table)):
        result = (row.values() for row in collect_dicts(result))
    return sorted(
        map(tuple, result), key=lambda row: [_sort_key(value) for value in row]
    )


def _sort_key(value):
    if isinstance(value, datetime.datetime):
        return repr(value.timestamp())
    return f"{value:.6f}" if isinstance(value, float) else repr(value)


def assert_rows_equal(actual, expected):
    """Assert that the rows match, ignoring row order and comparing floats with a small tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _equal(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-12)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""

    def get_column_types(table):
        return [
            (field.name, str(field.type).partition("[")[0]) for field in table.schema
        ]

    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(actual, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
