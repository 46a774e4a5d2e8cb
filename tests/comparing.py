"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from waxtally.sql_specs import render_sql_spec

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet file in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET enable_progress_bar = false")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def select(data_dir, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(map(tuple, df.collect()))


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_scans(formatted_plan: str, table: str) -> list[str]:
    """Return a plan's scan descriptions for `table`, skipping nodes found only in an initial plan, which never ran."""
    executed_ids, skip_depth = set(), None
    for line in formatted_plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line:
            skip_depth = depth
        elif skip_depth is None or depth < skip_depth:
            skip_depth = None
            executed_ids.update(re.findall(r"Scan parquet +\((\d+)\)", line))
    scans = re.findall(r"\((\d+)\) Scan parquet.*((?:\n.+)*)", formatted_plan)
    return [
        scan
        for node_id, scan in scans
        if node_id in executed_ids and f"/{table}.parquet" in scan
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows output by its scans. Requires adaptive query execution to be off."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )


@contextmanager
def rows_written(warehouse) -> Iterator[Counter]:
    """Count the rows per warehouse table in files created inside the `with` block."""
    existing_files = set(Path(warehouse).rglob("part-*.parquet"))
    row_counts = Counter()
    yield row_counts
    for file in set(Path(warehouse).rglob("part-*.parquet")) - existing_files:
        row_counts += {
            file.relative_to(warehouse).parts[0]: pq.read_metadata(file).num_rows
        }


def sort_rows(rows) -> list[tuple]:
    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert all(map(_values_match, got, wanted)), f"{got} should be {wanted}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(dtype)] for dtype in expected.types]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(map(tuple, df.collect()), expected.fetchall())


def assert_matches_spec(df: DataFrame, data_dir, spec_name: str) -> None:
    assert_matches_sql(df, data_dir, render_sql_spec(spec_name))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
