"""Test helpers for building small tables and comparing results."""

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyloom.plans.staging import stage
from tallyloom.registry import Query
from tallyloom.sources.tables import SCHEMAS


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null.

    ``schema`` is a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_stream_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[dict | tuple]
) -> None:
    """Append a Parquet file to a table that is read as a streaming source."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(table_name, rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = [
        tuple(map(_plain, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts, expected_counts = (
        Counter(tuple(map(_plain, row)) for row in rows)
        for rows in (df.collect(), expected)
    )
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df, expected.fetchall())


def assert_quantiles(df: DataFrame, values_by_group: dict[tuple, list]) -> None:
    """Assert that each ``p<percent>`` column holds one of the group's values, within 1 percent rank error.

    The first two columns are the group key.
    """
    rows = df.collect()
    assert sorted(tuple(row[:2]) for row in rows) == sorted(values_by_group)
    for row in rows:
        values = sorted(values_by_group[tuple(row[:2])])
        for column in filter(re.compile(r"p\d+").fullmatch, df.columns):
            ranks = [
                rank for rank, value in enumerate(values, 1) if value == row[column]
            ]
            assert (
                min(abs(rank - int(column[1:]) / 100 * len(values)) for rank in ranks)
                <= len(values) / 100 + 1
            )


def shuffled_loads(table: pa.Table, num_loads: int) -> list[pa.Table]:
    """Shuffle the rows and split them into ``num_loads`` loads."""
    indices = random.Random(0).sample(range(len(table)), len(table))
    return [table.take(indices[i::num_loads]) for i in range(num_loads)]


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Callable[[Query], DataFrame]:
    """Run queries concurrently, since a single query leaves most cores idle.

    Return a function that looks up a query's result, or re-raises its exception if the query failed.
    """
    with ThreadPoolExecutor(6) as executor:
        futures = {
            query: executor.submit(
                lambda query_fn: stage(query_fn(spark, data_dir)), query
            )
            for query in queries
        }
    return lambda query: futures[query].result()


def parametrize_queries(sql_by_query: Mapping[Query, str]) -> pytest.MarkDecorator:
    return pytest.mark.parametrize(
        "query", sql_by_query, ids=lambda query: query.__name__
    )


def _plain(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, float):
        return "NaN" if value != value else float(f"{value:.10g}")
    if isinstance(value, list | tuple):
        return tuple(map(_plain, value))
    return bytes(value) if isinstance(value, bytearray) else value
