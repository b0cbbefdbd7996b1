"""Test helpers for comparing results against DuckDB and writing small catalogs."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from citeweave.sources.catalog import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Physical plan nodes that compare every pair of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def make_timestamp(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after 2003-10-01 00:00 UTC."""
    return datetime(2003, 10, 1, tzinfo=UTC) + timedelta(hours=hours)


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write rows as one Parquet file with the schema of a catalog table."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_catalog(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all catalog tables and return the catalog path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in a catalog folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql))


def fetch_sql_rows(sql: str, folder: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as tuples."""
    return [tuple(row.values()) for row in run_sql(sql, folder).to_pylist()]


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by non-float values first so the order tolerates rounding differences."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same rows in any order, comparing floats with a tolerance of 1e-9."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame's column names, types and rows match those of a DuckDB query."""

    def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
        return [(field.name, str(field.type).split("[")[0]) for field in table.schema]

    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{get_column_types(actual)} != {get_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def only_scalable_plans() -> Iterator[None]:
    """Fail if any DataFrame written or collected inside the block has an unscalable operator in its plan."""
    violations = []

    def patch_action(
        cls: type, name: str, get_df: Callable = lambda df: df
    ) -> AbstractContextManager:
        action = getattr(cls, name)

        def check_and_run(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan().toString()
            violations.extend(
                operator for operator in UNSCALABLE_OPERATORS if operator in plan
            )
            return action(self, *args, **kwargs)

        return patch.object(cls, name, check_and_run)

    with (
        patch_action(DataFrameWriter, "parquet", lambda writer: writer._df),
        patch_action(DataFrameWriter, "text", lambda writer: writer._df),
        patch_action(ClassicDataFrame, "collect"),
        patch_action(ClassicDataFrame, "toArrow"),
    ):
        yield
    assert not violations, violations


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffles(
    spark: SparkSession, size: str = "dataSize"
) -> Iterator[list[tuple[int, int]]]:
    """Capture ``(records, bytes)`` per shuffle for Parquet writes in the block, with auto-broadcast joins disabled."""
    shuffle_metrics = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        if node.nodeName() == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            visit(node.plan())
        elif node.nodeName() == "Exchange":
            shuffle_metrics.append(
                tuple(
                    node.metrics().apply(name).value()
                    for name in ("shuffleRecordsWritten", size)
                )
            )
        for child in map(node.children().apply, range(node.children().size())):
            visit(child)

    def measure_and_write(writer, *args, **kwargs):
        df = writer._df.select("*")
        df._jdf.collectAsList()
        visit(df._jdf.queryExecution().executedPlan())
        return original_write(writer, *args, **kwargs)

    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.object(DataFrameWriter, "parquet", measure_and_write),
    ):
        yield shuffle_metrics
