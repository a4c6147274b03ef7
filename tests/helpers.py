"""Shared test assertions and brute-force reference implementations."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerward.operators.joins import BROADCAST_SETTING
from ledgerward.operators.ordering import TASK_ROWS_SETTING

# Force small tables to use the strategies meant for tables too large to broadcast or process in one task.
LARGE_TABLE_CONF = {
    BROADCAST_SETTING: "0",
    TASK_ROWS_SETTING: "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_dataset(folder: Path, dataset, records: list[dict], part: int = 0) -> str:
    """Write one Parquet part file for a dataset under `folder`. Missing columns are filled with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in dataset.types.items()}
    )
    table_folder = folder / f"{dataset.name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_folder / f"part-{part}.parquet"
    )
    return str(folder)


def run_sql(sql: str, data_folder: str) -> pa.Table:
    """Run a query in DuckDB, with each table in the data folder registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{file_pattern}'")
        return pa.table(connection.sql(sql))


def to_tuples(table) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or list to tuples."""
    if isinstance(table, pa.Table):
        return [tuple(row.values()) for row in table.to_pylist()]
    return [
        tuple(row) for row in (table if isinstance(table, list) else table.collect())
    ]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(to_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"got {left}, expected {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, data_folder: str) -> None:
    """Assert that column names, column types and rows match the result of a reference query."""
    expected = run_sql(sql, data_folder)
    assert expected.num_rows > 0, "an empty result proves nothing"
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected)


def read_output_lines(folder: Path) -> list[str]:
    """Read the lines of all output part files in filename order."""
    files = sorted(folder.glob("part-*"))
    return [
        line
        for path in files
        for line in path.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def get_physical_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(spark, settings: dict):
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def roc_area(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of all positive-negative pairs."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(differences).mean() + 1) / 2)


def reference_components(edges) -> dict:
    """Map each vertex to its connected component by merging vertex sets for each edge."""
    component_by_vertex = {}
    for src, dst in edges:
        src_component = component_by_vertex.setdefault(src, {src})
        dst_component = component_by_vertex.setdefault(dst, {dst})
        if src_component is not dst_component:
            smaller, larger = sorted([src_component, dst_component], key=len)
            larger |= smaller
            component_by_vertex.update(dict.fromkeys(smaller, larger))
    return component_by_vertex


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    rounded_floats = [
        f"{round(value, 6) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]
    return (
        exact_values,
        rounded_floats,
        [value is None for value in row],
        [v for v in row if isinstance(v, list)],
    )


def _is_close(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
