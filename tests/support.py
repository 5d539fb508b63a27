"""Helpers for comparing results and for reading the test tables with DuckDB."""

from __future__ import annotations

import csv
import io
import itertools
import os
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.definitions import build_definition_sql
from hearthstat.sources.tables import SCHEMAS
from hearthstat.storage.files import Folder
from hearthstat.storage.versions import COMMIT_MARKER

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_rows(path: Path, table: str, rows: Sequence[tuple | dict]) -> None:
    """Write rows of an input table to a single Parquet file. Dict rows may omit columns."""
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_name]) for name, type_name in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple | dict]]) -> str:
    """Write each input table as a directory with one Parquet file. Omitted tables are empty."""
    for name in SCHEMAS:
        write_rows(
            data_dir / f"{name}.parquet" / "first.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def read_csv_folder(path: str) -> list[dict[str, str]]:
    """Read all CSV files in a directory with Python's ``csv`` module, in filename order."""
    records = []
    for csv_path in sorted(Path(path).glob("*.csv")):
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file, strict=True)
    return records


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{path_glob}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL definition ``name`` against the tables in ``data_dir``."""
    return run_sql(build_definition_sql(name), data_dir)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        if not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next((a, e) for a, e in row_pairs if a[name] != e[name])
            )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@contextmanager
def stopping_at(name: str, after: int = 0) -> Iterator[None]:
    """Simulate a crash just before a commit to the output ``name`` and assert the block raises.

    The first ``after`` commits to that output succeed.
    """
    original_write_text = Folder.write_text
    commit_counter = itertools.count()

    def write_or_fail(folder: Folder, file: str, text: str) -> None:
        if (
            file.endswith(COMMIT_MARKER)
            and folder.path.endswith(f"/{name}")
            and next(commit_counter) >= after
        ):
            raise InterruptedError("stopped by the test")
        original_write_text(folder, file, text)

    with mock.patch.object(Folder, "write_text", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
