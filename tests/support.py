"""Test helpers for writing small input tables, running DuckDB queries and comparing rows."""

from __future__ import annotations

import datetime
import itertools
import os
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skerry.plans.plain_sql import plain_sql
from skerry.sources.outputs import Outputs, Table
from skerry.sources.tables import SCHEMAS


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet. Omitted columns are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def collect_rows(df, *order_by: str) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in order_by]) if order_by else table
    ).to_pylist()


def read_input_rows(source: str, name: str) -> list[dict]:
    """Read an input table's rows without Spark."""
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def stored(spark, output: str, name: str, *order_by: str) -> list[dict]:
    """Read the rows of a job's output table."""
    return collect_rows(Outputs(spark, output).table(name).read(), *order_by)


def column_values(rows: list[dict], name: str) -> list:
    return [row[name] for row in rows]


def to_matrix(rows: list[dict], *columns: str) -> np.ndarray:
    """Convert numeric columns, or one array column, to a matrix with one row per input row."""
    return np.column_stack(
        [np.array(column_values(rows, name), dtype=float) for name in columns]
    )


@contextmanager
def stop_at_write(name: str, number: int):
    """Inject and expect a failure on the `number`-th write to a table, leaving files but no _SUCCESS marker."""
    original_write = Table.write
    write_counter = itertools.count(1)

    def write_or_fail(table: Table, *args, **kwargs) -> str:
        path = original_write(table, *args, **kwargs)
        if table.path.endswith(f"/{name}") and next(write_counter) == number:
            Path(path, "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")
        return path

    with mock.patch.object(Table, "write", write_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def stages_run(spark):
    """Collect metrics from Spark's status store for every stage that finishes inside the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        store = context.statusStore()
        defaults = [
            getattr(store, f"stageList$default${position}")()
            for position in range(2, 6)
        ]
        stage_iterator = store.stageList(None, *defaults).iterator()
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    yield stages
    new_stages = itertools.takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_newest_first()
    )
    stages.extend(stage for stage in new_stages if stage.numCompleteTasks())


def shuffled_bytes(stages: list) -> int:
    return sum(stage.shuffleWriteBytes() for stage in stages)


def shuffled_rows(stages: list) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def run_sql(name: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source}/{table}.parquet'"
            )
        return connection.sql(plain_sql(name)).to_arrow_table()


def _sorted(table: pa.Table) -> pa.Table:
    column_types = {
        field.name: field.type
        for field in table.schema
        if not pa.types.is_nested(field.type)
    }
    sort_keys = sorted(
        column_types, key=lambda name: pa.types.is_floating(column_types[name])
    )
    return table.sort_by([(name, "ascending") for name in sort_keys])


def _mismatch_mask(
    actual: pa.Array, expected: pa.Array, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the positions where the two arrays differ."""
    null_mismatch = np.asarray(actual.is_null()) != np.asarray(expected.is_null())
    if pa.types.is_list(actual.type):
        lengths = [
            pc.list_value_length(array).fill_null(0).to_numpy()
            for array in (actual, expected)
        ]
        mismatch = null_mismatch | (lengths[0] != lengths[1])
        if not mismatch.any():
            element_mismatch = _mismatch_mask(
                actual.flatten(), expected.flatten(), tolerance
            )
            mismatch[
                np.repeat(np.arange(len(actual)), lengths[0])[element_mismatch]
            ] = True
        return mismatch
    if pa.types.is_floating(actual.type):
        values = [array.fill_null(0).to_numpy() for array in (actual, expected)]
        return null_mismatch | ~np.isclose(*values, rtol=tolerance, atol=1e-12)
    return null_mismatch | np.asarray(pc.not_equal(actual, expected).fill_null(False))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-8
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    if actual.num_rows == 0:
        return
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    actual, expected = _sorted(actual.cast(schema)), _sorted(expected.cast(schema))
    for name in actual.column_names:
        columns = actual[name].combine_chunks(), expected[name].combine_chunks()
        mismatches = np.flatnonzero(_mismatch_mask(*columns, tolerance))
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}, first: "
            f"{actual.slice(mismatches[0], 1).to_pylist()} != {expected.slice(mismatches[0], 1).to_pylist()}"
        )


def assert_rows(df, expected: list[tuple], tolerance: float = 1e-8) -> None:
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    actual = df.toArrow()
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_same_rows(actual, pa.Table.from_pylist(records, actual.schema), tolerance)
