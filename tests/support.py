"""Helpers for building test data and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.datasets import Dataset
from tillhouse.plans.expected import load_expected_sql

START = datetime(2025, 11, 3)

# Force large-data execution paths on small inputs, in a time zone with a 45-minute offset component and DST.
STRESS_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def get_test_data_dir(name: str) -> str:
    """Return the path to the named set of landing tables under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_session_with_conf(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC datetime offset from ``START`` (00:00 on a Monday)."""
    return START + timedelta(minutes=minutes, **timedelta_kwargs)


def to_iso(timestamp: datetime) -> str:
    return timestamp.isoformat() + "Z"


def user(
    user_id: str | None,
    country: str | None = "FR",
    age: int | None = 30,
    landed_at: datetime = START,
) -> tuple:
    return user_id, "2024-05-06", country, age, "web", landed_at


def sale(
    transaction_id: str | None,
    user_id: str | None = "U1",
    total: float = 10.0,
    created_at: datetime = START,
    landed_at: datetime = START,
) -> tuple:
    return (
        transaction_id,
        user_id,
        "I1",
        "books",
        total,
        1,
        total,
        "USD",
        "card",
        to_iso(created_at),
        landed_at,
    )


def click(
    event_id: str | None,
    user_id: str | None = "U1",
    action: str | None = "page_view",
    ts: datetime = START,
    landed_at: datetime = START,
) -> tuple:
    return event_id, user_id, "/home", action, to_iso(ts), landed_at


def make_arrow_table(rows: Iterable[Sequence[object]], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def frame(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``, interpreting datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_landing_df(
    spark: SparkSession, dataset: Dataset, rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a landing DataFrame from rows such as those built by :func:`user`, :func:`sale` and :func:`click`."""
    return frame(spark, rows, dataset.landed_schema)


def add_landing_file(folder: Path, table: str, rows: pa.Table) -> None:
    """Append ``rows`` to a landing table as a new Parquet file."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_lines(path: str | Path, *lines: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text("\n".join(lines), encoding="utf-8")


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of Spark part files under ``folder``. Rewritten files get new names."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def delete_last_commit(checkpoint: str | Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def get_selected_params(request: pytest.FixtureRequest, param_name: str) -> list[str]:
    """Return the distinct values of ``param_name`` across the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return list(dict.fromkeys(test.callspec.params[param_name] for test in tests))


def run_concurrently(
    spark: SparkSession, run_job: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Return a completed ``run_job`` future for each name. Small jobs mostly wait, so concurrency is much faster."""
    # PySpark's foreachBatch initialization is not thread-safe, so trigger it before starting the pool.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_job, name) for name in names}


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run ``sql`` in DuckDB against the landing tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(
    plan: Callable[..., DataFrame], folder: str | Path, name: str | None = None
) -> list[tuple]:
    """Run a plan's reference SQL, or the sibling query called ``name``, and return its rows."""
    return collect_rows(run_sql(load_expected_sql(plan, name), folder))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance for summation-order error."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not _rows_match(got, wanted)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; got {mismatches[0][0]}, expected {mismatches[0][1]}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: pa.Table, sql: str, folder: str | Path) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    expected = run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            "timestamp" if pa.types.is_timestamp(field.type) else str(field.type),
        )
        for field in table.schema
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    exact_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _rows_match(got: tuple, wanted: tuple) -> bool:
    return len(got) == len(wanted) and all(map(_values_match, got, wanted))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
