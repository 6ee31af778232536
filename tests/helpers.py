"""Test helpers for comparing results and writing small input tables."""

import math
import tempfile
import uuid
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reelgraph.operators.graph import Graph
from reelgraph.session import TASK_ROWS_KEY
from reelgraph.sources.tables import SCHEMAS, table_path
from reelgraph.storage import shared_root

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
}
MAX_ROWS_IN_PYTHON = 100_000


def session_with_task_rows(spark, n_rows):
    """Return a session that simulates large inputs, with `n_rows` per task and automatic broadcast joins disabled."""
    if n_rows is None:
        return spark
    session = spark.newSession()
    session.conf.set(TASK_ROWS_KEY, n_rows)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_graph(spark, edges, isolated=(), kind="bigint"):
    """Build a graph from undirected edges and optional isolated vertices."""

    def create_df(**columns):
        return spark.createDataFrame(
            pa.table(
                columns, schema=pa.schema(dict.fromkeys(columns, ARROW_TYPES[kind]))
            )
        )

    vertices = create_df(
        id=sorted({*isolated, *(vertex for edge in edges for vertex in edge)})
    )
    return Graph(
        vertices,
        create_df(src=[min(edge) for edge in edges], dst=[max(edge) for edge in edges]),
    )


def write_rows(path, table, rows):
    """Write tuples as one Parquet file with the schema of the named input table."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_data_dir(data_dir, **tables):
    """Write the given input tables to `data_dir` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(data_dir, name), name, tables.get(name, []))
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table."""
    spill_dir = f"{tempfile.gettempdir()}/duckdb-{uuid.uuid4().hex}"
    connection = duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": spill_dir}
    )
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def collect_rows(table):
    return [tuple(row) for row in table.collect()]


def assert_same_rows(table, expected, tolerance=1e-9):
    """Assert that the rows match in any order, with a float tolerance to allow for summation order."""
    actual = sorted(collect_rows(table), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]} {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(table, data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert table.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        expected.create("expected")
        if len(connection.table("expected")) <= MAX_ROWS_IN_PYTHON:
            assert_same_rows(table, connection.table("expected").fetchall())
        else:
            _assert_same_in_duckdb(table, connection)


def _assert_same_in_duckdb(table, connection, tolerance=1e-9):
    """Group by the exact-match columns and assert that actual and expected row counts and float sums agree."""
    float_columns = [f'"{name}"' for name, dtype in table.dtypes if dtype == "double"]
    group_keys = [f'"{name}"' for name, dtype in table.dtypes if dtype != "double"]
    group_keys += [f"if(isfinite({name}), 0, {name})" for name in float_columns]
    mismatch_predicates = [
        f"abs(sum(side * {x}) FILTER (isfinite({x}))) > {tolerance} * (1 + max(abs({x})))"
        for x in float_columns
    ]
    with tempfile.TemporaryDirectory() as tmp_dir:
        table.write.parquet(f"{tmp_dir}/actual")
        mismatches = connection.execute(
            f"""
            SELECT sum(side)
            FROM (SELECT 1 AS side, * FROM '{tmp_dir}/actual/*.parquet' UNION ALL SELECT -1, * FROM expected)
            GROUP BY hash({", ".join(group_keys)}) HAVING {" OR ".join(["sum(side) <> 0", *mismatch_predicates])} LIMIT 5"""
        )
        assert mismatches.fetchall() == []


def list_scratch_tables(spark):
    """Return the `_SUCCESS` marker paths of the session's intermediate tables on disk."""
    pattern = f"reelgraph/scratch/{spark.sparkContext.applicationId}-*/**/_SUCCESS"
    return set(Path(urlparse(shared_root(spark)).path).glob(pattern))


def physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
