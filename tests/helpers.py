"""Helpers for creating test DataFrames and files and for comparing results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wedgework import settings
from wedgework.plans import scratch
from wedgework.session import overridden
from wedgework.sources.tables import EDGE_SCHEMA, SCHEMAS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Forces the query plans intended for very large graphs on a graph of a few dozen vertices.
SALTED_JOIN_CONF = {**NO_BROADCAST_CONF, settings.HOT_KEY_ROWS: "3"}
FIXED_PARTITIONS_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
_NO_PUSHDOWN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.optimizer.excludedRules": ",".join(
        f"org.apache.spark.sql.catalyst.optimizer.{rule}"
        for rule in ("PushDownPredicates", "PushPredicateThroughJoin", "ReorderJoin")
    ),
}


def create_df(spark, rows, schema: str):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_edges_df(spark, rows):
    return create_df(spark, rows, EDGE_SCHEMA)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return _to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def collect_rows(df) -> list[tuple]:
    return _to_tuples(df.toArrow())


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [n for _, n in collect_rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


def collect_operator_row_counts(df) -> list[tuple[str, int]]:
    """Execute ``df`` and return (name, output rows) for each operator in its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    row_counts, stack = [], [execution.executedPlan()]
    while stack:
        node = stack.pop()
        if (name := node.nodeName()) == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        else:
            metric, children = node.metrics().get("numOutputRows"), node.children()
            row_counts.append((name, metric.get().value() if metric.isDefined() else 0))
            stack += [children.apply(i) for i in range(children.size())]
    return row_counts


def measure_peak_rows(spark, query) -> tuple:
    """Return the result of ``query()`` and the largest output row count of any operator it ran.

    Predicate pushdown is disabled so that join output is counted even if it is filtered right away.
    """
    row_counts, original_write = [], scratch._write

    def instrumented_write(df, metrics):
        with overridden(spark, _NO_PUSHDOWN_CONF):
            row_counts.extend(
                n_rows for _, n_rows in collect_operator_row_counts(df.select("*"))
            )
        return original_write(df, metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "_write", instrumented_write)
        return scratch.store(query()).df, max(row_counts)


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, including duplicates and with a tolerance for floats."""
    actual, expected = collect_rows(df), list(expected)
    if not any(dtype == "double" for _, dtype in df.dtypes):
        assert Counter(actual) == Counter(expected)
        return
    sort_key_indices = [
        i for i, (_, dtype) in enumerate(df.dtypes) if dtype != "double"
    ]

    def sort_rows(rows):
        return sorted(rows, key=lambda row: [str(row[i]) for i in sort_key_indices])

    def to_approx(row):
        return tuple(
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row
        )

    assert sort_rows(actual) == [to_approx(row) for row in sort_rows(expected)]


def assert_matches_sql(df, sql: str, data_dir: str):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = pa.table(conn.sql(sql))
    assert df.columns == expected.column_names
    assert_rows_equal(df, _to_tuples(expected))


def write_lines(path: Path, lines) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).rglob("part-*"))


def read_output_lines(directory) -> list[str]:
    return "".join(
        part.read_text("utf-8") for part in list_part_files(directory)
    ).split("\n")[:-1]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [
        tuple(
            tuple(value) if isinstance(value, list) else value for value in row.values()
        )
        for row in table.to_pylist()
    ]
