"""Schemas and I/O helpers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "src bigint, dst bigint"
LINE_SCHEMA = "file_name string, line_no bigint, line string"
CHANGE_SCHEMA = (
    "change_id bigint, src bigint, dst bigint, op string,"
    " changed_at timestamp, received_at timestamp"
)

SCHEMAS = {
    "graph_edges": EDGE_SCHEMA,
    "mesh_edges": EDGE_SCHEMA,
    "edge_lines": LINE_SCHEMA,
    "mesh_lines": LINE_SCHEMA,
    "edge_changes": CHANGE_SCHEMA,
    "vertex_profiles": "vertex bigint, segment string, is_spam boolean",
    "memberships": "member_id bigint, group_id bigint",
    "candidate_pairs": "pair_id bigint, u bigint, v bigint, shown_at timestamp, accepted boolean",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its ``SCHEMAS`` entry."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_save_mode(overwrite: bool) -> str:
    """Return the Spark save mode: overwrite if requested, otherwise fail on existing output."""
    return "overwrite" if overwrite else "errorifexists"


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write a Parquet table with a ``_SUCCESS`` marker on completion, and read it back."""
    write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
    df.write.options(**write_options).mode(get_save_mode(overwrite)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
