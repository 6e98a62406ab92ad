"""Typed access to the Parquet tables a job reads, all under one base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "quotes": "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
              "volume DOUBLE, adj_close DOUBLE",
    "price_lines": "file_name STRING, line_no INT, line STRING",
    "post_lines": "batch_id BIGINT, file_name STRING, line_no INT, line STRING, fetched_at TIMESTAMP",
    "search_responses": "response_id BIGINT, tag STRING, fetched_at TIMESTAMP, body STRING",
    "counter_cells": "row_key STRING, family STRING, qualifier STRING, visibility STRING, ts BIGINT, "
                     "value STRING, load_id BIGINT",
    "price_cells": "row_key STRING, family STRING, qualifier STRING, visibility STRING, ts BIGINT, "
                   "value STRING",
    "ingest_lines": "file_name STRING, line_no INT, line STRING",
    "tag_groups": "tag STRING, label STRING",
    "reader_auths": "reader STRING, auth STRING",
    "split_points": "table_name STRING, split STRING",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
