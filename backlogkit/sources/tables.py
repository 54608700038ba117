"""Parquet tables of one deployment: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns and types each input table must carry.
REQUIRED = {
    "order_lines": {"row_key": "string", "source": "string"},
    "feed_payloads": {"batch_id": "bigint", "source": "string", "attempt": "int",
                      "http_status": "int", "fetched_at": "timestamp_ntz", "body": "string"},
    "expected_feeds": {"source": "string", "enabled": "boolean"},
    "office_allowlist": {"office": "string"},
    "client_map": {"position": "int", "office": "string", "client": "string"},
}


def require_columns(df: DataFrame, name: str) -> DataFrame:
    """Fail early, naming the table, if a required column is missing or mistyped."""
    have = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    for column, type_name in REQUIRED.get(name, {}).items():
        if column not in have:
            raise ValueError(f"table {name!r} lacks column {column!r}")
        if have[column] != type_name and not (type_name == "timestamp_ntz" and have[column] == "timestamp"):
            raise ValueError(f"table {name!r} column {column!r} is {have[column]}, expected {type_name}")
    return df


def spread_if_small(df: DataFrame, key: str) -> DataFrame:
    """Deal out a table by ``key`` if it is read by no more tasks than there are cores, as a small file is by one.

    Larger tables stay as they are read: their files already keep every core busy.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() <= cores else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table and check its shape."""
    try:
        df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    except Exception as exc:
        raise ValueError(f"cannot read table {name!r} from {tables_dir!r}: {exc}") from exc
    return require_columns(df, name)
