"""Helpers for building small test DataFrames and Parquet datasets."""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hushgate.sources.schemas import TABLE_SCHEMAS

BASE_TIME = datetime(2024, 2, 28, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Rows under a schema such as "seq bigint, text string"."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, schema: str, rows: Iterable[tuple]):
    """Build a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_logs(data_dir: Path, records: Iterable[tuple]) -> str:
    """Write (seq, source, key, value) records as log tables, each timestamped `seq` seconds after `BASE_TIME`."""
    logs: dict[str, list] = {}
    for seq, source, key, value in records:
        logs.setdefault(f"{source}_log", []).append(
            (seq, key, value, 0, BASE_TIME + timedelta(seconds=seq))
        )
    return write_tables(data_dir, **logs)
