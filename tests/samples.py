"""Helpers for building small test inputs. All values, names and data errors are synthetic."""

import csv
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from goalmart.literacy import (
    EVENT_RATE,
    EVENT_SCHEMA,
    MEASUREMENT,
    RATE,
    SOURCES,
    TARGET_COLUMNS,
    Source,
)
from goalmart.operators.cleaning import clean_rows
from goalmart.operators.frames import create_small_df
from goalmart.sources.dataset_sql import COLUMNS
from goalmart.sources.inbox import FILE_SCHEMA

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: list, data_type: str = "string"
) -> list:
    """Evaluate the expression with the inputs as column `x` and return the results in input order."""
    df = create_small_df(
        spark, enumerate(inputs), f"place int, x {data_type}"
    ).repartition(1)
    return [
        row[1]
        for row in sorted(
            df.select("place", expression).collect(), key=lambda row: row[0]
        )
    ]


def result(entity, year, rate, network=3, **overrides) -> dict:
    """Build a row for the municipal or state result table."""
    return {
        "id_municipio": entity,
        "sigla_uf": entity,
        "ano": year,
        "serie": 2,
        "rede": network,
        RATE: rate,
        **overrides,
    }


def target(entity, year, value, **overrides) -> dict:
    """Build a row for any target table, using `value` for every target year except 2030, which is set to 80."""
    yearly_targets = dict.fromkeys(TARGET_COLUMNS.values(), value) | {
        TARGET_COLUMNS[2030]: 80
    }
    return {
        "id_municipio": entity,
        "sigla_uf": entity,
        "ano": year,
        "rede": "Pública",
        **yearly_targets,
        **overrides,
    }


def to_string_rows(table: str, rows: list[dict]) -> list[list[str | None]]:
    return [
        [None if row.get(name) is None else str(row[name]) for name in COLUMNS[table]]
        for row in rows
    ]


def make_string_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    return create_small_df(
        spark,
        to_string_rows(source.name, rows),
        ", ".join(f"{name} string" for name in COLUMNS[source.name]),
    )


def make_clean_df(spark: SparkSession, source: Source, rows: list[dict]) -> DataFrame:
    return clean_rows(make_string_df(spark, source, rows), source)


def make_valid_sources() -> dict[str, list[dict]]:
    """Return rows for all five sources that pass every data quality check."""
    return {
        "indicador_municipio": [
            result("001", 2023, 50),
            result("001", 2024, 60),
            result("002", 2024, 90),
        ],
        "indicador_uf": [
            result("AA", 2023, 55),
            result("AA", 2024, 65),
            result("BB", 2024, 85),
        ],
        "meta_municipio": [target("001", 2024, 62), target("002", 2024, 70)],
        "meta_uf": [target("AA", 2024, 60), target("BB", 2024, 80)],
        "meta_brasil": [target(None, 2024, 66)],
    }


def make_bronze_dfs(
    spark: SparkSession, sources: Mapping[str, list[dict]]
) -> dict[str, DataFrame]:
    return {
        source.name: make_string_df(spark, source, sources[source.name])
        for source in SOURCES
    }


def write_csv_sources(directory: Path, sources: Mapping[str, list[dict]]) -> str:
    directory.mkdir(exist_ok=True)
    for source in SOURCES:
        if source.name in sources:
            with open(
                directory / source.csv_name, "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file).writerows(
                    [
                        COLUMNS[source.name],
                        *to_string_rows(source.name, sources[source.name]),
                    ]
                )
    return str(directory)


def make_event(
    municipality,
    event_time,
    rate,
    event_type=MEASUREMENT,
    event_id="evt_1",
    stored="2026-03-01T00:00:00+00:00",
) -> tuple:
    """Build a row for the Bronze event table."""
    return (
        event_id,
        event_time,
        event_type,
        municipality,
        rate,
        stored,
        f"{event_time}_{event_id}.json",
        "1.0.0",
    )


def make_event_df(spark: SparkSession, events: list[tuple]) -> DataFrame:
    return create_small_df(spark, events, EVENT_SCHEMA)


def make_event_body(municipality="001", rate=50.0, **overrides) -> str:
    fields = {
        "event_id": "evt_1",
        "timestamp": "2024-03-01T10:00:00+00:00",
        "event_type": MEASUREMENT,
    }
    return json.dumps(
        fields | {"id_municipio": municipality, EVENT_RATE: rate} | overrides, indent=4
    )


def make_arrival_time(second: int = 0) -> datetime:
    return datetime(2026, 3, 1, 0, 0, second, tzinfo=UTC)


def make_file_df(
    spark: SparkSession, files: list[tuple[str, datetime, str]]
) -> DataFrame:
    return create_small_df(spark, files, FILE_SCHEMA)


def add_parquet_file(directory: Path, rows: list[tuple], schema_ddl: str) -> str:
    """Write a new Parquet file to a streaming source directory."""
    column_types = dict(column.split() for column in schema_ddl.split(","))
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in column_types.items()}
    )
    directory.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, directory / f"{uuid4().hex}.parquet")
    return str(directory)


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of every Parquet file under the directory, so tests can detect rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }
