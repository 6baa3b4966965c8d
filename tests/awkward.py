"""The smallest test tables, extended with edge-case rows. All added rows and their defects are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from goalmart.literacy import LEVEL_SHARES, TARGET_UPDATE
from tests.samples import (
    make_arrival_time,
    to_string_rows,
    make_event,
    make_event_body,
    result,
    target,
)


def _build_results() -> list[dict]:
    equal_shares = dict.fromkeys(LEVEL_SHARES, "11.11")
    return [
        # Means and differences that are exact rounding ties, and a rate that meets the goal only after rounding.
        result("TIE", 2024, "61.23", 2),
        result("TIE", 2024, "61.24", 3),
        result("TIE", 2023, "40", 5),
        result("TIE", 2025, "61.245", 5),
        result("NEAR", 2024, "79.996"),
        result("NEAR", 2022, "0"),
        result("NEAR", 2023, "0"),
        # The same row in three numeric formats, and keys with only null values.
        result("SAME", "2024", "70"),
        result("SAME", "2024.0", "7e1"),
        result("SAME", " 2024", "+70.00 "),
        result("VOID", 2024, "NaN", None),
        result("VOID", 2024, None, 5),
        result("", 2024, "100", 5, **equal_shares),
        result("Ünï", 2024, "100", 5, **equal_shares | {LEVEL_SHARES[8]: "11.17"}),
        result("ünï", 2024, "100.01", 5, **equal_shares | {LEVEL_SHARES[8]: "11.18"}),
        result(
            "GAP", 2020, "-1", media_portugues='see "notes"\r\nline two, \\ and more'
        ),
        result("GAP", 2031, "55"),
        result(None, 2024, "1"),
        result("GAP", "2024.5", "1"),
        {},
        {},
    ]


def _build_targets() -> list[dict]:
    return [
        target(
            "TIE", 2024, "56.23", taxa_alfabetizacao="61.24", nivel_alfabetizacao="3"
        ),
        target(
            "TIE", 2024, "56.26", taxa_alfabetizacao="61.2", nivel_alfabetizacao="10"
        ),
        target(
            "TIE",
            2025,
            "66.25",
            meta_alfabetizacao_2026=None,
            meta_alfabetizacao_2027="0",
        ),
        target("NEAR", 2024, "0", rede=" pÚBLICA "),
        target("SAME", 2024, "75", rede="3"),
        target("SAME", 2024, "75", rede="4"),
        target("VOID", 2024, "NA", rede="Prívada"),
        target("ALONE", 2030, "101"),
        target(None, 2024, "1"),
        {},
    ]


def _build_events() -> list[tuple]:
    return [
        make_event("TIE", "2025-12-31T23:00:00-03:00", 10.0),
        make_event("TIE", "2025-06-01T12:00:00Z", 61.245),
        make_event("TIE", "2025-06-01T09:00:00-03:00", 61.235),
        make_event(
            "TIE", "2025-06-01T12:00:00Z", 61.245, stored="2026-04-01T00:00:00+00:00"
        ),
        make_event("TIE", "2025-06-01T12:00:00Z", 50.0, TARGET_UPDATE),
        make_event("TIE", "2025-06-01T12:00:00.0Z", 56.24, TARGET_UPDATE),
        make_event("TIE", "2025-07-01T12:00:00Z", 56.24, TARGET_UPDATE, event_id=None),
        make_event("NEW", "2031-01-01T00:00:00+18:00", 100.0, TARGET_UPDATE),
        make_event("", "2025-06-01T12:00:00Z", 0.0),
        make_event("", "2025-06-01T12:00:00Z", -0.0),
        make_event("TIE", "2025-06-01T12:00:00Z", math.nan),
        make_event("TIE", "2025-06-01T12:00:00Z", math.inf, None),
        make_event("TIE", "2025-02-30T12:00:00Z", 1.0),
        make_event("TIE", "2025-06-01 12:00:00Z", 1.0, stored="yesterday"),
        make_event(None, None, None, None, None),
    ]


def _build_event_files() -> list[tuple]:
    bodies = [
        "{}",
        "",
        "null",
        "[{}]",
        make_event_body() + make_event_body(),
        make_event_body()[:-9],
        make_event_body(
            7, "50", nested={"id_municipio": "x|", "list": [1, None]}, ação=True
        ),
        '{"id_municipio": "first", "id_municipio": "last", "event_id": 1.5, "taxa_alfabetizacao_atualizada": 5}',
    ]
    files = [
        (f"odd {index}.json", make_arrival_time(index), body)
        for index, body in enumerate(bodies)
    ]
    return [*files, ("upper.JSON", make_arrival_time(), "{}")]


def _build_deliveries() -> list[tuple]:
    header = "ano,id_municipio,serie,rede,taxa_alfabetizacao"
    bodies = [
        f"﻿\r\n{header}\r\n\r\n2024,TIE,2,3,99\r\n2024,TIE,2,3,NA\r\n2024,VOID,2\r\n2019,TIE,2,3,1",
        f'{header},ano,"a ""b"""\n"2024"," NEW","2",3,"1,5",1999,"x\ny"z\n',
        f"{header}\n2024,TIE,2,2,1,\n",
        f'{header}\n2024,TIE,2,2,"1\n',
        f"{header}",
        "\n\n",
        "ano;id_municipio\n2024;TIE\n",
    ]
    return [
        (f"odd+{index}%.csv", make_arrival_time(), body)
        for index, body in enumerate(bodies)
    ]


def _build_registry() -> list[tuple]:
    return [
        ("TIE", "Empate", "TIE", "Ilha", 3, 1.0, 50.0, math.nan),
        ("SAME", None, "TIE", "Ilha", 0, math.inf, None, 2.0),
        ("NEAR", None, None, "Deserto", -5, 1.0, 50.0, 2.0),
        ("", "Sem nome", "ZZ", None, None, None, None, None),
    ]


def _build_inventory() -> list[tuple]:
    snapshot_time = datetime(2026, 4, 1, tzinfo=UTC)
    hours = timedelta(hours=1)
    return [
        (
            "a.parquet",
            snapshot_time,
            "gold",
            "ranking_uf",
            256,
            snapshot_time - 24 * hours,
            0,
        ),
        (
            "b.parquet",
            snapshot_time,
            "gold",
            "evolucao_uf",
            973,
            snapshot_time - 24 * hours - timedelta(microseconds=1),
            20,
        ),
        (
            "c.parquet",
            snapshot_time,
            "gold",
            "painel_nacional",
            972,
            snapshot_time + hours,
            1,
        ),
        (
            "_SUCCESS",
            snapshot_time + 24 * hours,
            "gold",
            "ranking_uf",
            0,
            snapshot_time,
            None,
        ),
    ]


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> str:
    hot_key_rows = [
        result(
            "HOT",
            2024,
            f"{40 + index % 97 / 7:.2f}",
            2 + index % 4,
            media_portugues=index,
        )
        for index in range(500)
    ]
    extra_rows_by_table = {
        "indicador_municipio": to_string_rows(
            "indicador_municipio", _build_results() + hot_key_rows
        ),
        "indicador_uf": to_string_rows("indicador_uf", _build_results()),
        "meta_municipio": to_string_rows(
            "meta_municipio",
            [*_build_targets(), target("HOT", 2024, 50), target("HOT", 2024, 51)],
        ),
        "meta_uf": to_string_rows("meta_uf", _build_targets()),
        "meta_brasil": to_string_rows("meta_brasil", _build_targets()),
        "streaming_eventos": _build_events(),
        "event_files": _build_event_files(),
        "csv_deliveries": _build_deliveries(),
        "municipality_profile": _build_registry(),
        "lake_inventory": _build_inventory(),
    }
    for name, rows in extra_rows_by_table.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        extra_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row, strict=True)) for row in rows],
            table.schema,
        )
        pq.write_table(
            pa.concat_tables([table, extra_table]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
