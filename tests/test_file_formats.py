"""Test the CSV and JSON readers against Python reference parsers. All inputs, valid or corrupt, are synthetic."""

import csv
import json
import math
import random
import re
import time

import pytest

from goalmart.errors import TABLE_FAILURES
from goalmart.functions.parsing import MISSING_MARKERS
from goalmart.literacy import EVENT_RATE
from goalmart.operators.frames import create_small_df
from goalmart.quality.profiling import with_inferred_types
from goalmart.session import default_settings
from goalmart.sources import csv_lines
from goalmart.sources.csv_files import read_csv, write_csv
from goalmart.sources.deliveries import delivered_records, judge_deliveries
from goalmart.sources.event_files import (
    DECLARED_KEYS,
    extract_events,
    extract_json_keys,
    parse_files,
)
from goalmart.sources.inbox import FILE_SCHEMA
from tests.comparing import assert_rows
from tests.samples import (
    add_parquet_file,
    make_arrival_time,
    make_event_body,
    make_file_df,
    session_settings,
)


def _make_stored_files_df(spark, tmp_path, bodies, suffix):
    files = [
        (f"{index}{suffix}", make_arrival_time(), body)
        for index, body in enumerate(bodies)
    ]
    return spark.read.parquet(add_parquet_file(tmp_path / "files", files, FILE_SCHEMA))


def _parse_csv_reference(body: str) -> tuple[str, list[list[str]]]:
    """Parse a CSV body character by character and return its status and records."""
    records = []
    fields = []
    field = ""
    state = "start"
    text = body.removeprefix("﻿")
    for index, char in enumerate([*text, "\n"]):
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == "\n" and state == "start" and not fields:
            continue
        elif char in ",\n":
            fields = [*fields, field]
            field = ""
            state = "start"
            if char == "\n":
                records, fields = [*records, fields], []
        elif text[index : index + 2] != "\r\n":
            field, state = field + char, "plain"
    if state == "quoted":
        return "unclosed_quote", []
    if not records:
        return "empty", []
    return (
        ("long_record", [])
        if max(map(len, records)) > len(records[0])
        else ("ok", records)
    )


def test_random_deliveries_match_reference_parser(spark, tmp_path):
    rng = random.Random(1)
    tokens = [
        "a",
        "b",
        "NA",
        " ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "﻿",
        "é",
        "\\",
    ]
    headers = ["", "a,b,c,d\n", '﻿"b",x,a,b,,\r\n']
    bodies = [
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(14)))
        for _ in range(4000)
    ]
    files_df = _make_stored_files_df(spark, tmp_path, bodies, ".csv")

    expected_statuses, expected_records = [], []
    for index, body in enumerate(bodies):
        status, records = _parse_csv_reference(body)
        expected_statuses.append(
            (f"{index}.csv", status, len(records) - 1 if records else None)
        )
        for record_no, fields in enumerate(records[1:], 1):
            padded = [
                None if field in MISSING_MARKERS else field for field in fields
            ] + [None] * len(records[0])
            values = {name: padded[records[0].index(name)] for name in records[0]}
            expected_records.append(
                (
                    f"{index}.csv",
                    record_no,
                    values.pop("a", None),
                    values.pop("b", None),
                    values,
                )
            )
    assert_rows(
        judge_deliveries(files_df, ["a", "b"]).select(
            "file_name", "status", "registros"
        ),
        expected_statuses,
    )
    assert_rows(
        delivered_records(files_df, ["a", "b"]).drop("modified_at"), expected_records
    )


def test_very_long_fields_are_not_truncated(spark, tmp_path):
    long_text = 'a "long",\nremark ' * 50_000
    escaped = long_text.replace('"', '""')
    files_df = _make_stored_files_df(
        spark,
        tmp_path,
        [f'a\n"{escaped}"\n', json.dumps({"event_id": long_text})],
        ".csv",
    )
    assert (
        delivered_records(files_df.where("file_name = '0.csv'"), ["a"]).first().a
        == long_text
    )
    assert extract_events(parse_files(files_df)).first().event_id == long_text


def test_large_malformed_json_is_rejected_without_rescanning(spark, tmp_path):
    bodies = [
        '{"a": "' + '\\"' * 200_000,
        "{" + "1" * 400_000 + ": 1}",
        '{}, "cut',
        '"cut\\',
    ]
    start_time = time.monotonic()
    assert (
        extract_events(
            parse_files(_make_stored_files_df(spark, tmp_path, bodies, ".json"))
        ).count()
        == 0
    )
    assert time.monotonic() - start_time < 60


class _RawJsonNumber(str):
    """The original text of a JSON number literal."""


def _parse_strict_json(body: str) -> dict | None:
    try:
        value = json.loads(
            body,
            parse_int=_RawJsonNumber,
            parse_float=_RawJsonNumber,
            parse_constant=int,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _mutated_bodies() -> list[str]:
    rng = random.Random(2)
    seeds = [
        make_event_body(),
        '{"id_municipio":-0,"a":{"b":[1,2.50,{"b":1,"b":"\\"|"}]},"taxa_alfabetizacao_atualizada":1E2}',
        '{"id_municipio":"7|","id_municipio":123456789012345678901234567890,"":null,"t":true,"\\u00e7":"\\n"}',
        '{"taxa_alfabetizacao_atualizada":"7|"}',
        "{}",
    ]
    tokens = [
        *"{}[]\",:\\|'01.e-+ \n\t",
        "null",
        "NaN",
        ',{"end":null}',
        "]}",
        "/**/",
        "﻿",
        "\x00",
    ]
    bodies = list(seeds)
    for _ in range(6000):
        body = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset]
                + rng.choice(["", *tokens])
                + body[offset + rng.choice([0, 0, 1, 3]) :]
            )
        bodies.append(body)
    return [*bodies, '{},{"end":null}]}', "{1:2}", '{"a":{1:2}}', '"{}"', "null", "[]"]


def test_fuzzed_json_parsing_matches_standard_library(spark, tmp_path):
    bodies = _mutated_bodies()
    parsed_df = parse_files(_make_stored_files_df(spark, tmp_path, bodies, ".json"))
    json_types = {
        _RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        type(None): "null",
        dict: "object",
        list: "array",
    }

    events, keys = [], []
    for index, body in enumerate(bodies):
        if (payload := _parse_strict_json(body)) is None:
            continue
        raw_id = payload.get("id_municipio")
        rate = payload.get(EVENT_RATE)
        is_text = type(raw_id) is str or (
            type(raw_id) is _RawJsonNumber and re.fullmatch(r"-?\d+", raw_id)
        )
        is_number = type(rate) is _RawJsonNumber and math.isfinite(float(rate))
        extra_count = len(payload.keys() - DECLARED_KEYS)
        events.append(
            (
                f"{index}.json",
                str(raw_id) if is_text else None,
                float(rate) if is_number else None,
                extra_count,
            )
        )
        keys += [
            (f"{index}.json", key, json_types[type(value)])
            for key, value in payload.items()
        ]
    assert 1000 < len(events) < 5000
    assert_rows(
        extract_events(parsed_df).selectExpr(
            "file_name", "id_municipio", EVENT_RATE, "size(_extra)"
        ),
        events,
    )
    assert_rows(extract_json_keys(parsed_df).drop("modified_at"), keys)


def test_unknown_keys_keep_their_values(spark):
    nested = {"n": [1.5, "a|", None], 'q"|': {"7": "7"}}
    body = make_event_body(nested=nested, text="x|", number=3, flag=False, no=None)
    files_df = make_file_df(spark, [("a.json", make_arrival_time(), body)])
    extra = extract_events(parse_files(files_df)).first()["_extra"]
    assert json.loads(extra.pop("nested")) == nested
    assert extra == {"text": "x|", "number": "3", "flag": "false", "no": None}


@pytest.fixture(params=["128m", "3k"], ids=["whole files", "split files"])
def read(request, spark):
    """Yield a CSV reader that reads each file either in a single task or across many input splits."""
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
        yield lambda path: read_csv(spark, str(path))


def test_random_csv_sources_match_reference_parser(spark, tmp_path):
    rng, expected = random.Random(4), []
    tokens = [
        "a",
        "b",
        "NA",
        " ",
        ",",
        '"',
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\ufeff",
        "é",
        "\\",
    ]
    for index in range(150):
        body = rng.choice(["a,b,a,c\n", '\ufeff"a",b,a,c\r\n', "\n\r\na,b,a,c\n"])
        body += "".join(rng.choices(tokens, k=rng.randrange(30)))
        status, records = _parse_csv_reference(body)
        if status == "ok":
            (tmp_path / f"{index}.csv").write_bytes(body.encode())
            padded = (
                [None if field in MISSING_MARKERS else field for field in row]
                + [None] * 4
                for row in records
            )
            expected += [(a, b, c) for a, b, _, c, *_ in padded][1:]
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "24"}
    with session_settings(spark, small_split_conf), default_settings(
        spark, {"spark.sql.files.maxPartitionNum": "8"}
    ):
        assert_rows(read_csv(spark, str(tmp_path)), expected)
    assert_rows(read_csv(spark, str(tmp_path)), expected)


def test_csv_round_trip_preserves_text(spark, tmp_path, read):
    texts = [
        "001",
        " a ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "#c",
        "ação",
        "\0",
    ]
    rows = [(text, text) for text in (*texts, "x\ny", "x\r\ny", "x\ry", "\n", None)]
    write_csv(
        create_small_df(spark, [*rows, ("NA", "")], "a string, b string"),
        str(tmp_path / "out.csv"),
    )
    assert_rows(read(tmp_path / "out.csv"), [*rows, (None, None)])


@pytest.mark.parametrize("ending", ["\r\n", "\n"])
def test_multiline_records_are_parsed_across_split_boundaries(spark, tmp_path, ending):
    rng = random.Random(6)
    tokens = ["a", " ", ",", '"', "\n", "\n\n", "\r\n", "é" * 40]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in "ab")
        for _ in range(600)
    ]
    rows.append(("longer than a split\n" * 500, "end"))
    for name, file_rows in {"one.csv": rows[:300], "two.csv": rows[300:]}.items():
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator=ending).writerows([("a", "b"), *file_rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        assert (
            csv_lines.read_lines(spark, str(tmp_path))
            .select("split")
            .distinct()
            .count()
            > 15
        )
        assert_rows(read_csv(spark, str(tmp_path)), rows)
    assert_rows(read_csv(spark, str(tmp_path)), rows)


def test_literal_quotes_do_not_merge_records(tmp_path, read):
    (tmp_path / "inches.csv").write_text('a,b\n1,5"\n2,"x\ny"\n3,6"\n')
    assert_rows(
        read(tmp_path / "inches.csv"), [("1", '5"'), ("2", "x\ny"), ("3", '6"')]
    )


def test_malformed_quotes_do_not_silently_drop_records(tmp_path, read):
    (tmp_path / "after.csv").write_text('a,b\n"1"x,2\n3,4\n"5",6\n')
    assert_rows(read(tmp_path / "after.csv"), [("1x", "2"), ("3", "4"), ("5", "6")])

    for record in ('"1,2,3', '1,"2', '1,2,"3'):
        (tmp_path / "unclosed.csv").write_text(f"a,b,c\n{record}\n" + "3,4,5\n" * 1000)
        with pytest.raises(TABLE_FAILURES, match="unclosed quote"):
            read(tmp_path / "unclosed.csv").count()


def test_csv_round_trip_preserves_random_text(spark, tmp_path, read):
    rng = random.Random(9)
    tokens = [
        "a",
        " ",
        "\t",
        ",",
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        "\\",
        "#",
        "'",
        "é",
        "😀",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(6))) or None for _ in "abc")
        for _ in range(20_000)
    ]
    write_csv(
        create_small_df(spark, rows, "a string, b string, c string"),
        str(tmp_path / "out.csv"),
    )
    assert_rows(read(tmp_path / "out.csv"), rows)


def test_csv_source_rejects_mismatched_headers(tmp_path, read):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(TABLE_FAILURES, match="header"):
        read(tmp_path).collect()


def test_csv_source_pads_short_records_and_rejects_extra_fields(tmp_path, read):
    (tmp_path / "short.csv").write_bytes(b'\xef\xbb\xbfa,b.c\r\n"1,1"\r\n\r\n2,3\r\n')
    padded_df = read(tmp_path / "short.csv")
    assert padded_df.columns == ["a", "b.c"]
    assert_rows(padded_df, [("1,1", None), ("2", "3")])

    (tmp_path / "long.csv").write_text("a,b\n1,2\n1,2,3\n")
    with pytest.raises(TABLE_FAILURES, match="more fields than the header"):
        read(tmp_path / "long.csv").count()


def test_types_are_inferred_from_every_record(spark, tmp_path):
    (tmp_path / "new.csv").write_text("a,b,c,d\n1,1,1,NA\nNA,2.0,x,\n")
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path / "new.csv")))
    assert typed_df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert_rows(typed_df, [(1, 1.0, "1", None), (None, 2.0, "x", None)])
