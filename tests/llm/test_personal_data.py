"""All addresses, card numbers and phone numbers in these tests are synthetic."""

import hashlib
import math
import random
import re

import pyarrow.parquet as pq
import pytest

from goalmart.llm.personal_data import find_disclosing_terms, sanitise
from goalmart.llm.queries import personal_data_spans
from goalmart.scratch import workspace
from tests.llm.corpus import (
    assert_preserves_edge_case_rows,
    collect_by_doc_id,
    documents,
    nothing_broadcast,
    make_edge_case_documents,
    generate_prose,
)


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def by_brute_force(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def entities(findings) -> list[tuple[str, int, int]]:
    return [
        (finding.kind, finding.start, finding.end)
        for finding in findings
        if finding.kind != "term"
    ]


def test_entities_in_random_fragments_match_reference_rules(spark):
    fragments = [
        *"@@..  -+(_😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "1",
        "25",
        "256",
        "0000000000007",
        "1.2",
        "10.0.0.1",
    ]
    fragments += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "+30569309025904",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)]
    assert list(
        map(entities, collect_by_doc_id(sanitise(documents(spark, texts)), "findings"))
    ) == list(map(by_brute_force, texts))


def test_long_character_runs_and_many_entities_take_linear_time(spark):
    many_emails = " ".join(f"ü{i} user{i}@example.org" for i in range(30_000))
    texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "a@b" + ".c" * 100_000,
        "1 " * 200_000,
        many_emails,
        many_emails + "!",
    ]
    findings = collect_by_doc_id(sanitise(documents(spark, texts)), "findings")
    assert [len(entities(doc_findings)) for doc_findings in findings] == [
        0,
        0,
        1,
        0,
        30_000,
        30_000,
    ]


def make_corpus_with_identifying_name() -> list[str]:
    return [
        "﻿Write to Zoë Quill 😀 at zq@example.org about flat 4711",
        "ask the Quill family, flat 4711: ZQ@example.org",
        "onlyonce is near other@example.org",
        *(f"write to the flat {generate_prose(5, seed)}" for seed in range(400)),
    ]


def test_disclosure_is_mutual_information_over_information_content(spark):
    with workspace(spark) as scratch:
        terms_df = find_disclosing_terms(
            documents(spark, make_corpus_with_identifying_name()), scratch
        )
        actual = terms_df.select("term", "disclosure").collect()
    prior = 2 / 403
    posteriors = {"quill": 2 / 3, "4711": 2 / 3, "flat": 2 / 403}
    expected = {
        term: math.log(posterior / prior) / -math.log(prior)
        for term, posterior in posteriors.items()
    }
    assert dict(actual) == pytest.approx(expected)


def test_disclosing_terms_are_generalised_and_other_texts_unchanged(spark):
    texts = make_corpus_with_identifying_name()
    assert collect_by_doc_id(sanitise(documents(spark, texts)), "sanitised_text") == [
        "﻿Write to Zoë [term] 😀 at [email] about flat [number]",
        "ask the [term] family, flat [number]: [email]",
        "onlyonce is near [email]",
        *texts[3:],
    ]


def test_term_always_cooccurring_with_frequent_entity_is_removed_without_broadcast(
    spark,
):
    texts = [
        f"Quillcorp 10.0.0.1 note{i}" if i % 3 == 0 else f"note{i}" for i in range(9000)
    ]
    with nothing_broadcast(spark):
        actual = collect_by_doc_id(sanitise(documents(spark, texts)), "sanitised_text")
    assert actual == [text.replace("Quillcorp 10.0.0.1", " [ip]") for text in texts]


def test_overlapping_entities_are_all_found_and_masked_once(spark):
    [(findings, text)] = collect_by_doc_id(
        sanitise(documents(spark, ["a +30569309025904 b"])),
        "findings",
        "sanitised_text",
    )
    assert (entities(findings), text) == (
        [("phone", 2, 17), ("card", 3, 17)],
        "a [phone] b",
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = assert_preserves_edge_case_rows(
        sanitise(make_edge_case_documents(spark)), "findings", "sanitised_text"
    )
    assert all(
        row.findings == [] and row.sanitised_text == (row.text or "") for row in rows
    )


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_report_matches_brute_force_without_python_udfs(spark, medium_tables):
    texts = (
        pq.read_table(f"{medium_tables}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    report_df = personal_data_spans(spark, medium_tables)
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_doc_id(report_df, *report_df.columns[1:]), strict=True
    ):
        expected = [
            f"{kind}:{start}:{end}" for kind, start, end in by_brute_force(text)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("term")
        ] == expected
        assert expected or not spans
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )
