"""Detect and redact personal data (PII) and the terms that can re-identify it, using only DataFrame functions.

Regexes detect the protected *entities*: e-mail addresses, IP addresses, card numbers and phone numbers. Masking
an entity is not enough if the text retains a term that only ever co-occurs with it. Following Sanchez and Batet
("C-sanitized: a privacy model for document redaction and sanitization", 2016), the *disclosure* of an entity by
a term is their pointwise mutual information divided by the entity's information content,

    log(P(entity | term) / P(entity)) / log(1 / P(entity)),

with probabilities estimated over all documents. At 0 the term reveals nothing; at 1 it fully identifies the entity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmart.functions.columns import first_match, record
from goalmart.llm.spans import (
    trim_overlaps,
    let,
    find_match_spans,
    empty_spans,
    replace_spans,
)
from goalmart.llm.tables import LookupTable, with_struct_fields
from goalmart.llm.texts import digest_of, text_or_empty
from goalmart.scratch import Workspace, workspace

# Patterns by entity kind, in tie-breaking order. The possessive quantifiers and lookbehinds do not affect the matches:
# they prevent quadratic backtracking and stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{M}\p{N}]+"

_MATCHES_SCHEMA = "array<struct<start: int, end: int, value: string>>"
_FINDINGS_SCHEMA = "array<struct<start: int, precedence: int, end: int, kind: string, replacement: string>>"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    addends = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(addends, F.lit(0), lambda acc, addend: acc + addend) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    match kind:
        case "ip":
            return F.forall(
                F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
            )
        case "card":
            return F.length(_extract_digits(value)).between(14, 19) & _passes_luhn(
                _extract_digits(value)
            )
        case "phone":
            return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def detect_entities(text: Column) -> Column:
    """Return the `start`, `end`, `kind` and `value` of all valid pattern matches, sorted by start and kind.

    Matches of the same kind are leftmost and non-overlapping. Invalid matches are dropped without rescanning.
    """

    def detect_kind(precedence: int, kind: str, prefilter: Column) -> Column:
        matches = F.when(prefilter, find_match_spans(text, PATTERNS[kind])).otherwise(
            empty_spans(_MATCHES_SCHEMA)
        )
        return F.transform(
            F.filter(matches, lambda match: _is_valid(kind, match.value)),
            lambda match: record(
                start=match.start,
                precedence=F.lit(precedence),
                end=match.end,
                kind=F.lit(kind),
                value=match.value,
            ),
        )

    def detect_all_kinds(has_digit: Column) -> Column:
        prefilters = {
            "email": text.contains("@"),
            "ip": has_digit,
            "card": has_digit,
            "phone": text.contains("+"),
        }
        return F.concat(
            *(
                detect_kind(precedence, kind, prefilters[kind])
                for precedence, kind in enumerate(PATTERNS)
            )
        )

    return F.sort_array(let(text.rlike("[0-9]"), detect_all_kinds))


def _find_recurring_subjects(
    texts: DataFrame, min_texts: int, work: Workspace
) -> DataFrame:
    """Return (`digest`, `subject`) pairs for recurring subjects, with each subject's document count as `subject_docs`.

    Entities that occur in exactly the same texts have the same disclosure scores, so they are grouped into one
    subject. This avoids a cross join of addresses and terms on directory pages with thousands of addresses.
    """
    entity_keys = F.transform(
        detect_entities(F.col("text")),
        lambda entity: F.concat_ws(":", entity.kind, F.lower(entity.value)),
    )
    text_entities = texts.select(
        "digest", F.explode(F.array_distinct(entity_keys)).alias("entity")
    )
    mentions = work.store(
        text_entities.groupBy("digest", "entity").agg(F.count("*").alias("copies")),
        "mentions",
    )
    recurring = (
        mentions.groupBy("entity")
        .agg(
            F.count("*").alias("texts"),
            F.sum("copies").alias("subject_docs"),
            F.bit_xor(F.xxhash64("digest")).alias("subject"),
        )
        .where(F.col("texts") >= min_texts)
    )
    recurring_mentions = LookupTable(recurring, ["entity"], "entities", work).join(
        mentions
    )
    return work.store(
        recurring_mentions.select("digest", "subject", "subject_docs").distinct(),
        "holders",
    )


def _find_term_occurrences(
    texts: DataFrame, text_subjects: DataFrame, work: Workspace
) -> DataFrame:
    """Return each non-entity `term` of the texts in `text_subjects`, with its spans (`places`) and the text's `copies`."""
    digest_lookup = LookupTable(
        text_subjects.select("digest").distinct(), ["digest"], "holder-digests", work
    )
    distinct_texts = (
        digest_lookup.join(texts)
        .groupBy("digest", "text")
        .agg(F.count("*").alias("copies"))
    )
    text = F.col("text")
    masked_text = replace_spans(
        text,
        trim_overlaps(detect_entities(text)),
        lambda span: F.repeat(F.lit(" "), span.end - span.start),
    )
    occurrences = distinct_texts.select(
        "digest",
        "copies",
        F.inline(let(masked_text, lambda masked: find_match_spans(masked, TERM))),
    )
    by_term = occurrences.groupBy("digest", "copies", F.lower("value").alias("term"))
    return work.store(
        by_term.agg(F.collect_list(F.struct("start", "end")).alias("places")),
        "term-uses",
    )


def find_disclosing_terms(
    docs: DataFrame, work: Workspace, text_col: str = "text", min_texts: int = 2
) -> DataFrame:
    """Return `digest`, `term`, `places` and maximum `disclosure` for terms that recur with an entity in their text.

    Any rare word trivially co-occurs only with the entities in its own text. To avoid such false positives, a term
    must co-occur with the entity in at least `min_texts` distinct texts, and the estimate is smoothed by assuming
    one extra document that contains the term without the entity.
    """
    texts = docs.select(text_or_empty(text_col).alias("text")).withColumn(
        "digest", digest_of(F.col("text"))
    )
    text_subjects = _find_recurring_subjects(texts, min_texts, work)
    cooccurrences = _find_term_occurrences(texts, text_subjects, work).join(
        text_subjects, "digest"
    )
    pair_counts = work.store(
        cooccurrences.groupBy("subject", "subject_docs", "term")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("shared_docs"))
        .where(F.col("texts") >= min_texts),
        "co-occurrences",
    )
    distinct_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM), 0)
    )
    term_counts = (
        texts.select(F.explode(distinct_terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )
    doc_frequencies = term_counts.join(pair_counts.select("term").distinct(), "term")

    prior = F.col("subject_docs") / max(docs.count(), 1)
    posterior = F.least(F.col("shared_docs"), F.col("term_docs")) / (
        F.col("term_docs") + 1
    )
    disclosure = F.try_divide(F.log(posterior / prior), -F.log(prior)).alias(
        "disclosure"
    )
    scores = (
        LookupTable(doc_frequencies, ["term"], "term-frequencies", work)
        .join(pair_counts)
        .select("subject", "term", disclosure)
    )
    scored_terms = LookupTable(scores, ["subject", "term"], "disclosures", work).join(
        cooccurrences
    )
    return scored_terms.groupBy("digest", "term", "places").agg(
        F.max("disclosure").alias("disclosure")
    )


def _term_findings(
    terms: DataFrame, generalise_threshold: float, remove_threshold: float
) -> DataFrame:
    placeholder_rules = {
        "[number]": F.col("term").rlike(r"^\p{N}+$"),
        "[code]": F.col("term").rlike(r"\p{N}"),
    }
    placeholder = first_match(placeholder_rules, otherwise="[term]")
    finding = record(
        start=F.col("start"),
        precedence=F.lit(len(PATTERNS)),
        end=F.col("end"),
        kind=F.lit("term"),
        replacement=F.when(F.col("disclosure") >= remove_threshold, "").otherwise(
            placeholder
        ),
    )
    term_spans = terms.where(F.col("disclosure") >= generalise_threshold).select(
        "*", F.inline("places")
    )
    return term_spans.groupBy("digest").agg(F.collect_list(finding).alias("findings"))


def sanitise(
    docs: DataFrame,
    text_col: str = "text",
    generalise_threshold: float = 0.9,
    remove_threshold: float = 0.98,
    min_texts: int = 2,
) -> DataFrame:
    """Redact personal data, adding `findings` and `sanitised_text` columns.

    Each finding has `start` and `end` offsets in code points, a `kind` and a `replacement`. Entities are masked
    with their kind. In texts that contain an entity, a term is replaced with a placeholder if its disclosure reaches
    `generalise_threshold`, and removed if it also reaches `remove_threshold`. Texts without entities are unchanged.

    Null text is treated as empty, and identical texts get identical results. Preserves all rows and overwrites
    columns with these two names. Findings are sorted by start, then kind; where two overlap, the first takes
    precedence in the overlapping range.
    """
    with workspace(docs.sparkSession) as work:
        term_findings = _term_findings(
            find_disclosing_terms(docs, work, text_col, min_texts),
            generalise_threshold,
            remove_threshold,
        )
        findings_lookup = LookupTable(term_findings, ["digest"], "term-findings")

    def mask_entity(entity: Column) -> Column:
        return entity.dropFields("value").withField(
            "replacement", F.format_string("[%s]", entity.kind)
        )

    def build_result(findings: Column) -> Column:
        return record(
            findings=F.transform(
                findings, lambda finding: finding.dropFields("precedence")
            ),
            sanitised_text=replace_spans(
                text, trim_overlaps(findings), lambda finding: finding.replacement
            ),
        )

    text = text_or_empty(text_col)
    docs_with_findings = findings_lookup.attach(
        docs,
        [digest_of(text)],
        findings=F.coalesce("findings", empty_spans(_FINDINGS_SCHEMA)),
    )
    all_findings = F.sort_array(
        F.concat(F.transform(detect_entities(text), mask_entity), "findings")
    )
    return with_struct_fields(docs_with_findings, let(all_findings, build_result))
