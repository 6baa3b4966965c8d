"""Parse a single JSON object with an unknown schema while preserving its value types.

In a map of strings, `"7"` and `7` are indistinguishable, so each string and number is *tagged* before
calling `from_json`: the string `"abc"` becomes `"|abc"`, and the number `7.50` becomes `"7.50|"`.
The first character of a value then identifies its type, and numbers keep their original format. VARIANT
also preserves types, but it rejects duplicate keys, reformats numbers and ignores trailing content.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from goalmart.functions.columns import first_match
from goalmart.functions.parsing import finite_or_null

_TAG = "|"
_QUOTED_CONTENT = r'(?s:[^"\\]++|\\.)*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

# A number in key position is not tagged, so it remains a syntax error. An unterminated string matches to
# the end of the input and no number match starts inside another, which keeps matching linear.
_SCALAR = rf'"({_QUOTED_CONTENT})(?:"|\\?\z)|(?<![0-9])({_NUMBER})(?!\s*+:)'
_TAGGED_SCALAR = rf'(")\|({_QUOTED_CONTENT}")|"([^"|]++)\|"'
_TAGGED_INTEGER = r"\A-?[0-9]++\|\z"

# Parser limits on nesting depth (minus the two wrapper levels added by `parse_document`) and key length.
_DEEPEST, _LONGEST_KEY = 998, 50_000

_DOCUMENT_SCHEMA = "items array<map<string, string>>, damaged string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_document(body: Column) -> Column:
    """Parse JSON text for `extract_single_object`. Parsing is expensive, so store the result in a column first."""
    tagged_body = F.regexp_replace(body, _SCALAR, f'"$2{_TAG}$1"')
    # `from_json` ignores content after the first value, so append a sentinel object to detect it.
    # The input cannot forge the sentinel because its key is the only untagged one.
    return F.from_json(
        F.concat(F.lit('{"items":['), tagged_body, F.lit(',{"end":null}]}')),
        _DOCUMENT_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def extract_single_object(document: Column) -> Column:
    """Return a map of tagged keys and values if the input was exactly one valid JSON object, otherwise null.

    Duplicate keys keep their last value.
    """
    members = F.get(document["items"], 0)
    sentinel = F.get(document["items"], 1)
    keys = F.map_keys(members)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.when(
        has_duplicate_keys,
        F.map_from_entries(F.filter(F.map_entries(members), is_last_occurrence)),
    ).otherwise(members)
    return F.when(
        document["damaged"].isNull() & F.map_contains_key(sentinel, "end"), deduplicated
    )


def exceeds_parser_limits(body: Column) -> Column:
    """Check whether JSON text exceeds Spark's key length or nesting depth limit and so cannot be validated."""
    without_strings = F.regexp_replace(body, rf'"{_QUOTED_CONTENT}(?:"|\\?\z)', "")
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth > _DEEPEST, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    strings = F.regexp_extract_all(
        body, F.lit(rf'"{_QUOTED_CONTENT}(?:"\s*+:?|\\?\z)'), 0
    )
    has_long_key = F.exists(
        strings, lambda text: text.endswith(":") & (F.length(text) > _LONGEST_KEY)
    )
    return has_long_key | (F.aggregate(brackets, F.lit(0), update_depth) > _DEEPEST)


def get_member(members: Column, key: str) -> Column:
    """Return the tagged value for `key`."""
    return F.try_element_at(members, F.lit(_TAG + key))


def untag_string(tagged_string: Column) -> Column:
    """Strip the tag from a key or string value."""
    return F.substr(tagged_string, F.lit(2))


def _untag_number(tagged_number: Column) -> Column:
    return F.substring_index(tagged_number, _TAG, 1)


def value_type(tagged: Column) -> Column:
    return first_match(
        {
            "null": tagged.isNull(),
            "string": tagged.startswith(_TAG),
            "number": tagged.endswith(_TAG),
            "object": tagged.startswith("{"),
            "array": tagged.startswith("["),
        },
        otherwise="boolean",
    )


def text_value(tagged: Column) -> Column:
    """Return a string's value or an integer's original text, or null for any other type."""
    return F.when(tagged.startswith(_TAG), untag_string(tagged)).when(
        tagged.rlike(_TAGGED_INTEGER), _untag_number(tagged)
    )


def number_value(tagged: Column) -> Column:
    """Return a JSON number as a finite double, or null for any other type."""
    return finite_or_null(
        F.when(
            tagged.endswith(_TAG) & ~tagged.startswith(_TAG), _untag_number(tagged)
        ).try_cast("double")
    )


def any_value(tagged: Column) -> Column:
    """Return a string's value, or the JSON text of any other value."""
    return (
        F.when(tagged.startswith(_TAG), untag_string(tagged))
        .when(tagged.endswith(_TAG), _untag_number(tagged))
        .otherwise(F.regexp_replace(tagged, _TAGGED_SCALAR, "$1$2$3"))
    )
