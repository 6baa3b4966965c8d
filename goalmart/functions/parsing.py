"""Strict parsers for numbers, timestamps and names in string columns. Invalid input yields null."""

import math
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)"

# The first alternative is a fast path for the most common format.
_NUMBER = rf"\A(?:\d++\.\d++| *+[+-]?{_MANTISSA}{_EXPONENT}? *+)\z"
_INTEGER = r"\A *+[+-]?\d++ *+\z"
_PLAIN_WHOLE_NUMBER = r"\A *+[+-]?\d++(?:\.0*+)? *+\z"
_ZERO = rf"\A *+[+-]?(?:0++\.?0*+|\.0++){_EXPONENT}? *+\z"
# A BIGINT has at most 19 significant digits, which a DECIMAL represents exactly wherever the decimal point falls.
_SCIENTIFIC_NOTATION = rf"\A *+[+-]?(?=[0.]*+(?:\.?\d){{0,19}}+[0.]*+[eE]){_MANTISSA}[eE][+-]?0*\d{{1,4}} *+\z"
_ISO_TIMESTAMP = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def without_marker(text: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return F.when(~text.isin(list(markers)), text)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null. Modulo infinity preserves finite values and turns the rest into NaN."""
    return F.nanvl(value % math.inf, F.lit(None))


def number(text: Column) -> Column:
    """Parse a finite double. Unlike a cast, this rejects `NaN`, `inf`, `1d` and hexadecimal forms."""
    return finite_or_null(F.when(text.rlike(_NUMBER), text).try_cast("double"))


def plain_integer(text: Column) -> Column:
    """Parse a BIGINT from digits with an optional sign."""
    return F.when(text.rlike(_INTEGER), text).try_cast("bigint")


def whole_number(text: Column) -> Column:
    """Parse a BIGINT in any notation without precision loss: `2024.0` and `2.024e3` give 2024, `2024.5` gives null."""
    decimal_text = text.try_cast("decimal(38, 19)").cast("string")
    return (
        F.when(text.rlike(_PLAIN_WHOLE_NUMBER), F.substring_index(text, ".", 1))
        .when(text.rlike(_ZERO), "0")
        .when(
            text.rlike(_SCIENTIFIC_NOTATION),
            F.regexp_extract(decimal_text, r"\A(-?[1-9]\d*+)\.0++\z", 1),
        )
        .try_cast("bigint")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. Requires a date, a time with seconds, and `Z` or an offset."""
    return F.when(text.rlike(_ISO_TIMESTAMP), text).try_cast("timestamp")


def _build_accent_folding_map() -> dict[str, str]:
    """Map each Latin letter to its unaccented lowercase form."""
    base_letters = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(0x1F00)
    }
    return {
        letter: base.lower()
        for letter, base in base_letters.items()
        if base.isascii() and base.isalpha()
    }


def standardize_spelling(text: Column, canonical_names: Sequence[str]) -> Column:
    """Return the canonical name that matches the text, ignoring case, accents and surrounding spaces."""
    folding_map = _build_accent_folding_map()
    normalized = F.translate(
        F.regexp_replace(F.trim(text), r"\p{M}", ""),
        "".join(folding_map),
        "".join(folding_map.values()),
    )
    translation_table = str.maketrans(folding_map)
    lookup = F.create_map(
        *(
            F.lit(arg)
            for name in canonical_names
            for arg in (name.translate(translation_table), name)
        )
    )
    return F.when(text.isin(*canonical_names), text).otherwise(
        F.try_element_at(lookup, normalized)
    )
