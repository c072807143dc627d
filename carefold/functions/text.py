"""Column expressions for encoding repair, string normalization and formatting."""

import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    create_map,
    decode,
    encode,
    format_string,
    lit,
    lower,
    regexp_replace,
    rtrim,
    translate,
    try_element_at,
    try_validate_utf8,
    when,
)

LATIN_1 = "ISO-8859-1"
_NON_LATIN_1_PATTERN = r"[^\x00-\xFF]"
# No character after the Letterlike Symbols block decomposes to an ASCII letter.
_LAST_DECOMPOSABLE = 0x214F


def decode_mixed(raw: Column) -> Column:
    """Decode bytes as UTF-8, falling back to Latin-1 if they are not valid UTF-8."""
    return coalesce(try_validate_utf8(raw.cast("string")), decode(raw, LATIN_1))


def ungarble(text: Column) -> Column:
    """Repair one layer of mojibake caused by decoding UTF-8 as Latin-1; other text is unchanged."""
    return when(text.rlike(_NON_LATIN_1_PATTERN), text).otherwise(
        decode_mixed(encode(text, LATIN_1))
    )


def has_text(text: Column) -> Column:
    """Return true unless the string is null, empty or only spaces."""
    return rtrim(text) != ""


def full_name(*parts: str) -> Column:
    """Concatenate name columns with spaces. Null parts keep their separator, and the result is never null."""
    return concat_ws(" ", *(coalesce(part, lit("")) for part in parts))


@cache
def _build_ascii_folding_map() -> dict[str, str]:
    """Map each non-ASCII character whose canonical decomposition starts with an ASCII letter to that letter."""
    characters = map(chr, range(0x80, _LAST_DECOMPOSABLE + 1))
    base_chars = {
        character: unicodedata.normalize("NFD", character)[0]
        for character in characters
    }
    return {
        character: base
        for character, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }


def fold_letters(text: Column) -> Column:
    """Normalize text to lowercase ASCII letters, stripping accents and dropping all other characters."""
    folding_map = _build_ascii_folding_map()
    unaccented = translate(text, "".join(folding_map), "".join(folding_map.values()))
    return lower(regexp_replace(unaccented, "[^A-Za-z]+", ""))


def code_to_label(
    code: Column, labels: Mapping[int, str] | Mapping[str, str]
) -> Column:
    """Map a code to its label; return null for unmapped codes."""
    return try_element_at(
        create_map(*(lit(x) for pair in labels.items() for x in pair)), code
    )


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(cond, label) for label, cond in conditions.items()),
        lit(None).cast("string")
    )


def plain_number(number: Column) -> Column:
    """Format a double with at most six decimal places, without scientific notation or trailing zeros."""
    fixed_point = coalesce(
        number.try_cast("decimal(38,6)").cast("string"),
        when(number.isNotNull(), format_string("%.6f", number)),
    )
    return regexp_replace(fixed_point, r"\.?0{1,6}$", "")
