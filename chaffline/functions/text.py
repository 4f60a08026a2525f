"""Column expressions for extracting fields, lengths and tokens from raw text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def first_field(line: Column | str, separator: str = TAB) -> Column:
    """Return the text before the first separator, or the whole line if there is no separator."""
    return F.substring_index(line, separator, 1)


def last_field(line: Column | str, separator: str = TAB) -> Column:
    """Return the last non-empty field, or an empty string. The separator must be one character."""
    return F.substring_index(F.rtrim(line, F.lit(separator)), separator, -1)


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units. Unlike in ``F.length``, a character above U+FFFF counts as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using an explicit Unicode collation, independent of the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(text: Column | str) -> Column:
    """Tokenize text for the classifier: lowercase it and split on each ASCII whitespace character.

    Punctuation is preserved. Leading and interior empty tokens are kept and trailing ones dropped,
    so whitespace-only text has no tokens, while an empty string has one empty token. Null input
    returns null. This matches MLlib's ``Tokenizer``, as a native expression that supports codegen.
    """
    # Splitting on a literal space is much faster than splitting on a character class.
    normalized = F.regexp_replace(lower_case(text), r"[\t-\r]", " ")
    is_blank = F.regexp_like(text, F.lit(r"\A\s++\z"))
    return F.when(is_blank, F.array().cast("array<string>")).otherwise(
        F.split(F.rtrim(normalized), " ")
    )
