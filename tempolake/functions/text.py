"""String helpers for normalizing town names, trimming text and splitting semicolon-delimited lines."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    translate,
    upper,
    when,
)

# All Latin-1 whitespace characters, for use inside a regex character class.
WHITE_SPACE = r"\s\x1c-\x1f\x85\xa0"

_LATIN1_ACCENTED = "".join(
    c for c in map(chr, range(0xC0, 0x100)) if unicodedata.decomposition(c)
)
_LATIN1_PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in _LATIN1_ACCENTED)

# Matches one field, which may start with a quoted segment, and its trailing semicolon.
_FIELD_AND_SEPARATOR_PATTERN = r'\G((?:"(?:[^"]++|"")*+"?)?+[^;]*+);'
# Matches quoted text up to the next quote, following a field's opening quote or an escaped (doubled) quote.
_QUOTED_SEGMENT_PATTERN = r'(?:(?<![^\n])"|\G(?<=[^\n]""))([^"\n]*+)(?:"("?))?'


def normalize_town_name(town: Column | str = "municipio") -> Column:
    """Normalize a town name to the gold format: upper case, with spaces replaced by underscores."""
    return upper(replace(town, lit(" "), lit("_")))


def strip(text: Column, char_class: str = WHITE_SPACE) -> Column:
    """Trim characters in the regex character class `char_class` from both ends of `text`."""
    return regexp_replace(text, rf"^[{char_class}]+|[{char_class}]+\z", "")


def strip_latin1_accents(text: Column) -> Column:
    """Replace accented Latin-1 letters with their unaccented equivalents."""
    return translate(text, _LATIN1_ACCENTED, _LATIN1_PLAIN)


def _separators_to_newlines(line: Column) -> Column:
    return regexp_replace(line, _FIELD_AND_SEPARATOR_PATTERN, "$1\n")


def _count_occurrences(text: Column, character: str) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(character)))


def split_fields(line: Column) -> Column:
    """Split a line into a variable-length array of unquoted fields, preserving empty fields.

    `from_csv` needs the field count in advance and can't distinguish an empty field from a missing one.
    """
    unquoted = regexp_replace(
        _separators_to_newlines(line), _QUOTED_SEGMENT_PATTERN, "$1$2"
    )
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ";"))


def count_fields(line: Column) -> Column:
    """Return the size of `split_fields(line)` without building the array."""
    separator_count = when(
        line.contains('"'), _count_occurrences(_separators_to_newlines(line), "\n")
    )
    return separator_count.otherwise(_count_occurrences(line, ";")) + 1
