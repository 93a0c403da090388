"""Quoting and normalization of column names and text. Normalized names and keys are locale-independent."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNSAFE_CHAR_PATTERN = "[^a-z0-9]"

# The only two non-ASCII uppercase letters whose lowercase form contains an ASCII letter.
_DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
_KELVIN = "\N{KELVIN SIGN}"

# Other uppercase letters with special lowercasing rules in Turkish, Azerbaijani or Lithuanian locales.
_LOCALE_SENSITIVE = "IJÌÍĨĮ"


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def normalize_name(header: str, position: int) -> str:
    """Convert a raw header to a column name: ``Task Type`` becomes ``task_type``, an unnamed 18th column ``_c17``."""
    return re.sub(_UNSAFE_CHAR_PATTERN, "_", header.lower()) or f"_c{position}"


def normalize_name_expr(header: Column | str) -> Column:
    """Apply the :func:`normalize_name` rules to headers stored in a column. Empty headers stay empty."""
    return F.regexp_replace(_lower_to_ascii(header), _UNSAFE_CHAR_PATTERN, "_")


def to_lower_alphanumeric(text: Column | str) -> Column:
    """Lowercase text and keep only a-z and 0-9: ``Drug Abuse`` becomes ``drugabuse``."""
    return F.regexp_replace(_lower_to_ascii(text), _UNSAFE_CHAR_PATTERN, "")


def normalize_match_key(text: Column | str) -> Column:
    """Build a match key by lowercasing text and removing spaces, tabs and line breaks."""
    return F.regexp_replace(
        F.lower(_lowercase_chars(text, _LOCALE_SENSITIVE)), r"[ \t\r\n]", ""
    )


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase text for display, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def _lower_to_ascii(text: Column | str) -> Column:
    return _lowercase_chars(text, string.ascii_uppercase + _KELVIN)


def _lowercase_chars(text: Column | str, upper_chars: str) -> Column:
    return F.replace(
        F.translate(text, upper_chars, upper_chars.lower()),
        F.lit(_DOTTED_I),
        F.lit(_DOTTED_I.lower()),
    )
