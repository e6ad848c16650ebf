"""Column expressions for positional, whitespace-delimited text lines.

All rules here are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.

Line rules:

* whitespace is space, tab, LF, vertical tab, form feed and CR (Java's ``\\s``);
* a line is blank when every character is U+0020 or lower;
* fields are the pieces between runs of whitespace; a leading run makes
  field 0 empty and a trailing run adds no field;
* integer text is an optional sign and ASCII digits, within 32-bit range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six whitespace characters that separate fields: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Separators of the prefix reader: runs of spaces and tabs only.
SPACE_TAB_RUN = r"[ \t]+"

_NOT_BLANK_CHAR = r"[^\x00-\x20]"
_INTEGER_TEXT = r"^([+-]?[0-9]+)\z"


def is_blank(line: Column) -> Column:
    """True when every character of ``line`` is U+0020 or lower (empty included)."""
    return ~line.rlike(_NOT_BLANK_CHAR)


def _classes(separator: str) -> tuple[str, str]:
    """``(separator class, non-separator class)`` for a run pattern like ``[ \t]+``."""
    if not (separator.startswith("[") and separator.endswith("]+")):
        raise ValueError(f"separator must be a character class run such as '[ \\t]+', not {separator!r}")
    body = separator[1:-2]
    return f"[{body}]", f"[^{body}]"


def field_text(line: Column, index: int, separator: str = WHITESPACE_RUN) -> Column:
    """Field ``index`` of ``line`` as text, or null when the line has no such field.

    One anchored regular expression scans the line only up to the end of the
    field, so long trailing fields cost nothing. Field 0 is empty (null) when
    the line starts with a separator.
    """
    sep, non = _classes(separator)
    if index == 0:
        pattern = f"^({non}+)"
    else:
        pattern = f"^{non}*(?:{sep}+{non}+){{{index - 1}}}{sep}+({non}+)"
    return F.nullif(F.regexp_extract(line, pattern, 1), F.lit(""))


def field_int(line: Column, index: int, separator: str = WHITESPACE_RUN) -> Column:
    """Field ``index`` of ``line`` as INT when it is integer text, else null.

    The integer test is part of the same anchored expression as the field
    lookup, so each integer field costs one scan of a line prefix.
    """
    sep, non = _classes(separator)
    digits = "([+-]?[0-9]+)"
    if index == 0:
        pattern = f"^{digits}(?:{sep}|\\z)"
    else:
        pattern = f"^{non}*(?:{sep}+{non}+){{{index - 1}}}{sep}+{digits}(?:{sep}|\\z)"
    return F.regexp_extract(line, pattern, 1).try_cast("int")


def tokens(line: Column) -> Column:
    """Space-separated tokens of a line, as ``String.split(" ")`` gives them.

    An empty line gives one empty token. Otherwise trailing U+0020 spaces are
    dropped, a line that becomes empty gives no token, and the rest splits at
    every single space, so ``k`` adjacent spaces leave ``k - 1`` empty tokens.
    Tabs, no-break and thin spaces stay inside tokens.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " "))
    )
