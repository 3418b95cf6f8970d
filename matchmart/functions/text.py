"""Text expressions: Unicode-aware trimming and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that means "no value" after trimming; matched case-sensitively.
NULL_TOKENS = ("", "None", "NULL", "nan", "NaN")

# Every white-space character (spaces, tabs, line breaks, Unicode spaces), by the
# Unicode White_Space rule as Python's str.isspace applies it.
WHITESPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; inner runs stay.

    ``btrim`` with an explicit character set runs natively on UTF-8 bytes, far
    cheaper than a Unicode-aware regular expression on every value.
    """
    return F.btrim(col, F.lit(WHITESPACE))


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """NULL when the value is one of ``tokens``, else the value."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def clean_text(col: Column, tokens=NULL_TOKENS) -> Column:
    """Trim, then blank missing-value tokens."""
    return null_if_token(strip_text(col), tokens)


def nan_to_null(col: Column) -> Column:
    """NaN in a double column becomes NULL, so comparisons and means skip it."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def first_number(col: Column) -> Column:
    """First run of digits, with an optional decimal part, as a double (NULL when none)."""
    found = F.regexp_extract(col, r"(\d+(?:\.\d+)?)", 1)
    return F.when(found == "", F.lit(None).cast("double")).otherwise(found.cast("double"))


def sql_ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A SQL string literal; every character outside printable ASCII is a \\u escape."""
    out = []
    for ch in value:
        if ch in "'\\" or not (32 <= ord(ch) < 127):
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def clean_text_sql(name: str, tokens=NULL_TOKENS) -> str:
    """SQL text of ``clean_text`` for one column: built as one expression, parsed once."""
    trimmed = f"btrim({sql_ident(name)}, {sql_string(WHITESPACE)})"
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {trimmed} IN ({listed}) THEN NULL ELSE {trimmed} END"
