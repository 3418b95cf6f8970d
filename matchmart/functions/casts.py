"""Lenient casts: bad input becomes NULL instead of failing the job (ANSI mode stays on)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

# Text accepted as a timestamp: a day, optionally followed by a time after a space or 'T'.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"


def to_whole_number(col: Column, source: DataType) -> Column:
    """bigint from integers, integer-valued decimals or text ('0042' -> 42, '7.0' -> 7).

    Fractional values, other text, NaN and values beyond the bigint range become NULL.
    Text goes through decimal(38,10) because a direct text-to-bigint cast rejects '7.0'.
    """
    if isinstance(source, IntegralType):
        return col.cast("bigint")
    if isinstance(source, (DoubleType, FloatType)):
        whole = F.when(~F.isnan(col) & (col == F.floor(col)), col)
        return whole.try_cast("bigint")
    dec = F.trim(col.cast("string")).try_cast("decimal(38,10)")
    return F.when(dec == F.floor(dec), dec).try_cast("bigint")


def to_number(col: Column, source: DataType) -> Column:
    """double from numbers or numeric text; other text and NaN become NULL."""
    if isinstance(source, StringType):
        value = F.trim(col).try_cast("double")
    else:
        value = col.cast("double")
    return F.when(~F.isnan(value), value)


def to_timestamp_text(col: Column, source: DataType) -> Column:
    """timestamp_ntz from 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ss'.

    Anything else (such as 'TBD' or an impossible day) becomes NULL. Timestamps pass.
    """
    if not isinstance(source, StringType):
        return col.try_cast("timestamp_ntz")
    text = F.trim(col)
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def cast_fails(col: Column, source: DataType, target: str) -> Column:
    """True when a non-NULL value cannot be represented exactly in ``target``.

    Exact means the value survives the round trip: an int cast must not overflow and
    a timestamp cast to date must have no time of day.
    """
    converted = col.try_cast(target)
    return col.isNotNull() & (converted.isNull() | (converted.cast(source) != col))


def whole_number_sql(ident: str, source: DataType) -> str:
    """SQL text of ``to_whole_number`` for a quoted column name."""
    if isinstance(source, IntegralType):
        return f"CAST({ident} AS BIGINT)"
    if isinstance(source, (DoubleType, FloatType)):
        return f"CASE WHEN NOT isnan({ident}) AND {ident} = floor({ident}) THEN try_cast({ident} AS BIGINT) END"
    dec = f"try_cast(trim(CAST({ident} AS STRING)) AS DECIMAL(38,10))"
    return f"CASE WHEN {dec} = floor({dec}) THEN try_cast({dec} AS BIGINT) END"


def timestamp_text_sql(ident: str, source: DataType) -> str:
    """SQL text of ``to_timestamp_text`` for a quoted column name."""
    from matchmart.functions.text import sql_string
    if not isinstance(source, StringType):
        return f"try_cast({ident} AS TIMESTAMP_NTZ)"
    return (f"CASE WHEN trim({ident}) RLIKE {sql_string(TIMESTAMP_TEXT)} "
            f"THEN try_cast(trim({ident}) AS TIMESTAMP_NTZ) END")
