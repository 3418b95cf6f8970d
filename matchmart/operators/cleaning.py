"""Cleaning operators: names, empty rows, text tokens, key and date typing, profiles.

Every operator is one projection or one filter over the input, so a whole cleaning
chain compiles into a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, TimestampNTZType

from matchmart.functions import casts, names, text
from matchmart.sources.raw import SOURCE_FILE, SOURCE_ROW

_POSITION = (SOURCE_FILE, SOURCE_ROW)


def data_columns(df: DataFrame) -> list[str]:
    """Columns that hold table data (storage-position columns excluded)."""
    return [c for c in df.columns if c not in _POSITION]


def _q(name: str) -> Column:
    return F.col(text.sql_ident(name))


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


# ---------------------------------------------------------------- names

def snake_case_columns(df: DataFrame, table: str = "") -> DataFrame:
    """Rename every column to snake_case; raises when two columns would collide.

    Columns whose name does not change are passed through without an alias, which
    keeps Catalyst's constraint propagation linear on wide tables.
    """
    mapping = dict(names.snake_case_mapping(data_columns(df), table))
    return df.selectExpr(*[
        f"{text.sql_ident(c)} AS {text.sql_ident(mapping[c])}" if mapping.get(c, c) != c
        else text.sql_ident(c) for c in df.columns])


def canonicalize_id_names(df: DataFrame, table: str) -> DataFrame:
    """Rename key columns to the shared names player_id, team_id and game_id."""
    renames = {c: names.canonical_key_name(c, table) for c in data_columns(df)}
    renames = {old: new for old, new in renames.items() if old != new}
    return df.withColumnsRenamed(renames) if renames else df


# ---------------------------------------------------------------- rows and values

def is_missing(col: Column, dtype) -> Column:
    """NULL, or NaN for floating-point columns."""
    if isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def has_value(df: DataFrame) -> Column:
    """True when a row holds at least one non-missing value (NaN counts as missing).

    A ``coalesce`` over per-column markers stops at the first present value, so a
    typical row costs one check; it is also one expression rather than a long boolean
    chain, which the optimizer would expand into normal forms that grow
    exponentially with the column count.
    """
    types = _types(df)
    marks = []
    for c in data_columns(df):
        ident = text.sql_ident(c)
        missing = f"{ident} IS NULL"
        if isinstance(types[c], (DoubleType, FloatType)):
            missing = f"({ident} IS NULL OR isnan({ident}))"
        marks.append(f"CASE WHEN NOT {missing} THEN 1 END")
    return F.expr(f"coalesce({', '.join(marks)}) IS NOT NULL") if marks else F.lit(False)


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every value is NULL (NaN counts as NULL); blank text is a value."""
    return df.filter(has_value(df))


def restrict_columns(df: DataFrame, columns: list[str], keep_unfilled: bool = True) -> DataFrame:
    """``columns`` (and the storage position) of the rows that hold any value.

    The rows with a value in ``columns`` come from a scan of those alone. Rows that only hold
    values elsewhere come from a second scan, whose filter on NULL columns is pushed down,
    so it skips all stored blocks without such rows; ``keep_unfilled=False`` leaves them out.
    """
    kept = df.select(*[_q(c) for c in columns], *[c for c in df.columns if c in _POSITION])
    filled = kept.filter(has_value(kept))
    if not keep_unfilled:
        return filled
    types = _types(df)
    unfilled = df.filter(~has_value(kept))
    for c in columns:
        if not isinstance(types[c], (DoubleType, FloatType)):
            unfilled = unfilled.filter(_q(c).isNull())
    return filled.unionByName(unfilled.filter(has_value(df)).select(*[_q(c) for c in kept.columns]))


def normalize_null_tokens(df: DataFrame, tokens=text.NULL_TOKENS) -> DataFrame:
    """Trim every string column and turn missing-value tokens into NULL."""
    types = _types(df)
    return df.select([
        F.expr(text.clean_text_sql(c, tokens)).alias(c) if isinstance(types[c], StringType)
        and c not in _POSITION else _q(c)
        for c in df.columns])


def coerce_id_columns(df: DataFrame, is_id=names.id_like) -> DataFrame:
    """Every column whose name contains 'id' becomes a nullable bigint."""
    types = _types(df)
    return df.select([
        casts.to_whole_number(_q(c), types[c]).alias(c)
        if c not in _POSITION and is_id(c) and not isinstance(types[c], LongType) else _q(c)
        for c in df.columns])


def coerce_date_columns(df: DataFrame, is_date=names.date_like) -> DataFrame:
    """Columns named like dates (and not like ids) become timestamp_ntz."""
    types = _types(df)
    return df.select([
        casts.to_timestamp_text(_q(c), types[c]).alias(c)
        if c not in _POSITION and is_date(c) and not isinstance(types[c], TimestampNTZType)
        else _q(c) for c in df.columns])


def clean_table(df: DataFrame, table: str = "", drop_empty: bool = True) -> DataFrame:
    """snake_case names, drop all-NULL rows, trim and null text tokens, type ids and dates.

    The token, id and date steps are fused into one projection after the row filter.
    Nothing is deduplicated: repeated rows stay repeated. Not idempotent in general,
    since a row whose text was only tokens becomes all NULL after one pass. Callers that
    have dropped empty rows already pass ``drop_empty=False``.
    """
    out = snake_case_columns(df, table)
    if drop_empty:
        out = drop_empty_rows(out)
    types = _types(out)
    exprs = []
    for c in out.columns:
        ident, dtype = text.sql_ident(c), types[c]
        if c in _POSITION:
            exprs.append(ident)
            continue
        expr = None
        if isinstance(dtype, StringType):
            expr = text.clean_text_sql(c)
        if names.id_like(c):
            if not isinstance(dtype, LongType):
                expr = casts.whole_number_sql(f"({expr})" if expr else ident, dtype)
        elif names.date_like(c) and not isinstance(dtype, TimestampNTZType):
            expr = casts.timestamp_text_sql(f"({expr})" if expr else ident, dtype)
        exprs.append(f"{expr} AS {ident}" if expr else ident)
    # One SQL projection: parsed by Spark in a single call however wide the table is.
    return out.selectExpr(*exprs)


# ---------------------------------------------------------------- player profiles

HEIGHT_PARTS = r"^(\d+)[-,](\d+)$"


def height_in_inches(height: Column) -> Column:
    """Inches of a height in feet and inches, such as '6-10' or '6,10'; NULL for other text."""
    feet, inches = (F.regexp_extract(height, HEIGHT_PARTS, i).try_cast("int") for i in (1, 2))
    return F.when(height.rlike(HEIGHT_PARTS), feet * 12 + inches)


def normalize_player_info(df: DataFrame, weight_limit: float = 500.0, weight_divisor: float = 10.0,
                          add_height_inches: bool = True) -> DataFrame:
    """Fix player profiles after cleaning.

    Keys are renamed to the shared names; height '6-10' becomes '6,10' (NULL stays
    NULL) with ``height_inches`` alongside; weight becomes a number and values above
    ``weight_limit`` are divided once by ``weight_divisor``; season_exp becomes a whole
    number with 'R', NULL and other text as 0. Each fix applies only when its column
    exists. Not idempotent: a second pass divides a weight of 9000 again.
    """
    out = canonicalize_id_names(df, "common_player_info")
    types = _types(out)
    fixes: dict[str, Column] = {}
    if "height" in types:
        raw = F.col("height").cast("string")
        fixes["height"] = F.translate(raw, "-", ",")
        if add_height_inches:
            fixes["height_inches"] = height_in_inches(raw)
    if "weight" in types:
        w = casts.to_number(F.col("weight"), types["weight"])
        fixes["weight"] = F.when(w > weight_limit, w / weight_divisor).otherwise(w)
    if "season_exp" in types:
        fixes["season_exp"] = F.coalesce(
            casts.to_whole_number(F.col("season_exp"), types["season_exp"]), F.lit(0).cast("bigint"))
    return out.withColumns(fixes) if fixes else out


# ---------------------------------------------------------------- best-effort casts

def cast_best_effort(df: DataFrame, targets: dict[str, str], table: str = ""):
    """Cast each column in ``targets`` only when every non-NULL value converts exactly.

    Returns (cast DataFrame, report DataFrame with table, column, target_type,
    failures, applied). One aggregate pass counts the failures of all columns; the
    counts come back to the driver as a single row so the plan can be chosen.
    """
    types = _types(df)
    present = [c for c in targets if c in types]
    spark = df.sparkSession
    if not present:
        empty = spark.createDataFrame([], "table string, column string, target_type string, "
                                          "failures bigint, applied boolean")
        return df, empty
    counts = df.agg(*[F.count_if(casts.cast_fails(_q(c), types[c], targets[c])).alias(c)
                      for c in present]).first()
    applied = {c: counts[c] == 0 for c in present}
    rows = [(table, c, targets[c], int(counts[c]), applied[c]) for c in present]
    report = spark.createDataFrame(rows, "table string, column string, target_type string, "
                                         "failures bigint, applied boolean")
    out = df.select([_q(c).cast(targets[c]).alias(c) if applied.get(c) else _q(c)
                     for c in df.columns])
    return out, report


# ---------------------------------------------------------------- reports over raw tables

def snake_case_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, clean_name) for every raw column; raises on a collision."""
    rows = [(t, raw, clean) for t, df in tables.items()
            for raw, clean in names.snake_case_mapping(data_columns(df), t)]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table string, column string, clean_name string")


def canonical_names_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, new_name) for each key column the shared naming renames."""
    rows = []
    for t, df in tables.items():
        for raw, clean in names.snake_case_mapping(data_columns(df), t):
            new = names.canonical_key_name(clean, t)
            if new != clean:
                rows.append((t, clean, new))
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(rows, "table string, column string, new_name string")


def empty_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows_before, rows_after): one aggregate pass per table."""
    parts = [df.agg(F.lit(t).alias("table"), F.count(F.lit(1)).alias("rows_before"),
                    F.count_if(has_value(df)).alias("rows_after"))
             for t, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _before_typing(df: DataFrame, table: str) -> DataFrame:
    return normalize_null_tokens(drop_empty_rows(snake_case_columns(df, table)))


def id_coercion_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, non_null_before, non_null_after) for every id-like column."""
    parts = []
    for t, raw in tables.items():
        df = _before_typing(raw, t)
        types = _types(df)
        cols = [c for c in data_columns(df) if names.id_like(c)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            aggs += [F.count(_q(c)).alias(f"b_{c}"),
                     F.count(casts.to_whole_number(_q(c), types[c])).alias(f"a_{c}")]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"),
                     F.col(f"b_{c}").alias("non_null_before"),
                     F.col(f"a_{c}").alias("non_null_after")) for c in cols]))))
    return reduce(DataFrame.unionByName, parts)


def date_coercion_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, column, parsed, failed) for every date-like column."""
    parts = []
    for t, raw in tables.items():
        df = _before_typing(raw, t)
        types = _types(df)
        cols = [c for c in data_columns(df) if names.date_like(c)]
        if not cols:
            continue
        aggs = []
        for c in cols:
            parsed = casts.to_timestamp_text(_q(c), types[c])
            aggs += [F.count(parsed).alias(f"p_{c}"),
                     F.count_if(_q(c).isNotNull() & parsed.isNull()).alias(f"f_{c}")]
        wide = df.agg(*aggs)
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"),
                     F.col(f"p_{c}").alias("parsed"), F.col(f"f_{c}").alias("failed"))
            for c in cols]))))
    spark = next(iter(tables.values())).sparkSession
    if not parts:
        return spark.createDataFrame([], "table string, column string, parsed bigint, failed bigint")
    return reduce(DataFrame.unionByName, parts)
