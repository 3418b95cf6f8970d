"""Table profiling: shape, missing values, numeric summaries, histograms, years, keys, categories.

Each profile reads the table once. Per-column statistics are computed by one wide
aggregate (partial on every executor); profiles that need per-value work unpivot
the selected columns into (column, value) rows with ``inline`` and aggregate by
(column, value), which spreads a column over all tasks. Exact quartiles are narrowed
down by counts instead of collecting a column into one buffer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from matchmart.functions.text import sql_ident, sql_string
from matchmart.operators.cleaning import data_columns
from matchmart.operators.quality import dup_rows_null_equal
from matchmart.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (IntegerType, LongType, DoubleType)
QUARTILES = (0.25, 0.5, 0.75)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def numeric_columns(df: DataFrame) -> list[str]:
    cols = set(data_columns(df))
    return [f.name for f in df.schema.fields
            if f.name in cols and isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    cols = set(data_columns(df))
    return [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, StringType)]


def _dtype(df: DataFrame, c: str):
    cache = df.__dict__.setdefault("_profile_types", {f.name: f.dataType for f in df.schema.fields})
    return cache[c]


def _value_sql(df: DataFrame, c: str) -> str:
    """SQL text: a column as double with NaN as NULL."""
    v = f"CAST({sql_ident(c)} AS DOUBLE)"
    if isinstance(_dtype(df, c), (DoubleType, FloatType)):
        v = f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END"
    return v


def _value(df: DataFrame, c: str) -> Column:
    """A column as double with NaN as NULL."""
    return F.expr(_value_sql(df, c))


def _missing(df: DataFrame, c: str) -> Column:
    ident = sql_ident(c)
    if isinstance(_dtype(df, c), (DoubleType, FloatType)):
        return F.expr(f"({ident} IS NULL OR isnan({ident}))")
    return F.expr(f"{ident} IS NULL")


def long_values(df: DataFrame, table: str, cols: list[str], value_of) -> DataFrame:
    """Unpivot ``cols`` into (table, column, value) rows in one pass."""
    if not cols:
        return None
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                 value_of(c).alias("value")) for c in cols])))


def numeric_long_values(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
    """(table, column, value) rows of numeric columns as doubles, NaN as NULL."""
    return df.select(_inline_sql([{"table": sql_string(table), "column": sql_string(c),
                                   "value": _value_sql(df, c)} for c in cols]))


def _inline_sql(entries: list[dict[str, str]]) -> Column:
    """``inline(array(named_struct(...), ...))`` from SQL texts: one expression, parsed once."""
    structs = ", ".join("named_struct(" + ", ".join(f"{sql_string(k)}, {v}" for k, v in e.items())
                        + ")" for e in entries)
    return F.expr(f"inline(array({structs}))")


# ---------------------------------------------------------------- shape and NULLs

def profile_shape(df: DataFrame, table: str) -> DataFrame:
    """(table, rows, cols, type, n_columns) per column type present."""
    cols = data_columns(df)
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        if f.name in cols:
            counts[f.dataType.simpleString()] = counts.get(f.dataType.simpleString(), 0) + 1
    types = F.array(*[F.struct(F.lit(t).alias("type"), F.lit(n).alias("n_columns"))
                      for t, n in counts.items()])
    return (df.agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), "rows", F.lit(len(cols)).alias("cols"),
                    F.inline(types)))


def profile_nulls(df: DataFrame, table: str, k: int = 10) -> DataFrame:
    """The ``k`` columns with most NULL or NaN values: (table, rank, column, nulls, null_pct).

    One aggregate row holds every column's count; ranking sorts that row's array of
    (count, position) pairs, so no window or extra shuffle is needed.
    """
    cols = data_columns(df)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(_missing(df, c)).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[
        F.struct((-F.col(f"n{i}")).alias("neg"), F.lit(i).alias("pos"), F.lit(c).alias("column"),
                 F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])
    top = F.slice(F.array_sort(entries), 1, k)
    ranked = wide.select("_rows", F.posexplode(top).alias("idx", "e"))
    pct = F.bround(F.try_divide(F.col("e.nulls") * 100.0, F.col("_rows").cast("double")), 1)
    return ranked.select(F.lit(table).alias("table"), (F.col("idx") + 1).cast("int").alias("rank"),
                         F.col("e.column").alias("column"), F.col("e.nulls").alias("nulls"),
                         pct.alias("null_pct"))


# ---------------------------------------------------------------- numeric summaries

def _moments(df: DataFrame, table: str, cols: list[str], sketched: dict[str, float] | None = None,
             accuracy: int = 1000) -> DataFrame:
    """(table, column, n, mean, std, min, max, missing_pct) from one aggregate pass.

    With ``sketched`` the same pass keeps a sketch per column, which gives the quantiles named there.
    """
    sketched = sketched or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    probs = ", ".join(map(str, sketched.values()))
    for i, c in enumerate(cols):
        v = _value_sql(df, c)
        aggs += [F.expr(f"count({v}) AS n{i}"), F.expr(f"avg({v}) AS mean{i}"),
                 F.expr(f"stddev_samp({v}) AS std{i}"), F.expr(f"min({v}) AS min{i}"),
                 F.expr(f"max({v}) AS max{i}")]
        if sketched:
            aggs.append(F.expr(f"percentile_approx({v}, array({probs}), {accuracy}) AS p{i}"))
    wide = df.agg(*aggs)
    return wide.select(_inline_sql([
        {"table": sql_string(table), "column": sql_string(c), "n": f"n{i}", "mean": f"mean{i}",
         "std": f"std{i}", "min": f"min{i}", "max": f"max{i}",
         "missing_pct": f"try_divide((_rows - n{i}) * 100.0, CAST(_rows AS DOUBLE))",
         **{name: f"p{i}[{k}]" for k, name in enumerate(sketched)}}
        for i, c in enumerate(cols)]))


NUMERIC_PROFILE = ["table", "column", "n", "mean", "std", "min", "q25", "q50", "q75", "max",
                   "missing_pct"]
NUMERIC_SCHEMA = ("table string, column string, n bigint, mean double, std double, min double, q25 double, "
                  "q50 double, q75 double, max double, missing_pct double")


def profile_numeric(df: DataFrame, table: str) -> DataFrame | None:
    """Count, mean, sample deviation, min, exact quartiles, max and missing % per numeric column."""
    return profile_numeric_tables({table: df})


def profile_numeric_tables(tables: dict[str, DataFrame]) -> DataFrame | None:
    """``profile_numeric`` for several tables with one shared quartile search.

    One pass over each table gives the other figures; then all quartiles are narrowed down
    together (see ``quantiles``). Only a row per column comes to the driver.
    """
    numeric = {t: cols for t, df in tables.items() if (cols := numeric_columns(df))}
    if not numeric:
        return None
    known = _union([_moments(tables[t], t, cols) for t, cols in numeric.items()]).collect()
    values = {t: tables[t].select(*[_value(tables[t], c).alias(c) for c in cols])
              for t, cols in numeric.items()}
    quartiles = exact_quantiles(values, {(m["table"], m["column"]): m["n"] for m in known}, QUARTILES)
    rows = [(m["table"], m["column"], m["n"], m["mean"], m["std"], m["min"],
             *quartiles[m["table"], m["column"]], m["max"], m["missing_pct"]) for m in known]
    return next(iter(tables.values())).sparkSession.createDataFrame(rows, NUMERIC_SCHEMA)


def profile_numeric_approx(df: DataFrame, table: str, accuracy: int = 1000) -> DataFrame | None:
    """As ``profile_numeric`` with sketch quartiles: rank error at most n / ``accuracy``."""
    cols = numeric_columns(df)
    if not cols:
        return None
    quartiles = {f"q{int(p * 100)}": p for p in QUARTILES}
    return _moments(df, table, cols, quartiles, accuracy).select(*NUMERIC_PROFILE)


# ---------------------------------------------------------------- histograms

def profile_histogram(df: DataFrame, table: str, bins: int = 20, max_columns: int = 4):
    """Equal-width bin counts (empty bins included) for the first numeric columns."""
    cols = numeric_columns(df)[:max_columns]
    if not cols:
        return None
    values = numeric_long_values(df, table, cols).filter(F.col("value").isNotNull())
    bounds = (values.groupBy("table", "column")
              .agg(F.min("value").alias("_min"), F.max("value").alias("_max")))
    same = F.col("_min") == F.col("_max")
    bounds = bounds.select("table", "column",
                           F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                           F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))
    bounds = bounds.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    edge = lambda b: F.col("lo") + b * F.col("w")
    guess = F.least(F.lit(bins - 1), F.greatest(F.lit(0), F.floor((F.col("value") - F.col("lo"))
                                                                  / F.col("w")).cast("int")))
    fixed = (F.when(F.col("value") < edge(guess), guess - 1)
             .when((F.col("value") >= edge(guess + 1)) & (guess < bins - 1), guess + 1)
             .otherwise(guess))
    counts = (values.join(F.broadcast(bounds), ["table", "column"])
              .select("table", "column", fixed.alias("bin"))
              .groupBy("table", "column", "bin").agg(F.count(F.lit(1)).alias("n")))
    grid = bounds.select("table", "column", "lo", "w",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(counts, ["table", "column", "bin"], "left")
            .select("table", "column", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n")))


# ---------------------------------------------------------------- years, keys, categories

def year_like(name: str) -> bool:
    low = name.lower()
    return "year" in low or "season" in low


def profile_year_counts(df: DataFrame, table: str) -> DataFrame | None:
    """(table, column, value, n) for numeric values of year- or season-like columns."""
    cols = [c for c in data_columns(df) if year_like(c)]
    if not cols:
        return None

    def whole(c: str) -> Column:
        num = F.trim(F.col(f"`{c}`").cast("string")).try_cast("double")
        num = F.when(~F.isnan(num), num)
        return F.when(num >= 0, F.floor(num)).otherwise(F.ceil(num)).try_cast("bigint")

    values = long_values(df, table, cols, whole).filter(F.col("value").isNotNull())
    return values.groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_id_duplicates(df: DataFrame, table: str) -> DataFrame | None:
    """(table, id_columns, dup_rows) over the composite of all columns ending in '_id'."""
    cols = [c for c in data_columns(df) if c.endswith("_id")]
    if not cols:
        return None
    return df.agg(F.lit(table).alias("table"), F.lit(",".join(cols)).alias("id_columns"),
                  dup_rows_null_equal(cols).alias("dup_rows"))


def profile_top_values(df: DataFrame, table: str, k: int = 10, max_columns: int = 2):
    """The ``k`` commonest values of the first string columns, ties by value.

    Counting is a (column, value) aggregate; the rank filter lets Spark apply a
    partial per-group limit before the window's shuffle, so only k candidates per
    task and column travel.
    """
    cols = string_columns(df)[:max_columns]
    if not cols:
        return None
    counts = (long_values(df, table, cols, lambda c: F.col(f"`{c}`"))
              .filter(F.col("value").isNotNull())
              .groupBy("table", "column", "value").agg(F.count(F.lit(1)).alias("n")))
    order = Window.partitionBy("table", "column").orderBy(
        F.col("n").desc(), F.col("value").cast("binary"))
    return (counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("table", "column", F.col("rank").cast("int").alias("rank"), "value", "n"))


def profile_all(tables: dict[str, DataFrame], profile) -> DataFrame:
    parts = [p for p in (profile(df, t) for t, df in tables.items()) if p is not None]
    return _union(parts)
