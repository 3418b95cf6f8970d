"""Text files loaded by a declared schema, with a report of where they depart from it.

Columns are matched by exact name. A field that does not fit its declared type becomes NULL and its
row stays; declared columns that were not delivered are NULL, and undeclared ones are not loaded. The text
as delivered stays available, so a misfit can be looked up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from matchmart.functions.text import sql_ident
from matchmart.sources import files


def fitted(value: Column, dtype: DataType) -> Column:
    """A text as a declared type, or NULL if it does not fit. Whole numbers have no decimal point."""
    if isinstance(dtype, StringType):
        return value
    typed = value.try_cast(dtype)
    return F.when(value.rlike(files.INTEGER_TEXT), typed) if isinstance(dtype, IntegralType) else typed


@dataclass
class DeclaredTable:
    """A delivered table of text columns, and the schema declared for it."""
    name: str
    delivered: DataFrame
    schema: StructType

    def _fits(self, column: str) -> tuple[Column, Column]:
        """The typed value of a declared column, and whether its text is a misfit."""
        dtype = self.schema[column].dataType
        if column not in self.delivered.columns:
            return F.lit(None).cast(dtype), F.lit(False)
        text = F.col(sql_ident(column))
        return fitted(text, dtype), text.isNotNull() & fitted(text, dtype).isNull()

    def load(self) -> DataFrame:
        """The table by its declared schema."""
        return self.delivered.select(*(self._fits(c)[0].alias(c) for c in self.schema.names))

    def misfits(self, column: str) -> DataFrame:
        """The rows, as delivered, whose ``column`` does not fit its declared type."""
        return self.delivered.where(self._fits(column)[1])

    def report(self) -> DataFrame:
        """One row per declared or delivered column, counted in one pass over the file."""
        names = [*self.schema.names, *(c for c in self.delivered.columns if c not in self.schema.names)]
        counts, rows = [], []
        for i, column in enumerate(names):
            declared = column in self.schema.names
            if declared:
                value, misfit = self._fits(column)
                counts += [F.count(value).alias(f"filled{i}"), F.count_if(misfit).alias(f"misfits{i}")]
            rows.append(F.struct(
                F.lit(self.name).alias("table"), F.lit(column).alias("column"),
                F.lit(self.schema[column].dataType.simpleString() if declared else None).cast("string").alias("declared_type"),
                F.lit(column in self.delivered.columns).alias("delivered"),
                *((F.col(f"{n}{i}") if declared else F.lit(0).cast("long")).alias(n) for n in ("filled", "misfits"))))
        return self.delivered.agg(*counts).select(F.inline(F.array(*rows)))


def open_declared(spark: SparkSession, folder: str, schemas: dict[str, str]) -> dict[str, DeclaredTable]:
    """The CSV files ``<table>_raw.csv`` of a folder, for each table that has a declared schema."""
    return {t: DeclaredTable(t, files.read_csv_text(spark, f"{folder}/{t}_raw.csv"), StructType.fromDDL(schema))
            for t, schema in schemas.items()}


def schema_report(tables: dict[str, DeclaredTable]) -> DataFrame:
    """Where the delivered files of all tables depart from their declared schemas."""
    return reduce(DataFrame.unionByName, (t.report() for t in tables.values()))
