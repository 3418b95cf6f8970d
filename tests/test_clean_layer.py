"""The clean layer: exports, declared schemas, and jobs that read it instead of raw tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from matchmart.plans.tables import CleanLayer
from matchmart.sources.raw import RAW_TABLES, read_table
from tests.conftest import data_dir


def test_declared_schemas_name_the_stored_columns(spark):
    for table in RAW_TABLES:
        stored = pq.read_schema(f"{data_dir('sf0.001')}/{table}.parquet").names
        assert read_table(spark, data_dir("sf0.001"), table).columns == stored
