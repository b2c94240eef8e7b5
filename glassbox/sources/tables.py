"""Reading input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table with its declared schema.

    Only the declared columns are read; Catalyst prunes further to the
    columns a query touches and pushes filters into the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def nan_to_null(column: str | Column) -> Column:
    """NaN becomes NULL, so aggregates skip it instead of propagating it."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Apply :func:`nan_to_null` to every floating-point column of ``df``."""
    floats = {
        f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))
    }
    return df.select(
        *[
            nan_to_null(F.col(f"`{c}`")).alias(c) if c in floats else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
