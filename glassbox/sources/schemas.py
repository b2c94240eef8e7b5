"""Declared schemas of the input tables.

Reading with a declared schema (instead of inferring one) keeps a job from
silently changing meaning when an upstream writer changes a type, and lets
the Parquet reader prune columns without opening footers for inference.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


CENSUS_INCOME = _schema(
    ("person_id", LongType()),
    ("enumeration_area", StringType()),
    ("age", DoubleType()),
    ("workclass", StringType()),
    ("fnlwgt", DoubleType()),
    ("education", StringType()),
    ("education_num", DoubleType()),
    ("marital_status", StringType()),
    ("occupation", StringType()),
    ("relationship", StringType()),
    ("race", StringType()),
    ("sex", StringType()),
    ("capital_gain", DoubleType()),
    ("capital_loss", DoubleType()),
    ("hours_per_week", DoubleType()),
    ("native_country", StringType()),
    ("class", StringType()),
    ("collected_at", TimestampType()),
    ("loaded_at", TimestampType()),
    ("source_file", StringType()),
    ("remarks", StringType()),
)

WAGE_SURVEY = _schema(
    ("respondent_id", LongType()),
    ("EDUCATION", DoubleType()),
    ("SOUTH", StringType()),
    ("SEX", StringType()),
    ("EXPERIENCE", DoubleType()),
    ("UNION", StringType()),
    ("WAGE", DoubleType()),
    ("AGE", DoubleType()),
    ("RACE", StringType()),
    ("OCCUPATION", StringType()),
    ("SECTOR", StringType()),
    ("MARR", StringType()),
    ("interviewed_at", TimestampType()),
    ("received_at", TimestampType()),
)

PASSENGER_MANIFEST = _schema(
    ("passenger_id", LongType()),
    ("voyage_id", LongType()),
    ("pclass", IntegerType()),
    ("name", StringType()),
    ("sex", StringType()),
    ("age", DoubleType()),
    ("sibsp", IntegerType()),
    ("parch", IntegerType()),
    ("ticket", StringType()),
    ("fare", DoubleType()),
    ("cabin", StringType()),
    ("embarked", StringType()),
    ("home_dest", StringType()),
    ("survived", StringType()),
    ("boarded_at", TimestampType()),
)

FLOWER_MEASUREMENTS = _schema(
    ("specimen_id", LongType()),
    ("sepal_length_cm", DoubleType()),
    ("sepal_width_cm", DoubleType()),
    ("petal_length_cm", DoubleType()),
    ("petal_width_cm", DoubleType()),
    ("target", IntegerType()),
    ("site", StringType()),
    ("measured_at", TimestampType()),
)

WORLD_SERIES = _schema(
    ("run_id", LongType()),
    ("series", StringType()),
    ("year", IntegerType()),
    ("value", DoubleType()),
)

SERIES_LIMITS = _schema(
    ("series", StringType()),
    ("lower", DoubleType()),
    ("upper", DoubleType()),
    ("unit", StringType()),
)

FEATURE_CATALOG = _schema(
    ("dataset", StringType()),
    ("column_name", StringType()),
    ("position", IntegerType()),
    ("role", StringType()),
    ("kind", StringType()),
)

BIT_PATTERNS = _schema(
    ("pattern_set", LongType()),
    ("x0", IntegerType()),
    ("x1", IntegerType()),
    ("y", DoubleType()),
    ("n_rows", IntegerType()),
)

# The order tables are only read for the columns the order-level job uses;
# declaring just those keeps the scan's ReadSchema narrow.
LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
)

ORDERS = _schema(
    ("o_orderkey", LongType()),
    ("o_custkey", LongType()),
    ("o_orderstatus", StringType()),
    ("o_orderpriority", StringType()),
)

CUSTOMER = _schema(
    ("c_custkey", LongType()),
    ("c_acctbal", DoubleType()),
    ("c_mktsegment", StringType()),
)

SCHEMAS: dict[str, StructType] = {
    "census_income": CENSUS_INCOME,
    "wage_survey": WAGE_SURVEY,
    "passenger_manifest": PASSENGER_MANIFEST,
    "flower_measurements": FLOWER_MEASUREMENTS,
    "world_series": WORLD_SERIES,
    "series_limits": SERIES_LIMITS,
    "feature_catalog": FEATURE_CATALOG,
    "bit_patterns": BIT_PATTERNS,
    "lineitem": LINEITEM,
    "orders": ORDERS,
    "customer": CUSTOMER,
}
