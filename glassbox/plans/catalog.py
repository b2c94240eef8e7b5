"""Model-ready features of every dataset that the feature catalog describes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.preprocessing import Preprocessing
from ..operators.splits import holdout_split
from ..sources.loaders import latest_versions
from ..sources.store import artifact_dir
from ..sources.tables import read_table

#: Tables whose rows are versions, and the column that orders them.
VERSIONED = {"census_income": "loaded_at"}
STEPS = {"numeric": "impute", "categorical": "ordinal"}


def catalog_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued dataset's features, encoded by steps learned from its train rows.

    Numbers are filled with their train mean, categories become the rank of their
    train level. The steps are stored once per input and read back to encode all rows.
    """
    catalog: dict[str, list] = {}
    for entry in read_table(spark, data_dir, "feature_catalog").distinct().orderBy("dataset", "position").collect():
        catalog.setdefault(entry["dataset"], []).append(entry)
    parts = [_encoded(spark, data_dir, name, entries) for name, entries in catalog.items()]
    return reduce(DataFrame.unionByName, parts)


def _encoded(spark: SparkSession, data_dir: str, name: str, entries: list) -> DataFrame:
    key = next(e["column_name"] for e in entries if e["role"] == "key")
    features = {e["column_name"]: e for e in entries if e["role"] == "feature"}
    table = read_table(spark, data_dir, name)
    if name in VERSIONED:
        table = latest_versions(table, key, VERSIONED[name], [key, *features])
    else:
        table = table.select(f"`{key}`", *[f"`{f}`" for f in features]).dropDuplicates([key])
    rows = holdout_split(table, key, seed=42, purpose="split")
    steps = {f: STEPS[e["kind"]] for f, e in features.items()}
    path = artifact_dir(spark, "catalog_design_matrix", data_dir, f"steps_{name}")
    prepared = Preprocessing.fit_once(path, lambda: rows.where(F.col("split") == "train"), steps, spark)
    position = F.create_map(*[F.lit(x) for f, e in features.items() for x in (f, e["position"])])
    long = prepared.transform(rows, [key, "split"]).unpivot([key, "split"], list(features), "feature", "value")
    return long.select(
        F.lit(name).alias("dataset"), F.col(f"`{key}`").cast("bigint").alias("row_id"), "feature", position[F.col("feature")].alias("position"), "split", "value"
    )
