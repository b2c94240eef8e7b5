"""Feature transforms learned on training rows and applied as projections.

Fitting a transform runs one small aggregate (vocabularies, means, standard
deviations); applying it is a ``select`` with the learned state inlined as
literals, so it fuses into whole-stage codegen with whatever comes next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# A categorical column with more distinct values than this is not a category.
MAX_LEVELS = 10_000


def q(name: str) -> Column:
    return F.col(f"`{name}`")


def category_levels(df: DataFrame, columns: list[str], max_levels: int = MAX_LEVELS) -> dict[str, list]:
    """Sorted distinct non-null values of each column (strings by code point,
    numbers numerically), from one distributed ``distinct``.

    Only the distinct values reach the driver, and their number is checked
    before collecting.
    """
    if not columns:
        return {}
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), q(c).cast("string").alias("level")) for c in columns])
    ).alias("p")
    distinct = df.select(pairs).select("p.column", "p.level").where(F.col("level").isNotNull()).distinct()
    rows = distinct.limit(max_levels * len(columns) + 1).collect()
    if len(rows) > max_levels * len(columns):
        raise ValueError(f"more than {max_levels} levels per column in {columns}")
    types = {f.name: f.dataType for f in df.schema.fields}
    out: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        value = r["level"]
        if isinstance(types[r["column"]], (IntegerType, LongType)):
            value = int(value)
        out[r["column"]].append(value)
    for c in columns:
        out[c] = sorted(out[c])
        if len(out[c]) > max_levels:
            raise ValueError(f"column {c} has more than {max_levels} levels")
    return out


@dataclass(frozen=True)
class EncodedFeature:
    """One design column and where it came from."""

    name: str
    source_column: str
    level: str | None


def one_hot_features(levels: dict[str, list], columns: list[str], drop_if_binary: bool = True) -> list[EncodedFeature]:
    """Indicator features ``COLUMN_level`` per sorted level; a two-level
    column keeps only its second level."""
    out = []
    for c in columns:
        lv = levels.get(c, [])
        if drop_if_binary and len(lv) == 2:
            lv = lv[1:]
        out.extend(EncodedFeature(f"{c}_{v}", c, str(v)) for v in lv)
    return out


def one_hot_exprs(
    features: list[EncodedFeature], levels: dict[str, list], unseen: str = "error"
) -> list[Column]:
    """0/1 indicator columns. With ``unseen='error'`` a non-null value outside
    the learned vocabulary fails the job; with ``'zero'`` it gets all-zero
    indicators."""
    out = []
    for f in features:
        hit = F.when(q(f.source_column) == F.lit(f.level), F.lit(1.0)).otherwise(F.lit(0.0))
        if unseen == "error":
            known = q(f.source_column).isin(*[str(v) for v in levels[f.source_column]])
            hit = F.when(
                q(f.source_column).isNotNull() & ~known,
                F.raise_error(
                    F.concat(F.lit(f"unseen level in {f.source_column}: "), q(f.source_column).cast("string"))
                ).cast("double"),
            ).otherwise(hit)
        out.append(hit.alias(f.name))
    return out


_LINEAGE_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("feature", StringType(), False),
        StructField("source_column", StringType(), False),
        StructField("level", StringType(), True),
    ]
)


def feature_lineage(spark: SparkSession, features: list[EncodedFeature]) -> DataFrame:
    """(position, feature, source_column, level) for each design column.

    The table has one row per design column: model-sized state, not data.
    """
    rows = [(i, f.name, f.source_column, f.level) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, _LINEAGE_SCHEMA)


@dataclass(frozen=True)
class ScaleStats:
    mean: float | None
    scale: float


def standard_scale_stats(train: DataFrame, columns: list[str]) -> dict[str, ScaleStats]:
    """Mean and population standard deviation of each column over non-null
    training values; a zero (or undefined) deviation scales by 1."""
    aggs = []
    for c in columns:
        aggs += [F.avg(q(c)).alias(f"m_{c}"), F.stddev_pop(q(c)).alias(f"s_{c}")]
    row = train.agg(*aggs).first()
    out = {}
    for c in columns:
        sd = row[f"s_{c}"]
        out[c] = ScaleStats(row[f"m_{c}"], sd if sd and sd > 0 else 1.0)
    return out


def standardized(column: str, stats: ScaleStats) -> Column:
    """(x - mean) / scale; NULL stays NULL."""
    mean = stats.mean if stats.mean is not None else 0.0
    return (q(column) - F.lit(mean)) / F.lit(stats.scale)


def ordinal_expr(column: str, levels: list) -> Column:
    """Sorted training levels coded 0..k-1, unseen values -1, NULL kept NULL."""
    expr = None
    for i, v in enumerate(levels):
        cond = q(column) == F.lit(v)
        expr = F.when(cond, F.lit(float(i))) if expr is None else expr.when(cond, F.lit(float(i)))
    unknown = F.when(q(column).isNull(), F.lit(None).cast("double")).otherwise(F.lit(-1.0))
    if expr is None:
        return unknown
    return F.when(q(column).isNull(), F.lit(None).cast("double")).otherwise(expr.otherwise(F.lit(-1.0)))
