"""Preprocessing learned once from train rows, stored as a table and reused.

Each column has a step: numbers are filled with their mean, standardised or passed
on, categories become ordinal codes or indicators. What a step learns (means,
deviations, levels and their codes) is one small table on shared storage. A later
session encodes new rows from that table alone.

Codes come from a distributed sort, so a column may have any number of levels. Few
levels are written into the plan as literals, many are joined as a table; the
values are the same.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..sources.store import committed_attempt, shared_root, write_once

#: Levels of a column that are written into the plan; longer lists are joined.
INLINE_LEVELS = 200
NUMERIC_STEPS = ("impute", "standardise", "pass")
CATEGORY_STEPS = ("ordinal", "one_hot")


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _number(name: str) -> Column:
    """The column as a double, NaN as null."""
    value = _q(name).cast("double")
    return F.when(~F.isnan(value), value)


def ranked_levels(rows: DataFrame, columns: list[str]) -> DataFrame:
    """(column, level, code): the distinct non-null values of each column and their
    0-based rank, numbers by size and text by code point.

    One sort over all columns ranks them; each task numbers the range it has sorted,
    and the sizes of the ranges before it are added.
    """
    shared_root(rows.sparkSession)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            (_q(c).cast("double") if isinstance(rows.schema[c].dataType, NumericType) else F.lit(None).cast("double")).alias("size"),
            _q(c).cast("string").alias("level"),
        )
        for c in columns
    ]
    distinct = rows.select(F.explode(F.array(*entries)).alias("e")).select("e.*").where("level is not null").distinct()
    place = F.monotonically_increasing_id().alias("place")  # range in the upper bits, row in the lower 33
    placed = distinct.orderBy("column", "size", "level").select("column", "level", place).checkpoint(eager=True)
    sizes = sorted(placed.groupBy(F.shiftright("place", 33).alias("range")).count().collect())
    before, offsets = 0, []
    for part, count in sizes:
        offsets += [F.lit(part), F.lit(before)]
        before += count
    if not offsets:
        return placed.select("column", "level", F.lit(0).cast("bigint").alias("code"))
    rank = F.create_map(*offsets)[F.shiftright("place", 33)] + F.col("place").bitwiseAND((1 << 33) - 1)
    ranked = placed.select("column", "level", rank.alias("rank"))
    first = ranked.groupBy("column").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(first), "column").select("column", "level", (F.col("rank") - F.col("first")).alias("code"))


def learn(train: DataFrame, steps: dict[str, str]) -> DataFrame:
    """The table of what ``steps`` (column to step, in feature order) learn from ``train``:
    a row per column with its step, mean and population deviation, and a row per
    level with its code."""
    for column, step in steps.items():
        if step not in NUMERIC_STEPS + CATEGORY_STEPS:
            raise ValueError(f"no step {step!r} for column {column}")
    numeric = [c for c, step in steps.items() if step in ("impute", "standardise")]
    categories = [c for c, step in steps.items() if step in CATEGORY_STEPS]
    stats = {}
    if numeric:
        row = train.agg(*[f(_number(c)).alias(f"{n}{i}") for i, c in enumerate(numeric) for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
        stats = {c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(numeric)}
    spark = train.sparkSession
    columns = spark.createDataFrame(
        [(i, c, step, *stats.get(c, (None, None)), None, None) for i, (c, step) in enumerate(steps.items())],
        "position int, column string, step string, mean double, deviation double, level string, code bigint",
    )
    if not categories:
        return columns
    order = F.create_map(*[F.lit(x) for i, c in enumerate(steps) for x in (c, i)])
    none = F.lit(None)
    levels = ranked_levels(train, categories).select(
        order[F.col("column")].alias("position"), "column", none.cast("string").alias("step"), none.cast("double").alias("mean"), none.cast("double").alias("deviation"), "level", "code"
    )
    return columns.unionByName(levels)


@dataclass
class Preprocessing:
    """Fitted steps, in feature order, that encode any rows with the same columns."""

    steps: dict[str, str]
    means: dict[str, float | None]
    deviations: dict[str, float | None]
    levels: dict[str, list[str]]
    tables: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preprocessing:
        """Read what was learned back; no further rows are looked at."""
        state = spark.read.parquet(committed_attempt(spark, path))
        columns = state.where("level is null").orderBy("position").collect()
        short = state.where(F.col("code") < INLINE_LEVELS + 1).select("column", "level", "code").orderBy("code").collect()
        levels: dict[str, list[str]] = {r["column"]: [] for r in columns if r["step"] in CATEGORY_STEPS}
        for r in short:
            levels[r["column"]].append(r["level"])
        long = [c for c, found in levels.items() if len(found) > INLINE_LEVELS]
        if "one_hot" in (named := {r["column"]: r["step"] for r in columns if r["column"] in long}).values():
            raise ValueError(f"more than {INLINE_LEVELS} levels to one-hot encode in {sorted(named)}")
        tables = {c: state.where((F.col("column") == c) & F.col("level").isNotNull()).select("level", "code") for c in long}
        return cls(
            {r["column"]: r["step"] for r in columns},
            {r["column"]: r["mean"] for r in columns},
            {r["column"]: r["deviation"] for r in columns},
            {c: found for c, found in levels.items() if c not in long},
            tables,
        )

    @classmethod
    def fit_once(cls, path: str, train: Callable[[], DataFrame] | DataFrame, steps: dict[str, str], spark: SparkSession) -> Preprocessing:
        """Load the steps stored at ``path``, or learn and store them first."""
        if committed_attempt(spark, path) is None:
            write_once(learn(train if isinstance(train, DataFrame) else train(), steps), path)
        return cls.load(spark, path)

    def features(self) -> list[tuple[str, str, str | None]]:
        """(feature, source column, level) of every encoded column, in order. A column of
        two levels has one indicator, for the second."""
        out = []
        for column, step in self.steps.items():
            if step == "one_hot":
                levels = self.levels[column]
                out += [(f"{column}_{level}", column, level) for level in (levels[1:] if len(levels) == 2 else levels)]
            else:
                out.append((column, column, None))
        return out

    def _code(self, column: str) -> Column:
        text = _q(column).cast("string")
        if column in self.tables:
            code = F.col(f"`code of {column}`")
        else:
            code = F.lit(None).cast("bigint")
            for i, level in reversed(list(enumerate(self.levels[column]))):
                code = F.when(text == level, i).otherwise(code)
        return F.when(text.isNotNull(), F.coalesce(code, F.lit(-1)).cast("double"))

    def expressions(self, missing_code: float | None = None) -> dict[str, Column]:
        """Each feature as a function of the raw columns. Unseen levels are -1 or all-zero
        indicators; a missing category stays null unless ``missing_code`` is given."""
        out = {}
        for feature, column, level in self.features():
            step = self.steps[column]
            if step == "one_hot":
                out[feature] = F.when(_q(column).cast("string") == level, 1.0).otherwise(0.0)
            elif step == "ordinal":
                out[feature] = self._code(column) if missing_code is None else F.coalesce(self._code(column), F.lit(missing_code))
            elif step == "impute":
                out[feature] = F.coalesce(_number(column), F.lit(self.means[column]).cast("double"))
            elif step == "standardise":
                mean, scale = self.means[column] or 0.0, self.deviations[column] or 1.0
                out[feature] = (_number(column) - F.lit(mean)) / F.lit(scale)
            else:
                out[feature] = _q(column).cast("double")
        return out

    def transform(self, rows: DataFrame, keep: list[str], missing_code: float | None = None) -> DataFrame:
        """The columns ``keep`` as they are, then every feature as a double."""
        for column, table in self.tables.items():
            codes = table.select(F.col("level").alias(f"level of {column}"), F.col("code").alias(f"code of {column}"))
            rows = rows.join(codes, _q(column).cast("string") == F.col(f"`level of {column}`"), "left")
        return rows.select(*[_q(c) for c in keep], *[e.alias(name) for name, e in self.expressions(missing_code).items()])
