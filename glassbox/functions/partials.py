"""Grouped vector sums computed with NumPy inside tasks.

Many fits need a fixed-size vector sum per group (a gradient and Hessian,
a Gram matrix). Spark evaluates and prunes the input columns, each task
folds its Arrow batches into one partial vector per group, and a grouped
``sum`` over (group, slot) combines the partials. The shuffle carries only
tasks x groups x slots numbers, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def grouped_vector_sums(
    df: DataFrame,
    value_cols: list[str],
    group_cols: list[str],
    fn: Callable[[tuple, np.ndarray], np.ndarray],
    size: int,
) -> dict[tuple, np.ndarray]:
    """Sum ``fn(group_key, X)`` over all rows of each group.

    ``X`` holds a batch of one group's rows in ``value_cols`` order (as
    doubles); ``fn`` must be additive over rows, returning a length-``size``
    vector. Returns ``{group_key: vector}``.
    """
    projected = df.select(*[F.col(f"`{g}`") for g in group_cols], *[F.col(f"`{c}`").cast("double") for c in value_cols])
    group_fields = [f for f in projected.schema.fields if f.name in group_cols]
    schema = StructType([*group_fields, StructField("_slot", IntegerType()), StructField("_value", DoubleType())])

    def partials(batches):
        import pandas as pd

        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[value_cols].to_numpy(dtype=float)
            if group_cols:
                codes = pdf.groupby(group_cols, sort=False, dropna=False).ngroup().to_numpy()
                firsts = np.unique(codes, return_index=True)[1]
                for g_idx, key in enumerate(pdf[group_cols].iloc[firsts].itertuples(index=False, name=None)):
                    part = fn(key, x[codes == g_idx])
                    acc[key] = acc.get(key, 0.0) + part
            else:
                acc[()] = acc.get((), 0.0) + fn((), x)
        rows = [(*key, i, float(v)) for key, vec in acc.items() for i, v in enumerate(np.asarray(vec, dtype=float))]
        yield pd.DataFrame(rows, columns=[*group_cols, "_slot", "_value"])

    summed = projected.mapInPandas(partials, schema).groupBy(*group_cols, "_slot").agg(F.sum("_value").alias("_value"))
    out: dict[tuple, np.ndarray] = {}
    for r in summed.collect():
        key = tuple(r[g] for g in group_cols)
        vec = out.setdefault(key, np.zeros(size))
        vec[int(r["_slot"])] += r["_value"]
    return out
