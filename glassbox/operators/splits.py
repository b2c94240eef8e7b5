"""Reproducible holdout splits and repeated k-fold assignments.

Rows are ordered by a keyed hash ``h`` and then by their key, so the order
is a pure function of each row and independent of partitioning.

* A holdout test set is "the first t rows in that order". Instead of ranking
  every row, the job counts rows per hash bucket (a tiny aggregate), finds
  the bucket holding the t-th row and ranks only that bucket. The result is
  a cutoff ``(h_c, key_c)`` and the split becomes a plain filter predicate
  with literals, so downstream plans stay a scan + projection.
* K-fold assignments need every row's exact rank. Ranks come from bucket
  offsets (a running total over per-bucket counts) plus ``row_number`` inside
  each bucket, so no window ever holds more than one hash bucket; md5 makes
  the buckets balanced, so a skewed key cannot create a hot task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.keyed import HASH_BITS, hash_bucket, keyed_hash

# Rank at most this many rows in one task when resolving a cutoff.
_SELECT_LIMIT = 200_000
# Most hash bits used for rank buckets: about one million buckets.
RANK_BUCKET_BITS = 20
# Rows a rank bucket should hold; one bucket is sorted by one task.
ROWS_PER_BUCKET = 4096


def bucket_bits(n_rows: int) -> int:
    """Hash bits giving about ROWS_PER_BUCKET rows per bucket."""
    return max(0, min(RANK_BUCKET_BITS, math.ceil(math.log2(max(n_rows, 1) / ROWS_PER_BUCKET))))


def _lit_like(value) -> Column:
    return F.lit(value)


def hash_cutoffs(
    df: DataFrame,
    h: Column,
    key: Column,
    quotas,
    stratum: Column | None = None,
) -> dict:
    """The ``q``-th smallest ``(h, key)`` per stratum, for each ``quotas[s] = q``.

    ``quotas`` may also be a function of the stratum sizes, which then come
    from the same first pass. Refines 16 hash bits per pass until the bucket
    holding the target row is small, then ranks only that bucket. Returns
    ``{stratum: (h, key)}`` for every stratum with a positive quota.
    """
    s_col = stratum if stratum is not None else F.lit(0)
    base = df.select(s_col.alias("_s"), h.alias("_h"), key.alias("_k"))
    first = base.groupBy("_s", hash_bucket(F.col("_h"), 16).alias("_b")).count().collect()
    if callable(quotas):
        sizes: dict = {}
        for row in first:
            sizes[row["_s"]] = sizes.get(row["_s"], 0) + row["count"]
        quotas = quotas(sizes)
    pending = {s: (0, q) for s, q in quotas.items() if q > 0}
    bits_done = 0
    final: dict = {}
    while pending:
        bits_next = min(bits_done + 16, HASH_BITS)
        conds = []
        for s, (prefix, _) in pending.items():
            c = F.col("_s") == _lit_like(s)
            if bits_done:
                c = c & (hash_bucket(F.col("_h"), bits_done) == F.lit(prefix))
            conds.append(c)
        if bits_done == 0:
            counts = first
        else:
            counts = (
                base.filter(_any(conds))
                .groupBy("_s", hash_bucket(F.col("_h"), bits_next).alias("_b"))
                .count()
                .collect()
            )
        by_stratum: dict = {}
        for row in counts:
            by_stratum.setdefault(row["_s"], []).append((row["_b"], row["count"]))
        next_pending = {}
        for s, (_, remaining) in pending.items():
            seen = 0
            buckets = sorted(by_stratum.get(s, []))
            for b, n in buckets:
                if seen + n >= remaining:
                    need = remaining - seen
                    if n <= _SELECT_LIMIT or bits_next == HASH_BITS:
                        final[s] = (bits_next, b, need)
                    else:
                        next_pending[s] = (b, need)
                    break
                seen += n
            else:
                raise ValueError(f"stratum {s!r} has fewer rows than its quota {remaining}")
        pending = next_pending
        bits_done = bits_next
    if not final:
        return {}
    conds = [
        (F.col("_s") == _lit_like(s)) & (hash_bucket(F.col("_h"), bits) == F.lit(b))
        for s, (bits, b, _) in final.items()
    ]
    ranked = base.filter(_any(conds)).withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_s").orderBy("_h", "_k"))
    )
    picks = [(F.col("_s") == _lit_like(s)) & (F.col("_rn") == need) for s, (_, _, need) in final.items()]
    rows = ranked.filter(_any(picks)).select("_s", "_h", "_k").collect()
    return {r["_s"]: (r["_h"], r["_k"]) for r in rows}


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def _at_or_below(h: Column, key: Column, cutoff: tuple) -> Column:
    hc, kc = cutoff
    return (h < F.lit(hc)) | ((h == F.lit(hc)) & (key <= F.lit(kc)))


def holdout_size(n: int, test_fraction: float) -> int:
    """ceil(n * fraction), exact for fractions such as 1/4."""
    return math.ceil(n * test_fraction)


def holdout_split(
    df: DataFrame,
    key: str,
    seed: int = 42,
    purpose: str = "split",
    test_fraction: float = 0.25,
    split_col: str = "split",
) -> DataFrame:
    """Add ``split`` ('train' / 'test'): the first ceil(n * fraction) rows in
    ``(h, key)`` order are test, with ``h`` the keyed hash of
    ``'<seed>:<purpose>:<key>'``."""
    h = keyed_hash(key, seed, purpose)
    cut = hash_cutoffs(df, h, F.col(key), lambda sizes: {0: holdout_size(sizes.get(0, 0), test_fraction)})
    if 0 in cut:
        is_test = _at_or_below(h, F.col(key), cut[0])
    else:
        is_test = F.lit(False)
    return df.withColumn(split_col, F.when(is_test, "test").otherwise("train"))


def stratified_quotas(counts: dict, t: int) -> dict:
    """Test seats per class: floor(t * n_c / n), then the seats left over go
    one each to the classes with the largest fractional parts (ties to the
    smaller class value)."""
    n = sum(counts.values())
    if n == 0:
        return {}
    quotas = {c: (t * nc) // n for c, nc in counts.items()}
    left = t - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_holdout_split(
    df: DataFrame,
    key: str,
    label: str,
    seed: int = 42,
    purpose: str = "stratify",
    test_fraction: float = 0.25,
    split_col: str = "split",
) -> DataFrame:
    """Holdout that keeps each class's share: class quotas by largest
    remainder, then the first quota rows of each class in ``(h, key)`` order."""
    h = keyed_hash(key, seed, purpose)
    cuts = hash_cutoffs(
        df,
        h,
        F.col(key),
        lambda sizes: stratified_quotas(sizes, holdout_size(sum(sizes.values()), test_fraction)),
        stratum=F.col(label),
    )
    conds = [(F.col(label) == F.lit(c)) & _at_or_below(h, F.col(key), cut) for c, cut in cuts.items()]
    is_test = _any(conds) if conds else F.lit(False)
    return df.withColumn(split_col, F.when(is_test, "test").otherwise("train"))


def exact_rank(
    df: DataFrame,
    order: list[Column],
    bucket: Column,
    group_cols: list[str] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """Add the 0-based rank of each row by ``order`` within ``group_cols``.

    ``bucket`` must be non-decreasing in ``order``. Ranks are the running
    total of bucket sizes before a row's bucket plus its ``row_number``
    inside the bucket, so only one bucket is ever sorted in one task.
    """
    group_cols = list(group_cols or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    return (
        b.withColumn("_place", F.row_number().over(within))
        .join(offsets, on=[*group_cols, "_bucket"])
        .withColumn(rank_col, (F.col("_offset") + F.col("_place") - 1).cast("bigint"))
        .drop("_bucket", "_offset", "_place")
    )


def repeated_kfold(
    df: DataFrame,
    key: str,
    n_splits: int = 5,
    n_repeats: int = 5,
    seed: int = 0,
    purpose: str = "kfold",
) -> DataFrame:
    """One row per (row, repeat) with ``fold = rank mod n_splits``, the rank by
    ``(h_r, key)`` with ``h_r`` the hash of ``'<seed>:<purpose>:<r>:<key>'``."""
    bits = bucket_bits(df.count())
    exploded = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))))
    h = keyed_hash(key, seed, purpose, F.col("repeat"))
    ranked = exact_rank(
        exploded.withColumn("_h", h),
        order=[F.col("_h"), F.col(key)],
        bucket=hash_bucket(F.col("_h"), bits),
        group_cols=["repeat"],
        rank_col="_rank",
    )
    return ranked.withColumn("fold", (F.col("_rank") % n_splits).cast("int")).drop("_h", "_rank")


def repeated_stratified_kfold(
    df: DataFrame,
    key: str,
    label: str,
    n_splits: int = 5,
    n_repeats: int = 5,
    seed: int = 0,
    purpose: str = "stratkfold",
) -> DataFrame:
    """Like :func:`repeated_kfold` with rows ranked by ``(label, h_r, key)``,
    so each fold holds each class's rows in equal shares (within one)."""
    bits = bucket_bits(df.count())
    exploded = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))))
    h = keyed_hash(key, seed, purpose, F.col("repeat"))
    ranked = exact_rank(
        exploded.withColumn("_h", h),
        order=[F.col(label), F.col("_h"), F.col(key)],
        bucket=F.struct(F.col(label).alias("l"), hash_bucket(F.col("_h"), bits).alias("b")),
        group_cols=["repeat"],
        rank_col="_rank",
    )
    return ranked.withColumn("fold", (F.col("_rank") % n_splits).cast("int")).drop("_h", "_rank")


#: Quantile intervals of the keys, each sliced evenly, in :func:`key_rank`.
KEY_INTERVALS = 32


def key_rank(df: DataFrame, key: str, group_cols: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """0-based rank of each row by its integer ``key`` within ``group_cols``.

    Buckets are equal-width slices between neighbouring quantiles of the keys,
    so a few far-off keys leave all other rows in buckets as small as before.
    """
    steps = [i / KEY_INTERVALS for i in range(KEY_INTERVALS + 1)]
    edges, n = df.agg(F.percentile_approx(key, steps), F.count(key)).first()
    if edges is None:
        return df.withColumn(rank_col, F.lit(None).cast("bigint"))
    edges = sorted(set(edges))
    slices = 1 << max(0, bucket_bits(n) - KEY_INTERVALS.bit_length() + 1)
    value = F.col(key)
    interval, place = F.lit(-1), F.lit(0).cast("bigint")
    for i, lo in enumerate(edges):
        width = max(1, -(-(edges[min(i + 1, len(edges) - 1)] - lo) // slices))
        interval = F.when(value >= lo, i).otherwise(interval)
        place = F.when(value >= lo, F.floor((value - lo) / width)).otherwise(place)
    return exact_rank(
        df,
        order=[value],
        bucket=F.struct(interval.alias("i"), place.alias("p")),
        group_cols=group_cols,
        rank_col=rank_col,
    )
