"""Mixing sources to target weights.

A mix of a given total size gives each source its weighted share. Small sources
would have to be repeated too often, so a source stops at ``max_epochs`` times
its own size and the excess is shared anew by weight (capped water-filling).
A source's target is then met by whole repetitions of all its documents, and
one more partial repetition taken in a seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import SPACES, WORDS, numbered, staged, text_or_empty, whole_row


def words_in_text() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORDS)).cast("bigint")


def seeded_order(seed: int) -> Column:
    """A reproducible random place for each document."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def repeating_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weight the sources by ``weights`` in turn, in code point order, null last."""
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return numbered(sources, "source").select(
        "source", F.element_at(cycle, (F.col("number") % len(weights) + 1).cast("int")).alias("weight")
    )


def water_fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    Each round clamps the sources whose share is above their cap and spreads
    what is left over the others; only three sums reach the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total, level, clamped = float(total), 0.0, -1
    weights = sources.agg(F.sum("weight")).first()[0] or 0.0
    level = total / weights if weights else 0.0
    while True:
        over = cap <= F.col("weight") * F.lit(level)
        filled, free, count = sources.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(over, 1)),
        ).first()
        if count == clamped or not free:
            break
        clamped, level = count, max(level, (total - filled) / free)
    share = F.when(cap <= F.col("weight") * F.lit(level), cap).otherwise(F.col("weight") * F.lit(level))
    return sources.withColumn("target", share.cast("double"))


def mixing_plan(sized: DataFrame, weights: DataFrame, max_epochs: float = 3.0) -> DataFrame:
    """One row per source: what to take of it.

    ``sized`` has (source, size, place). All documents are taken ``whole`` times,
    those placed before ``cut_place`` once more, and of the ones at ``cut_place``
    the first ``cut_words`` words. Targets are met in whole words. The cut is found from sums over 4096 slices of
    the places and then inside one slice, so no task sorts a whole source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    joined = sources.join(weights.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    sources = staged(joined, "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    plan = staged(
        water_fill(sources, total, max_epochs)
        .withColumn("_aim", F.round("target").cast("bigint"))
        .withColumn("whole", F.when(F.col("source_size") > 0, F.expr("_aim div source_size")).otherwise(0))
        .withColumn("extra", F.col("_aim") - F.col("whole") * F.col("source_size"))
        .drop("_aim"),
        "targets",
    )
    slim = plan.select(F.col("source").alias("_s"), "extra")
    same = F.col("source").eqNullSafe(F.col("_s"))

    def crossing(sums: DataFrame, at: str) -> DataFrame:
        """The first ``at`` of each source where the running size passes what is wanted."""
        run = Window.partitionBy("source").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return (
            sums.withColumn("_run", F.sum("size").over(run))
            .where("_run > extra and _run - size <= extra")
            .withColumn("extra", F.col("extra") - F.col("_run") + F.col("size"))
        )

    slices = sized.groupBy("source", F.shiftright("place", 52).alias("slice")).agg(F.sum("size").alias("size"))
    edge = crossing(slices.join(slim, same).drop("_s"), "slice").select(
        F.col("source").alias("_s"), F.col("slice").alias("_slice"), "extra"
    )
    near = sized.join(edge, same & (F.shiftright("place", 52) == F.col("_slice")))
    cuts = crossing(
        near.groupBy("source", "place", "extra").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")), "place"
    ).select(
        F.col("source").alias("_s"),
        F.col("place").alias("cut_place"),
        F.floor(F.col("extra") / F.col("rows")).alias("cut_words"),
    )
    return staged(plan.drop("extra").join(cuts, same, "left").drop("_s"), "mixing-plan")


def taken(size: Column, place: Column) -> Column:
    """Words the mix takes of a document, repetitions counted."""
    part = F.when(place < F.col("cut_place"), size).when(place == F.col("cut_place"), F.least(size, "cut_words"))
    return (F.col("whole") * size + F.coalesce(part, F.lit(0))).cast("bigint")


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select("doc_id", "source", words_in_text().alias("size"), seeded_order(seed).alias("place"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """One row per document with its ``size`` in words, its source's size and
    ``target``, and the words ``taken`` of it.

    A null text has no words; null sources form one source, last in order. Rows
    alike in doc_id and text share one place and fare alike. An empty table
    gives an empty result. Other columns are ignored.
    """
    sized = staged(sized_documents(docs, seed), "sizes")
    plan = mixing_plan(sized, repeating_weights(sized.select("source").distinct(), weights), max_epochs)
    joined = sized.join(plan.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
    return joined.select(
        "doc_id", "size", "source_size", "target", taken(F.col("size"), F.col("place")).alias("taken"), "source"
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_epochs: float = 3.0, seed: int = 7) -> DataFrame:
    """The mixed corpus with the columns of ``docs``, whatever their names: one row per
    repetition of a document. At most one document per source is cut, after a whole word, and
    its ``n_chars`` follows. Documents without words stay once where their
    source is taken whole at least once."""
    sized = staged(sized_documents(docs, seed), "sizes")
    plan = mixing_plan(sized, repeating_weights(sized.select("source").distinct(), weights), max_epochs)
    plan = plan.select(F.col("source").alias("planned"), "whole", "cut_place", "cut_words")
    rows = docs.select(whole_row(docs), "text", "source", seeded_order(seed).alias("place"))
    whole = F.col("whole") + F.when(F.col("place") < F.col("cut_place"), 1).otherwise(0)
    cut = F.when((F.col("place") == F.col("cut_place")) & (F.col("cut_words") > 0), F.array("cut_words")).otherwise(F.array().cast("array<bigint>"))
    repeats = F.concat(F.array_repeat(F.lit(-1).cast("bigint"), whole.cast("int")), cut)
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("planned"))).select("row", "text", F.explode(repeats).alias("words"))
    tokens = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    leading = F.when(F.col("text").rlike("^" + SPACES), 1).otherwise(0)
    first = F.array_join(F.slice(tokens, F.lit(1), (F.col("words") + leading).cast("int")), "")
    whole = F.col("words") < 0
    rows = rows.select("row", "words", F.when(whole, F.col("text")).otherwise(first).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(whole, F.col("row.n_chars")).otherwise(F.length("text"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])
