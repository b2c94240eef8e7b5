"""Quality rules as a learned decision list.

Sequential covering learns one rule after the other from labelled documents: a
conjunction of feature thresholds is grown until it covers no good document,
pruned on held-back labels, and kept if it stays precise there. The rules become
one ordered Spark expression, so scoring a corpus is a plain projection.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import WORDS, staged, text_or_empty

#: Length of the word windows that count as repeated.
WINDOW = 8
#: Features a rule may use, as expressions over :func:`measure_texts`.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "duplicate_lines_per_line": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
    "capital_share": "n_capitals / word_chars",
    "mean_word_chars": "word_chars / n_words",
}
#: Candidate thresholds per feature, as quantiles of the labelled documents.
QUANTILES = 32


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` or, with ``above`` false, ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value, limit = F.col(self.feature), F.lit(self.threshold)
        return value > limit if self.above else value <= limit


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def measure_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines, n_capitals).

    Words are runs without ASCII white space. ``n_repeat_words`` counts the words
    inside 8-word windows that occur more than once in their text: windows are
    hashed, and only texts with a repeated hash are sorted to find their places.
    """
    zero = F.lit(0).cast("bigint")
    has_word = r"[^\x20\x09-\x0D]"
    lines = docs.select("doc_id", text_or_empty().alias("text")).select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)).alias("words"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        (F.length("text") - F.length(F.regexp_replace("text", r"\p{Lu}+", ""))).cast("bigint").alias("n_capitals"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", ""))).alias("n_spaces"),
        F.length("text").alias("n_chars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(has_word)).alias("lines"),
    )
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))).otherwise(F.array().cast("array<int>"))
    hashed = lines.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        (F.col("n_chars") - F.col("n_spaces")).cast("bigint").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "n_capitals",
        F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, F.lit(WINDOW)))).alias("windows"),
    )
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.withColumn("placed", F.when(repeats, placed)).drop("windows")

    def repeated(x, i):
        last = F.size("placed") - 1
        before = F.when(i > 0, F.get("placed", i - 1)["h"] == x["h"])
        after = F.when(i < last, F.get("placed", i + 1)["h"] == x["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

    places = F.array_sort(F.transform(F.filter("placed", repeated), lambda x: x["i"]))
    ordered = ordered.withColumn("places", places).drop("placed")
    start = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
    union = F.aggregate("places", start, lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")))
    return ordered.withColumn("n_repeat_words", F.coalesce(union["n"].cast("bigint"), zero)).drop("places")


def with_features(measured: DataFrame) -> DataFrame:
    return measured.withColumns({name: F.coalesce(F.try_divide(*map(F.col, text.split(" / "))), F.lit(0.0)) for name, text in FEATURES.items()})


def _counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[str, list[tuple]]:
    """Per feature and interval between thresholds: (junk, good, least, greatest value)."""
    def placed(name: str, limits: list[float]) -> Column:
        below = F.filter(F.array(*map(F.lit, limits)), lambda limit: F.col(name) > limit)
        return F.struct(F.lit(name).alias("f"), F.size(below).alias("bin"), F.col(name).alias("v"))

    pairs = [placed(name, limits) for name, limits in thresholds.items()]
    table = (
        rows.select("junk", F.explode(F.array(*pairs)).alias("p"))
        .groupBy("p.f", "p.bin")
        .agg(F.sum("junk").alias("junk"), F.sum(1 - F.col("junk")).alias("good"), F.min("p.v").alias("lo"), F.max("p.v").alias("hi"))
    )
    found = {name: [(0, 0, None, None)] * (len(t) + 1) for name, t in thresholds.items()}
    for r in table.collect():
        found[r["f"]][r["bin"]] = (r["junk"], r["good"], r["lo"], r["hi"])
    return found


def _best_condition(counts: dict[str, list[tuple]]) -> tuple[Condition, int] | None:
    """The condition with the most information gain, its threshold midway between
    the values it parts, and how many good documents it still covers."""
    best = None
    for feature, bins in counts.items():
        junk, good = sum(b[0] for b in bins), sum(b[1] for b in bins)
        if not junk or not good:
            continue
        base = math.log2(junk / (junk + good))
        for cut in range(1, len(bins)):
            below = [b[3] for b in bins[:cut] if b[3] is not None]
            above = [b[2] for b in bins[cut:] if b[2] is not None]
            if not below or not above:
                continue
            for side, part in ((True, bins[cut:]), (False, bins[:cut])):
                p, n = sum(b[0] for b in part), sum(b[1] for b in part)
                gain = p * (math.log2(p / (p + n)) - base) if p else 0.0
                if gain > 1e-9 and (best is None or gain > best[0]):
                    best = gain, Condition(feature, side, (below[-1] + above[0]) / 2), n
    return best and best[1:]


def learn_rules(labelled: DataFrame, least_precision: float = 0.95, least_support: int = 5) -> list[Rule]:
    """An ordered list of rules that find junk, from rows with the features and ``junk`` 0/1.

    Two thirds of the labels grow the rules and one third prunes them. A rule
    must cover ``least_support`` pruning rows not yet covered, ``least_precision``
    of them junk; learning ends with the first that does not. Only counts per
    feature interval reach the driver.
    """
    rows = staged(labelled.select("junk", *FEATURES, (F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0).alias("grow")), "labelled")
    steps = [i / QUANTILES for i in range(1, QUANTILES)]
    cuts = rows.agg(*[F.percentile_approx(name, steps).alias(name) for name in FEATURES]).first()
    if cuts[0] is None:
        return []
    thresholds = {name: sorted(set(cuts[name])) for name in FEATURES}
    rules: list[Rule] = []
    while True:
        left = rows.where(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        rule: Rule = ()
        while found := _best_condition(_counts(left.where("grow").where(covers(rule)), thresholds)):
            rule += (found[0],)
            if not found[1]:
                break
        if not rule:
            return rules
        parts = [rule[: i + 1] for i in range(len(rule))]
        sums = left.where("not grow").agg(
            *[F.coalesce(F.sum(F.when(covers(part), value)), F.lit(0)) for part in parts for value in (F.col("junk"), 1 - F.col("junk"))]
        ).first()
        worth = [(sums[2 * i] - sums[2 * i + 1]) / max(1, sums[2 * i] + sums[2 * i + 1]) for i in range(len(parts))]
        best = worth.index(max(worth))
        junk, good = sums[2 * best], sums[2 * best + 1]
        if junk + good < least_support or junk < least_precision * (junk + good):
            return rules
        rules.append(parts[best])


def verdict(rules: list[Rule]) -> Column:
    """True for documents that no rule calls junk, as one ordered conditional expression."""
    if not rules:
        return F.lit(True)
    expression = F.when(covers(rules[0]), False)
    for rule in rules[1:]:
        expression = expression.when(covers(rule), False)
    return expression.otherwise(True)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``labels`` has (doc_id, quality), 1 for good. A text fails the base rule with
    fewer than 20 words, or with more than 30% of them in repeated windows; the
    learned rules judge the others. Null and empty texts have no words and fail.
    Without usable labels only the base rule counts. Labels that are null, or
    given twice for a document, weigh as they stand. An empty table gives an
    empty result.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    measured = staged(with_features(measure_texts(docs)).withColumn("base_failed", failed), "measured")
    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 0).cast("int").alias("junk"))
    rules = learn_rules(measured.where("not base_failed").join(known, "doc_id"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & verdict(rules)).alias("kept")
    )
