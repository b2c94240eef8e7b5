"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language. An unseen
word scores by its longest known character n-grams, from ``MAX_GRAM`` letters
down to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .frames import in_slices, staged, whole_row

MAX_GRAM = 5
#: Letters of a word whose n-grams are formed at a time.
_PIECE = 36
_MAX_CACHED = 400_000
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalpha())


class LogFrequencies(NamedTuple):
    """How frequent items are in each language. An item holds only the languages it
    occurs in, so the size grows with the languages and not with their square."""

    #: Log frequency, per language, of an item that the language lacks.
    unseen: tuple[float, ...]
    #: By item: (language, log frequency above ``unseen``) of each language that has it.
    above: dict[str, tuple[tuple[int, float], ...]]

    def mean(self, items: list[str]) -> list[float]:
        """Mean log frequency of known items in each language."""
        total = list(self.unseen)
        for item in items:
            for language, more in self.above[item]:
                total[language] += more / len(items)
        return total


class LanguageModel:
    """Per-language log frequencies of words and n-grams, and a cache of scored words."""

    def __init__(self, languages: list[str], words: LogFrequencies, grams: LogFrequencies):
        self.languages, self.words, self.grams = languages, words, grams
        self._start()

    def _start(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages) + 1), np.float32)

    def word_score(self, word: str) -> list[float] | None:
        """Log frequency per language; None for a word without letters."""
        word = word.strip(_EDGES).lower()
        if not any(map(str.isalpha, word)):
            return None
        if word in self.words.above:
            return self.words.mean([word])
        padded, found, grams = f"^{word}$", [], self.grams.above
        for at in range(len(padded) - 1):
            for size in range(min(MAX_GRAM, len(padded) - at), 0, -1):
                gram = padded[at : at + size]
                if gram in grams:
                    found.append(gram)
                    break
        return self.grams.mean(found) if found else [0.0] * len(self.languages)

    def _learn(self, words: set[str]) -> None:
        need = len(self.rows) + len(words)
        if need > len(self.scores):
            more = np.zeros((max(need, len(self.scores)), self.scores.shape[1]), np.float32)
            self.scores = np.concatenate([self.scores, more])
        for word in words:
            row = self.rows[word] = len(self.rows)
            score = self.word_score(word)
            self.scores[row] = (*score, 1.0) if score is not None else 0.0

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Language and probability of each text; ``und`` with 0 without any letter."""
        languages, chances = [], []
        for text in texts:
            words = (text or "").split()
            total = np.zeros(len(self.languages) + 1)
            for at in range(0, len(words), 100_000):
                part = words[at : at + 100_000]
                rows = list(map(self.rows.get, part))
                if None in rows:
                    unseen = {w for w, r in zip(part, rows) if r is None}
                    if len(self.rows) + len(unseen) > _MAX_CACHED:
                        self._start()
                        unseen = set(part)
                    self._learn(unseen)
                    rows = list(map(self.rows.__getitem__, part))
                total += self.scores[rows].sum(axis=0, dtype=np.float64)
            if total[-1] and self.languages:
                odds = np.exp(total[:-1] - total[:-1].max())
                languages.append(self.languages[int(odds.argmax())])
                chances.append(float(odds.max() / odds.sum()))
            else:
                languages.append("und")
                chances.append(0.0)
        return languages, chances


def held_out(parts: int = 4, part: int = 2) -> Column:
    """Documents never used for training: one part in ``parts`` by the id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def _log_frequencies(counts: DataFrame, languages: list[str], least: int, most: int) -> LogFrequencies:
    """From (lang, item, n): the ``most`` most frequent items of each language, of those
    counted ``least`` times in all languages together."""
    in_all = F.sum("n").over(Window.partitionBy("item"))
    often = counts.withColumn("all", in_all).where(F.col("all") >= least)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "item"))
    chosen = often.withColumn("place", place).where(F.col("place") <= most).select("item").distinct()
    found = often.join(chosen, "item", "left_semi").groupBy("item").agg(F.collect_list(F.struct("lang", "n")).alias("counts"))
    index, totals, above = {lang: i for i, lang in enumerate(languages)}, [0] * len(languages), {}
    for item, by_language in found.collect():
        for lang, n in by_language:
            totals[index[lang]] += n
        above[item] = tuple((index[lang], math.log(2 * n + 1)) for lang, n in by_language)
    return LogFrequencies(tuple(math.log(0.5 / (total + len(above) + 1)) for total in totals), above)


def train_language_model(
    labelled: DataFrame, documents_per_language: int = 4_000, words_per_language: int = 20_000, grams_per_language: int = 20_000
) -> LanguageModel:
    """Learn from (text, lang) rows with a non-null lang.

    The fit reads a random sample of about ``documents_per_language`` texts of
    each language and keeps each language's most frequent words and n-grams, so the
    model's size depends on the number of languages alone. Texts are drawn by their
    hash. Words of
    any length count, as some scripts write whole phrases without a space: n-grams
    are formed in overlapping pieces of a word, each n-gram once.
    """
    counts = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], LogFrequencies((), {}), LogFrequencies((), {}))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, documents_per_language / counts[lang]))])
    drawn = labelled.where((F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)) < share[F.col("lang")])
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{M}'-]+"))
    counted = drawn.select("lang", words.alias("item")).where(r"item rlike '\\p{L}'").groupBy("lang", "item").agg(F.count(F.lit(1)).alias("n"))
    counted = staged(counted, "word-counts")
    padded = F.concat(F.lit("^"), "item", F.lit("$"))
    overlapping = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{1,{_PIECE + MAX_GRAM - 1}}})).{{1,{_PIECE}}}"), F.lit(1))
    piece = F.col("piece")
    places = F.sequence(F.lit(1), F.least(F.lit(_PIECE), F.length(piece) - 1))
    grams = F.flatten(F.transform(places, lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(MAX_GRAM), F.length(piece) - i + 1)), lambda n: F.substring(piece, i, n))))
    pieces = counted.select("lang", F.explode(overlapping).alias("piece"), "n").where("length(piece) > 1")
    pieces = pieces.select("lang", F.explode(grams).alias("item"), "n").groupBy("lang", "item").agg(F.sum("n").alias("n"))
    pieces = staged(pieces, "letter-groups")
    return LanguageModel(
        languages, _log_frequencies(counted, languages, 3, words_per_language), _log_frequencies(pieces, languages, 5, grams_per_language)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text alone.

    ``score`` is the probability of ``lang_pred``. A null text, or one without a
    letter, is ``und`` with score 0; so is every text where nothing was learned.
    """
    import pyarrow as pa

    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))

    def predict(batches):
        own = LanguageModel(*shared.value)
        for batch in batches:
            languages, chances = own.predict(chain.from_iterable(in_slices(batch.column(1))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(chances, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )


def predict_languages(docs: DataFrame) -> DataFrame:
    """One row per document with ``held_out``, ``lang_pred`` and ``score``, by a model
    learned from the labelled documents that are not held out."""
    model = train_language_model(docs.where(~held_out()).select("text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that are in no language: those without a letter. A
    short text that suits several languages stays, and so does every text with a
    letter where no language could be learned. Rows are filtered where they are
    read, so no text is shuffled."""
    import pyarrow as pa

    model = train_language_model(docs.where(~held_out()).select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.grams))
    text = docs.columns.index("text")

    def keep(batches):
        own = LanguageModel(*shared.value)
        for batch in batches:
            _, chances = own.predict(chain.from_iterable(in_slices(batch.column(0).field(text))))
            yield batch.filter(pa.array([c > 0 for c in chances], pa.bool_()))

    return docs.select(whole_row(docs)).mapInArrow(keep, StructType([StructField("row", docs.schema)])).select("row.*")
