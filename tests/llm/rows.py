"""Documents that the corpus tests build: all of them are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, target string, point string, words string"
SYLLABLES = "ka lo mi ne ru sha to vel win zor ble thi ort".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) + draw.choice(["", "", "", ",", ".", ".\n"]) for _ in range(words)]
    return " ".join(text).capitalize()


def documents(spark):
    """Null, empty and very long texts, null keys, ties, copies, near copies and
    columns whose names clash with those the operators add."""
    texts = [None, "", "  \t\n", "one", "a b c", "Ünï cöde ÇA naïve İstanbul ΣΑΣ", "x\x1cy z", "snow ☃ 🎉 éa", prose(1, 30_000)]
    texts += [prose(i, 40 + 7 * i) for i in range(60)]
    texts += [prose(3, 61).replace(" ", "  \n")] * 3 + [prose(5, 75)] * 4
    long = prose(77, 900).split()
    for i in range(25):  # near copies: one changed word each
        long_copy = list(long)
        long_copy[30 * i] = f"changed{i}"
        texts.append(" ".join(long_copy))
    rows = [
        (i, t, ("aa", "bb", None)[i % 3], None if i % 11 == 0 else f"s{min(i % 7, 3)}", len(t or ""), "x", "y", "z", "w")
        for i, t in enumerate(texts)
    ]
    rows += [rows[12], rows[12], (None, prose(9, 103), None, None, 5, None, None, None, None), (None, None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
