"""Token ids of whole texts, word by word.

The vocabularies used here split at white space before they merge, so a text's
ids are its words' ids in order. Words repeat a lot, which makes a dictionary
of encoded words several times faster than encoding every text afresh.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np

_CHUNK_CHARS = 250_000
#: Rows turned into Python texts at a time.
_SLICE_ROWS = 200
#: Words kept per generation of the cache; a worker holds two.
_MAX_WORDS = 400_000
#: A word that ends in ASCII punctuation: two pieces for the pre-tokenizer.
_TAILED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")
#: ``str.split`` takes these control characters for white space; tokenizers do not.
_CONTROL_SPACES = "\x1c\x1d\x1e\x1f"


def _stays_letters(word: str) -> bool:
    """Whether normalising leaves the word all letters. Some letters lower-case or
    decompose into a letter and a mark, which the pre-tokenizer parts."""
    return word.isascii() or (word.isalpha() and is_normalized("NFC", word))


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file whose tokens mark word ends.

    ``encode`` yields each text's ids as little-endian unsigned 32-bit bytes,
    the same ids as encoding the whole text without special tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        # Lower-case all-letter words need none of the file's normalising and splitting.
        # Both share one vocabulary in memory.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.normalizer = normalizers.NFC()
        self.plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        """Add unseen words. All-letter stems are encoded in one joined text
        and cut at the tokens that end a word."""
        known, older, tailed, stems = self.words, self.older, [], set()
        recall = older.get
        for word in words:
            ids = recall(word)
            if ids is not None:
                known[word] = ids
                continue
            plain = word.isalpha()
            if plain and word.islower() and _stays_letters(word):
                stems.add(word)
                continue
            parts = None if plain else _TAILED.fullmatch(word)
            stem, tail = parts.groups() if parts else (word, "")
            if stem.isalpha() and "Σ" not in stem and _stays_letters(stem.lower()):
                stem = stem.lower()
                tailed.append((word, stem, tail))
                if stem in older:
                    known[stem] = older[stem]
                elif stem not in known:
                    stems.add(stem)
                if tail and tail not in known:
                    known[tail] = self._direct(tail)
            else:
                known[word] = self._direct(word)
        order = list(stems)
        ids = np.array(self.plain.encode_batch_fast([" ".join(order)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.ends_word[ids]) + 1 if len(ids) else np.array([], int)
        if len(ends) == len(order):
            packed, last = ids.tobytes(), 0
            for stem, end in zip(order, (4 * ends).tolist()):
                known[stem] = packed[last:end]
                last = end
        else:
            for stem in order:
                known[stem] = self._direct(stem)
        for word, stem, tail in tailed:
            known[word] = known[stem] + known[tail] if tail else known[stem]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text; a null text has none."""
        at = 0
        while at < len(texts):
            start, chars = at, 0
            while at < len(texts) and (at == start or chars + len(texts[at] or "") <= _CHUNK_CHARS):
                chars += len(texts[at] or "")
                at += 1
            yield from self._chunk([t or "" for t in texts[start:at]])

    def encode_batches(self, batches: Iterator) -> Iterator[tuple]:
        """(id, token ids) for each row of Arrow batches with an id and a text column.
        A batch becomes Python texts slice by slice, so its texts are held only once."""
        for batch in batches:
            for at in range(0, batch.num_rows, _SLICE_ROWS):
                part = batch.slice(at, _SLICE_ROWS)
                yield from zip(part.column(0).to_pylist(), self.encode(part.column(1).to_pylist()))

    def _chunk(self, texts: list[str]) -> Iterator[bytes]:
        """Look every word up once; only the places of unseen words are revisited."""
        words, ends = [], []
        for text in texts:
            words += text.split()
            ends.append(len(words))
        if len(self.words) > _MAX_WORDS:
            self.older, self.words = self.words, {}
        found = list(map(self.words.get, words))
        gaps, at = [], -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            gaps.append(at)
        self._learn({words[i] for i in gaps})
        for i in gaps:
            found[i] = self.words[words[i]]
        start = 0
        for text, end in zip(texts, ends):
            odd = any(c in text for c in _CONTROL_SPACES)
            yield self._direct(text) if odd else b"".join(found[start:end])
            start = end
