"""Personal data by weak supervision.

Three labelers look at every candidate span: its format, lists of known
prefixes and names, and cue words around it. None is right all the time.
Expectation-maximisation over how often they agree estimates each one's
reliability and a probability per voting pattern; a logistic span classifier
trained on these decides the candidates that have no strict format. Spans in a
strict format are always reported.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import staged

#: Reported kinds, in report order; the first four have a strict format.
KINDS = ("email", "ip", "card", "phone", "national_id", "iban")
STRICT_KINDS = KINDS[:4]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\)|0[0-9]{1,4})[\x20/-][0-9]{3,4}(?:[\x20-]?[0-9]{2,4}){1,2}(?![0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_MARKS = re.compile(r"[0-9@]")

#: Card issuers' first digits.
_ISSUERS = ("34", "35", "36", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
#: Countries that use the account number format.
_IBAN_COUNTRIES = frozenset("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK".split())
#: Words near a span that speak for its kind, in the corpus's languages.
_CUES = {
    "email": ("mail", "contact", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "address", "adresse", "server"),
    "card": ("card", "karte", "carte", "tarjeta", "visa"),
    "phone": ("phone", "tel", "call", "fax", "mobil", "anruf", "llam"),
    "national_id": ("ssn", "social", "security", "ausweis", "identi"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
}
#: Words that speak for some other kind of number.
_COUNTER_CUES = ("version", "order", "invoice", "isbn", "page", "seite", "rechnung", "facture")


def _checksum(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _is_byte(digits: str) -> bool:
    return len(digits) < 4 and int(digits or "0") < 256


def _emails(text: str):
    """Addresses left to right: the longest local part before each @ that has a domain."""
    free = 0
    for match in iter(lambda: _DOMAIN.search(text, free), None):
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield start, match.end()
            free = match.end()
        else:
            free = match.start() + 1


def _account_check(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans in a strict format: e-mail and IP addresses, card numbers with a right
    checksum, and international phone numbers."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p.lstrip("0")) for p in m[0].split("."))]
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _checksum(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def _loose_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Further candidates, each with whether its format is a telling one."""
    found = [("phone", *m.span(), True) for m in _LOCAL_PHONE.finditer(text)]
    found += [("national_id", *m.span(), True) for m in _NATIONAL.finditer(text)]
    found += [("iban", *m.span(), _account_check(m[0])) for m in _IBAN.finditer(text)]
    for m in _NUMBER.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= sum(c.isdigit() for c in m[0]) <= 19:
            found.append(("card", *m.span(), False))
    return found


def _known(kind: str, value: str) -> int:
    """The list labeler's vote: known issuers, countries and number ranges."""
    if kind == "email":
        return 1 if value.rpartition(".")[2].isalpha() else -1
    if kind == "ip":
        return -1 if value.split(".")[0] in ("0", "127", "255") else 1
    if kind == "card":
        return 1 if value.startswith(_ISSUERS) else -1
    if kind == "iban":
        return 1 if value[:2] in _IBAN_COUNTRIES else -1
    if kind == "national_id":
        return -1 if value[:3] in ("000", "666") or value[0] == "9" else 1
    return 0


class _Free:
    """The characters of a text that no span has taken yet, a byte for each."""

    def __init__(self, text: str, spans):
        self.used = bytearray(len(text))
        for start, end in spans:
            self.used[start:end] = b"\1" * (end - start)

    def take(self, start: int, end: int) -> bool:
        if self.used.find(1, start, end) >= 0:
            return False
        self.used[start:end] = b"\1" * (end - start)
        return True


def candidates(text: str) -> list[tuple[str, int, int, bool, int]]:
    """(kind, start, end, strict, pattern); the pattern packs the kind and the three votes."""
    if not _MARKS.search(text):
        return []
    strict = strict_spans(text)
    found = [(*span, True, True) for span in strict]
    free = _Free(text, ((start, end) for _, start, end in strict))
    found += [(kind, start, end, False, telling) for kind, start, end, telling in _loose_spans(text) if free.take(start, end)]
    out = []
    for kind, start, end, sure, telling in found:
        near = text[max(0, start - 40) : start].lower()
        cue = any(c in near for c in _CUES[kind]) - any(c in near for c in _COUNTER_CUES)
        votes = (1 if telling else -1, _known(kind, text[start:end]), cue)
        pattern = KINDS.index(kind)
        for vote in votes:
            pattern = 3 * pattern + vote + 1
        out.append((kind, start, end, sure, pattern))
    return sorted(out, key=lambda f: (KINDS.index(f[0]), f[1]))


def accepted_patterns(counts: dict[int, int], threshold: float = 0.5) -> list[int]:
    """Patterns that the span classifier takes for personal data.

    ``counts`` says how many candidates have each pattern; there are at most
    27 per kind.
    """
    if not counts:
        return []
    patterns = np.array(sorted(counts))
    weight = np.array([counts[p] for p in patterns], float)
    votes = np.stack([patterns // 9 % 3, patterns // 3 % 3, patterns % 3], axis=1)
    chosen = np.eye(3)[votes]  # pattern, labeler, vote
    belief = 1 / (1 + np.exp(-(votes - 1).sum(axis=1)))
    while True:
        share = np.clip((weight * belief).sum() / weight.sum(), 1e-3, 1 - 1e-3)
        odds = np.full(len(patterns), np.log(share / (1 - share)))
        for side, sign in ((belief, 1), (1 - belief, -1)):
            rates = np.einsum("p,plv->lv", weight * side, chosen) + 1.0
            rates /= rates.sum(axis=1, keepdims=True)
            odds += sign * np.einsum("plv,lv->p", chosen, np.log(rates))
        new = 1 / (1 + np.exp(-odds))
        moved, belief = np.abs(new - belief).max(), new
        if moved < 1e-6:
            break
    kinds = np.eye(len(KINDS))[patterns // 27]
    inputs = np.hstack([votes - 1.0, kinds])
    weight /= weight.sum()
    theta = np.zeros(inputs.shape[1])
    for _ in range(50):  # Newton steps of a ridge-penalised, hence well-posed, fit
        p = 1 / (1 + np.exp(-inputs @ theta))
        gradient = inputs.T @ (weight * (p - belief)) + 1e-3 * theta
        hessian = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(len(theta))
        theta -= np.linalg.solve(hessian, gradient)
    return [int(p) for p in patterns[inputs @ theta > np.log(threshold / (1 - threshold))]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, strict, spans), both arrays of (kind, start, end)
    by kind in report order, then start, in code points, ends exclusive.

    ``strict`` has the spans in a strict format, ``spans`` those and what the
    classifier adds. A null or empty text has none. Repeated rows are each
    reported. An empty table gives an empty result.
    """
    import pyarrow as pa

    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()), ("pattern", pa.int32())])
    names = [f.name for f in item]

    def scan(batches):
        for batch in batches:
            found = [[dict(zip(names, c)) for c in candidates(t or "")] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(item))], ["doc_id", "found"])

    kind = "doc_id bigint, found array<struct<kind:string,start:int,end:int,strict:boolean,pattern:int>>"
    rows = staged(docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(scan, kind), "candidates")
    counted = rows.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().collect()
    taken = accepted_patterns({r["pattern"]: r["count"] for r in counted})

    def spans(keep):
        kept = F.filter("found", keep)
        return F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return rows.select(
        "doc_id",
        spans(lambda s: s["strict"]).alias("strict"),
        spans(lambda s: s["strict"] | s["pattern"].isin(*taken)).alias("spans"),
    )
