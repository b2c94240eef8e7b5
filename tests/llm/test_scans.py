"""Secret and personal-data scans against plain searches. All credentials,
addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from glassbox.llm import jobs, personal_data, secrets

from .rows import documents, empty

PIECES = [
    "token = ", "secret=token: ", "API_KEY:'", "Password", "passwd=ab", "AKIA" + "Q7" * 9, "AKIAX", "deadbeef" * 4, "0123456789abcdef", "=", '"', " ",
    "ann.b+c@mail.example.org", "@", "a@b", "x_@y.z_w@v.uu", "..@..", "10.2.3.4", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112",
    "378282246310005", "+1 (555) 010-9999", "+49 30 12", "+", "-", "7", "12", "é", "\n", "word", "ſecret=abcdefgh", "eyJ",
]
PIECES = [p for p in PIECES if p]


def strings(count: int):
    draw = random.Random(11)
    return ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(count)]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_secret_kinds_match_their_patterns():
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    assign = re.compile(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for text in strings(4000):
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [s for s in secrets.find_secrets(text) if s[0] in ("assign", "access", "hex")]
        assert sorted(got) == sorted(want), text
        assert [s[1] for s in got] == sorted(s[1] for s in got)


def test_strict_personal_data_matches_its_patterns():
    for text in strings(4000):
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                want.append(("card", *m.span()))
        want += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
        assert sorted(personal_data.strict_spans(text)) == sorted(want), text
        assert [(c[0], c[1], c[2]) for c in personal_data.candidates(text) if c[3]] == sorted(want, key=lambda s: (personal_data.KINDS.index(s[0]), s[1]))


def test_reliable_votes_decide():
    """Made-up counts: phone candidates whose votes agree, and ones without support."""
    pattern = lambda kind, *votes: ((personal_data.KINDS.index(kind) * 3 + votes[0] + 1) * 3 + votes[1] + 1) * 3 + votes[2] + 1
    good, bad = pattern("phone", 1, 1, 1), pattern("card", -1, -1, 0)
    taken = personal_data.accepted_patterns({good: 500, pattern("email", 1, 1, 0): 900, bad: 800, pattern("card", -1, -1, -1): 100})
    assert good in taken and bad not in taken
    assert personal_data.accepted_patterns({}) == []


def test_ledger_scans_each_blob_once_per_rule_version(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    versions = [("a.txt", 1, "token = abcdef"), ("a.txt", 2, "clean"), ("b.txt", 1, "token = abcdef"), ("c.txt", 1, None)]
    schema = "path string, version int, text string"
    first = secrets.scan_versions(spark.createDataFrame(versions, schema), ledger).collect()
    assert sorted((r.path, r.version, len(r.findings)) for r in first) == [("a.txt", 1, 1), ("a.txt", 2, 0), ("b.txt", 1, 1), ("c.txt", 1, 0)]
    assert spark.read.parquet(ledger).count() == 3
    again = spark.createDataFrame([*versions, ("d.txt", 1, "new")], schema)
    assert secrets.scan_versions(again, ledger).count() == 5
    assert spark.read.parquet(ledger).count() == 4
    secrets.scan_versions(again, ledger, rules="next").count()
    assert spark.read.parquet(ledger).count() == 8


def plain_kinds(text, kinds):
    """Strict spans by a plain search, by kind as listed, then start."""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = {
        "assign": (rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [(kind, *m.span()) for kind in kinds for m in re.finditer(rules[kind][0], text) if rules[kind][1](m)]


def test_job_columns_match_a_plain_search(spark, tmp_path):
    texts = [None, "", *strings(600)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    written = lambda spans: ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
    for job, kinds, by_start in ((jobs.scan_secrets, ("assign", "access", "hex"), True), (jobs.scan_personal_data, personal_data.STRICT_KINDS, False)):
        for row in job(spark, str(tmp_path)).collect():
            want = plain_kinds(texts[row.doc_id] or "", kinds)
            want = sorted(want, key=lambda s: s[1]) if by_start else want
            assert [row[f"n_{k}"] for k in kinds] == [sum(w[0] == k for w in want) for k in kinds]
            assert row.base_sha256 == hashlib.sha256(written(want).encode()).hexdigest(), texts[row.doc_id]
            spans = row.spans.split(",")
            assert {written([w]) for w in want} <= set(spans)


def test_long_texts_full_of_numbers():
    """Made-up numbers: very long ones, and very many."""
    assert [c[:3] for c in personal_data.candidates("1." + "0" * 5000 + ".1.1")] == [("ip", 0, 5006)]
    start = time.process_time()
    assert len(personal_data.candidates("030-12 0301 234 567 12-34 4111 1111 1111 1111 1.2.3.4 (030) 1234 5678 " * 60_000)) > 100_000
    assert time.process_time() - start < 60


def test_jobs_report_every_row(spark, tmp_path, monkeypatch):
    docs = documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for job in (jobs.scan_secrets, jobs.scan_personal_data):
        assert job(spark, str(tmp_path)).count() == docs.count()
    assert secrets.scan_versions(empty(spark), str(tmp_path / "none")).count() == 0
    assert personal_data.find_personal_data(empty(spark)).count() == 0
