"""Secret scans against plain patterns and on planted random strings.  All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest

from tickframe.llm import secret_scan

PLAIN = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def plain_spans(text: str) -> list[str]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, (pattern, keep)) in enumerate(PLAIN.items()) for m in pattern.finditer(text) if keep(m)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def table(spark, path, texts) -> str:
    spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_known_forms_equal_plain_patterns(spark, tmp_path):
    rng = random.Random(2)
    parts = ["password", "Passwd", "token", "API_KEY", "apikey", "secret", "=", ": ", "'", '"', " ", "=", "abc", "hunter.2", "AKIA", "ABCD1234WXYZ",
             "deadbeef00", "0123456789abcdef", "é", "𝔘", "\n", "x-y_z", "\x00"]
    texts = [None, "", "secret=token: abcdefgh", "a " * 50_000 + "token=" + "z" * 100_000, *["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]]
    found = {r.doc_id: r for r in secret_scan.document_secrets(spark, table(spark, tmp_path, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want, r = plain_spans(text or ""), found[i]
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == want, text
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(kind) for s in want) for kind in PLAIN)


def test_random_strings_are_told_from_names_and_numbers(spark):
    rng = random.Random(3)
    base64 = string.ascii_letters + string.digits + "+/"
    planted = ["".join(rng.choices(base64, k=40)) for _ in range(100)] + ["".join(rng.choices("0123456789ABCDEF", k=32)) for _ in range(100)]
    ordinary = ["internationalisation", "getElementsByTagNameAndAttribute", "usr/local/share/applications", "4111111111111111", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                "2024-01-02-2024-01-31", "z" * 24, "INTERNATIONALISATION", "0123456789abcdefghij", "some_long_variable_name_2"] * 20
    docs = spark.createDataFrame([(i, f"é see {w}, now") for i, w in enumerate(planted + ordinary)], "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    hits = [i for i, w in enumerate(planted) if found[i] == [(6, "random", 6 + len(w))]]
    assert len(hits) >= 190
    assert not [w for i, w in enumerate(ordinary, len(planted)) if found[i]]


@pytest.mark.parametrize("rows", [[], [(None, "token=abcdefg"), (None, "token=abcdefg"), (3, None)]])
def test_rows_without_id_and_none(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.find_secrets(docs).collect()
    assert sorted((str(r.doc_id), len(r.spans)) for r in found) == sorted((str(i), int(t is not None)) for i, t in rows)
