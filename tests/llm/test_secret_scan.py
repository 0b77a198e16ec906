"""The credentials in these tests are made up."""

import random
import re

from fraudlens.llm.secret_scan import PLAIN_KINDS, checksum, find_secrets, scan_secrets

PATTERNS = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), lambda m: len(m[2]) >= 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32),
}


def plain_search(text):
    found = [(m.start(), i, k, m.end()) for i, (k, (pattern, keep)) in enumerate(PATTERNS.items()) for m in pattern.finditer(text) if keep(m)]
    return [f"{k}:{start}:{end}" for start, _, k, end in sorted(found)]


def test_agrees_with_a_plain_search():
    rng = random.Random(6)
    parts = ["password", "PassWd", "secret", "token", "api_key", "APIKEY", "AKIA", "İ", "ſecret", "toKen", "=", ": ", '"', "'", " ", "abc123", "ABCDEF012345",
             "0123456789abcdef", "deadbeef", "é", "-", "\n", "ghp_", "xyz_.=+/"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert [str(s) for s in find_secrets(text) if s.kind in PLAIN_KINDS] == plain_search(text), repr(text)


def test_checksums_tell_tokens_from_look_alikes():
    body = "a1B2c3D4e5" * 3
    good, bad = f"ghp_{body}{checksum(body)}", f"ghp_{body}AAAAAA"
    assert [str(s) for s in find_secrets(f"é {good} {bad} x{good}y npm_{good[4:]}")] == ["github:2:42", f"npm:{2 + 41 + 41 + 43}:{2 + 41 + 41 + 43 + 40}"]


def test_rows(spark):
    rows = [(1, None, "a"), (2, "", "a"), (None, "token = abcdefgh12", "a"), (3, "x" * 300_000 + " secret:'0123456789'", "a")]
    got = {r.doc_id: r for r in scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()}
    assert len(got) == 4 and got[1].spans == got[2].spans == "" and got[None].n_assign == 1
    assert got[3].spans == "assign:300001:300019" and got[1].base_sha256.startswith("e3b0c442")
    assert scan_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []
