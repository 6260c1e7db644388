"""Secrets against a plain search.  All credentials are made up for the tests."""

import hashlib
import random
import re
import string
from collections import Counter
from math import log2

from dimforge.llm.secrets import find_secrets, random_parts, secrets_of

KEY = "q8Zr2LmX0vTn5YbWc7KdE1uHs9Pj4GfA"


def test_windows_against_counting_each_anew():
    r = random.Random(1)
    for size in (0, 3, 23, 24, 25, 80, 300):
        for letters in ("ab", string.hexdigits, string.ascii_letters + string.digits):
            word = "".join(r.choice(letters) for _ in range(size))
            for least in (0.5, 3.0, 4.05):
                covered = set()
                for at in range(size - 23):
                    counts = Counter(word[at : at + 24]).values()
                    if sum(n / 24 * log2(24 / n) for n in counts) >= least:
                        covered.update(range(at, at + 24))
                assert {i for a, b in random_parts(word, least) for i in range(a, b)} == covered


def test_forms():
    text = f"é Password: 'hunter22' token=abc AKIA{'Q7' * 8} {'0f' * 12} api_key=token=12345678"
    found = secrets_of(text)
    assert [(k, text[a:b]) for k, a, b in found] == [
        ("assign", "Password: 'hunter22"), ("access", "AKIA" + "Q7" * 8), ("hex", "0f" * 12), ("assign", "api_key=token=12345678"),
    ]
    # A long s and a Kelvin sign are no letters of these names.
    assert secrets_of("paſſword=hunter22 toKen=hunter22 secret=abc12") == []


def test_random_strings_and_allowed_ones():
    text = f"see {KEY} or sha256-{KEY} or example{KEY}, secret={KEY}; Donaudampfschifffahrtsgesellschaftskapitaen"
    assert [(k, text[a:b]) for k, a, b in secrets_of(text)] == [("random-text", KEY), ("assign", f"secret={KEY}")]
    upper = hashlib.sha256(b"1").hexdigest().upper()
    assert ("random-hex", 0, 64) in secrets_of(upper)


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, "", "x"), (None, "token=abcdef", "x"), (None, "token=abcdef", "x"), (2, "\U0001f600 " + "a " * 500_000 + "token=abcdef", "x")]
    got = find_secrets(spark.createDataFrame(rows, "doc_id long, text string, secrets string"))
    assert got.columns == ["doc_id", "text", "secrets", "_secrets"]
    spans = sorted([tuple(s) for s in r._secrets] for r in got.collect())
    assert spans == [[], [], [("assign", 0, 12)], [("assign", 0, 12)], [("assign", 1_000_002, 1_000_014)]]
    assert find_secrets(got.limit(0)).count() == 0


def test_no_form_is_lost_among_many(spark):
    r = random.Random(3)
    text = " ".join(r.choice(["secret=", "abcdef", "AKIA", "0" * 30, "token:", "\n", KEY]) for _ in range(2_000))
    plain = [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    assert [s for s in secrets_of(text) if s[0] == "hex"] == plain
