"""Find credentials in texts by their form and by how random they look."""

from __future__ import annotations

import re
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.blocks import fresh

# What credentials look like: an assignment to a telling name, an access key id, a long hexadecimal number.
ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 6
FORMS = ("assign", "access", "hex")

# Strings are read through a window of this many characters; one that carries as many bits per character as a class asks looks random.
WINDOW = 24
CLASSES = {"random-hex": (re.compile(r"[0-9A-Fa-f]{24,}"), 3.0), "random-text": (re.compile(r"[A-Za-z0-9+/_-]{24,}"), 4.05)}
# Strings that look random and are no secret: digests named as such, alphabets, and what calls itself an example.
ALLOWED = re.compile(r"^(?:sha(?:1|256|384|512)|md5)-|abcdefgh|ABCDEFGH|0123456|example|sample|placeholder", re.IGNORECASE)

# n * log2(n) in units of 2 ** -32: whole numbers, so that adding and taking away leaves no error.
_BITS = [0, *(round(n * log2(n) * 2**32) for n in range(1, WINDOW + 2))]
_GAIN = [b - a for a, b in zip(_BITS, _BITS[1:])]


def random_parts(word: str, least: float, window: int = WINDOW) -> list[tuple[int, int]]:
    """Parts of an ASCII string that windows of ``least`` bits of entropy per character cover.

    Each step counts one character in and one out, so time grows with the
    length of the string alone.
    """
    most = (log2(window) - least) * window * 2**32
    codes, counts, total, found = word.encode("ascii"), [0] * 128, 0, []
    for at, code in enumerate(codes):
        if at >= window:
            old = codes[at - window]
            counts[old] -= 1
            total -= _GAIN[counts[old]]
        total += _GAIN[counts[code]]
        counts[code] += 1
        if total <= most and at + 1 >= window:
            if found and at + 1 - window <= found[-1][1]:
                found[-1] = found[-1][0], at + 1
            else:
                found.append((at + 1 - window, at + 1))
    return found


def secrets_of(text: str) -> list[tuple[str, int, int]]:
    """Secrets in ``text`` as (kind, start, end), by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if m.end(1) - m.start(1) >= SHORTEST]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found.sort(key=lambda s: s[1])
    # The furthest end of all spans up to each one tells what lies within a known secret.
    ends, extra, passed = [*accumulate((s[2] for s in found), max)], [], 0
    for kind, (form, least) in CLASSES.items():
        passed = 0
        for word in form.finditer(text):
            if ALLOWED.search(word[0]):
                continue
            for start, end in random_parts(word[0], least):
                start, end = start + word.start(), end + word.start()
                while passed < len(found) and found[passed][1] <= start:
                    passed += 1
                if not passed or ends[passed - 1] < end:
                    extra.append((kind, start, end))
    order = {kind: k for k, kind in enumerate([*FORMS, *CLASSES])}
    return sorted(found + extra, key=lambda s: (s[1], order[s[0]]))


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end), counted in characters, end exclusive.

    Kinds ``assign``, ``access`` and ``hex`` go by form.  ``random-hex`` and
    ``random-text`` are strings whose characters are spread as evenly as those
    of a random key; they are left out where a secret found by form covers them
    or the string is a known harmless one.  A null or empty text has no secrets.
    Each row is read by itself, so repeated rows and ids give repeated results.
    If ``docs`` has a column ``secrets``, the new one gets a leading underscore.
    """
    kind = "array<struct<kind:string,start:int,end:int>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf(kind)
    def scan(column: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in secrets_of(t.as_py() or "")] for t in column], arrow)

    (secrets,) = fresh(docs.columns, "secrets")
    return docs.withColumn(secrets, scan(F.col(f"`{text}`")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every text of ``documents``: how many of each form, and where all of them are."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in FORMS],
        F.sha2(_joined(of(*FORMS)).cast("binary"), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"),
    )
