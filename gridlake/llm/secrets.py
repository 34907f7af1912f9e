"""Secret scanning: fixed patterns plus a token-efficiency test that exposes random strings.

A tokenizer packs ordinary words into few tokens of several characters.  A
random key has no such words, so it takes a token for every character or two.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.llm.common import table
from gridlake.llm.vocabulary import load_encoding, tokenizer_folder

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 20
# A run with a letter; numbers and ruled lines are not random strings.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
PART = re.compile(r"[A-Za-z0-9]+")
# Digests (MD5, SHA-1, SHA-2 in hex, and prefixed ones), UUIDs, and dates or numbers joined by dashes.
IDENTIFIER = (
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]+(?:[-_/][0-9A-Z]+)+)")
KNOWN = re.compile(IDENTIFIER + r"\Z")
UUID_OR_DIGEST = re.compile(r"(?<![A-Za-z0-9])" + IDENTIFIER.rpartition("|")[0] + r")(?![A-Za-z0-9])")
CHARS_PER_TOKEN = 2.0

Span = tuple[int, int, str]


def _outside(start: int, end: int, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What the spans ``taken``, sorted by start, leave of ``start`` to ``end``, without rests too short for a key."""
    free = []
    for first, last in [*taken, (end, end)]:
        if first - start >= SHORTEST:
            free.append((start, first))
        start = max(start, last)
    return free


def _random_spans(run: str, vocabulary: str, chars_per_token: float) -> list[tuple[int, int]]:
    """The random strings in a run: all of it, or else those between readable words that separators join to them.

    Each part between separators scores by how many tokens it takes beyond those
    of readable text.  The neighbouring parts with the highest sum are a random
    string if the sum is positive; then what lies before and after is searched.
    """
    encoding = load_encoding(vocabulary)
    if KNOWN.match(run):
        return []
    if len(run) < chars_per_token * len(encoding.encode_ordinary(run)):
        return [(0, len(run))]
    found = []
    todo = [[(m.start() + start, m.end() + start, chars_per_token * len(encoding.encode_ordinary(m[0])) - len(m[0]))
             for m in PART.finditer(run[start:end])]
            for start, end in _outside(0, len(run), [m.span() for m in UUID_OR_DIGEST.finditer(run)])]
    while todo:
        parts = todo.pop()
        sums = [0.0, *accumulate(score for _, _, score in parts)]
        best, span, lowest, first = 0.0, None, 0, 0
        for last, (_, end, _) in enumerate(parts):
            while first <= last and end - parts[first][0] >= SHORTEST:
                lowest = first if sums[first] < sums[lowest] else lowest
                first += 1
            if first and sums[last + 1] - sums[lowest] > best:
                best, span = sums[last + 1] - sums[lowest], (lowest, last)
        if span:
            start, end = parts[span[0]][0], parts[span[1]][1]
            if re.search("[A-Za-z]", run[start:end]) and not KNOWN.match(run[start:end]):
                found.append((start, end))
            todo += [parts[:span[0]], parts[span[1] + 1:]]
    return found


def find_secrets(text: str | None, vocabulary: str, chars_per_token: float = CHARS_PER_TOKEN) -> list[Span]:
    """Spans ``(start, end, kind)`` in code points, by start and then by the order of ``KINDS``.

    ``assign``, ``access`` and ``hex`` are pattern matches.  ``random`` is a
    string of at least 20 characters with a letter that yields fewer than
    ``chars_per_token`` characters a token, is no known digest or identifier and
    lies outside the pattern matches.  Null and empty texts have no spans.
    """
    if not text:
        return []
    spans: list[Span] = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        spans += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    patterns = sorted((start, end) for start, end, _ in spans)
    place = 0
    for match in CANDIDATE.finditer(text):
        while place < len(patterns) and patterns[place][1] <= match.start():
            place += 1
        last = bisect_left(patterns, (match.end(),), place)
        taken = patterns[place:last]
        for start, end in _outside(*match.span(), taken):
            if re.search("[A-Za-z]", text[start:end]):
                spans += [(start + s, start + e, "random") for s, e in _random_spans(text[start:end], vocabulary, chars_per_token)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, vocabulary: str | None = None,
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """Add ``secrets``, an array of ``start, end, kind``, to ``docs``; whole texts are scanned.

    Null and empty texts get an empty array.  A column named ``secrets`` is replaced.
    """
    folder = vocabulary or tokenizer_folder()

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t, folder, chars_per_token)]
                          for t in texts], dtype=object)

    return docs.withColumn("secrets", scan(F.col("text").cast("string")))


def redact(docs: DataFrame, vocabulary: str | None = None, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark`` and set ``n_chars`` of changed rows; all rows stay.

    Overlapping spans are replaced together.  Null texts stay null.
    """
    folder = vocabulary or tokenizer_folder()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            parts, done = [], 0
            for start, end, _ in find_secrets(text, folder):
                if start >= done:
                    parts += [text[done:start], mark]
                done = max(done, end)
            return "".join(parts) + text[done:] if parts else text
        return pd.Series([one(t) for t in texts], dtype=object)

    cleaned = docs.withColumn("_clean", clean("text"))
    columns = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = (F.when(F.col("_clean").eqNullSafe(F.col("text")), F.col("n_chars"))
                              .otherwise(F.length("_clean").cast(docs.schema["n_chars"].dataType)))
    return cleaned.withColumns(columns).drop("_clean")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: a count per pattern, a digest of the pattern spans, and all spans."""
    def joined(spans):
        return F.concat_ws(",", F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    found = scan_secrets(table(spark, root, "documents").select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
