"""Credentials in texts: keyword prefilter, anchored patterns, checksums.

An Aho-Corasick automaton finds all keywords of a text in one pass; patterns
are tried only where a keyword begins.  Long hexadecimal runs have no keyword;
they are met by looking at every eighth byte.  Tokens that carry a checksum
count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.textarrays import buffer, byte_set, parts
from tidewater.tables import table
from tidewater.util import ship_package

#: Kinds in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "github", "npm", "private_key")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Thirty random characters, then the CRC-32 of them in six base-62 digits.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----")

#: Lower-cased keywords and the kind whose pattern is tried at each.
KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github",
    "ghs_": "github", "ghr_": "github", "npm_": "npm", "-----begin ": "private_key",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "github": CHECKED, "npm": CHECKED, "private_key": PRIVATE_KEY}
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32

DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
SPANS = "array<struct<kind:string,start:int,end:int>>"


def checksum(value: str) -> str:
    """CRC-32 of the characters as six base-62 digits."""
    rest, digits = zlib.crc32(value.encode()), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = DIGITS[digit] + digits
    return digits


def counts(kind: str, match: re.Match) -> bool:
    """Whether a match of the kind's pattern is a finding."""
    if kind == "assign":
        return len(match[2]) >= MIN_VALUE
    if kind == "access":
        return len(match[0]) >= MIN_ACCESS
    if kind in ("github", "npm"):
        return checksum(match[1]) == match[2]
    return True


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (len(word), kind))
    found.make_automaton()
    return found


def ascii_lower(text: str) -> str:
    """A-Z lower-cased; the length never changes."""
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def hex_points(data: np.ndarray) -> np.ndarray:
    """Bytes that lie in every run of MIN_HEX or more hexadecimal digits: such
    a run covers four neighbouring multiples of eight."""
    step = MIN_HEX // 4
    mark = byte_set((0x30, 0x39), (0x61, 0x66))[data[::step]]
    if len(mark) < 4:
        return np.zeros(0, np.int64)
    return np.flatnonzero(mark[:-3] & mark[1:-2] & mark[2:-1] & mark[3:]) * step


def scan(text: str, keywords: ahocorasick.Automaton, hex_at: list[int]) -> list[tuple[int, int, str]]:
    """Findings of one text as (start, end, kind), sorted by start and kind.
    ``hex_at``: characters at which a long hexadecimal run may be."""
    spans, done = [], dict.fromkeys(KINDS, 0)
    hits = sorted((last - size + 1, kind) for last, (size, kind) in keywords.iter(ascii_lower(text)))
    for start, kind in hits:
        if start >= done[kind] and (match := PATTERNS[kind].match(text, start)):
            done[kind] = match.end()
            if counts(kind, match):
                spans.append((start, match.end(), kind))
    for at in hex_at:
        if at >= done["hex"]:
            start = at
            while start and text[start - 1] in "0123456789abcdef":
                start -= 1
            match = HEX.match(text, start)
            done["hex"] = match.end() if match else at + 1
            if match and match.end() - start >= MIN_HEX:
                spans.append((start, match.end(), "hex"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keywords = automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for part in parts(batches):
        column = part.column("text")
        data, begins = buffer(column)
        points = hex_points(data)
        owner = np.searchsorted(begins, points, side="right") - 1
        near: dict[int, list[int]] = {}
        if len(points):  # as characters of their texts; neighbouring points may lie in different runs
            characters = np.cumsum((data & 0xC0) != 0x80)
            places = characters[points] - characters[begins[owner]]
            for place, text in zip(places.tolist(), owner.tolist(), strict=True):
                near.setdefault(text, []).append(place)
        found = [[{"kind": k, "start": a, "end": b} for a, b, k in scan(text, keywords, near.get(i, []))]
                 for i, text in enumerate(column.to_pylist())]
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind)], names=["doc_id", "spans"])


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every text, one row per input row: doc_id and spans
    (kind, start, end; code points, end exclusive).  Null and empty texts have
    none; other columns are ignored."""
    ship_package()
    rows = docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(scanned, f"doc_id {dict(docs.dtypes)['doc_id']}, spans {SPANS}")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every text of ``documents``: counts by kind, a digest of
    the findings that need no checksum, and all spans."""
    found = find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
