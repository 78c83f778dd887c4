"""Secrets in text: patterns propose them, and decoding confirms their structure.

Plain patterns report assignments, access keys and long hex strings. Beyond these, every
base64 or hex run that could hold a key is decoded, and reported only if the bytes parse: a
DER key whose nested lengths add up, an OpenSSH private key, or a signed token whose header
is a JSON object that names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "token")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# A line break with the spaces around it; JSON and source code write the break as an escape.
BREAK = re.compile(r"[\x20\t]*+(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*+")
# Hex or base64 of 40 characters or more, with the lines that may follow. An escape right before is left out.
HEX_LINES = re.compile(rf"(?:\\[nrt])?([0-9A-Fa-f]{{40,}}+(?:{BREAK.pattern}[0-9A-Fa-f]++)*+)")
BASE64_LINES = re.compile(rf"(?:\\[nrt])?([A-Za-z0-9+/]{{40,}}+(?:{BREAK.pattern}[A-Za-z0-9+/]++)*+={{0,2}})")
# A header in base64 starts with a brace, then a quote or white space.
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])e[yw][A-Za-z0-9_-]++\.[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+")

_OPENSSH = b"openssh-key-v1\0"
_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _der(data: bytes, at: int, end: int) -> tuple[int, int, int] | None:
    """Tag, first and last byte of the DER element at ``at``, if it lies before ``end``."""
    if at + 2 > end:
        return None
    tag, size, at = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or at + n > end:
            return None
        size, at = int.from_bytes(data[at : at + n], "big"), at + n
    return (tag, at, at + size) if at + size <= end else None


def key_size(data: bytes) -> int:
    """Bytes of the key that ``data`` starts with; 0 if it starts with none.

    A DER key is a sequence whose elements fill it exactly: a version number followed by a
    number, an octet string or an algorithm, or an algorithm followed by a bit string.
    """
    if data.startswith(_OPENSSH):
        at = len(_OPENSSH)
        for _ in range(3):  # cipher, key derivation and its options, each with its length
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return len(data) if at + 4 <= len(data) else 0
    top = _der(data, 0, len(data))
    if not top or top[0] != 0x30:
        return 0
    tags, at = [], top[1]
    while at < top[2]:
        part = _der(data, at, top[2])
        if not part:
            return 0
        if part[0] == 0x30:
            inner = _der(data, part[1], part[2])
            if not inner or inner[0] not in (0x06, 0x02):
                return 0
        tags.append(part[0])
        at = part[2]
    known = tags[:2] in ([0x02, 0x02], [0x02, 0x04], [0x02, 0x30]) and len(tags) >= 3 or tags == [0x30, 0x03]
    return top[2] if known else 0


def _encoded_size(code: str, at: int, chars: int, group: int) -> int:
    """Characters from ``at`` on that encode a key; 0 if they encode none.

    ``chars`` characters stand for ``group`` bytes: 2 for 1 in hex, 4 for 3 in base64.
    """

    def decode(part: str) -> bytes:
        part = part.rstrip("=")
        part = part[: len(part) - (len(part) % 2 if chars == 2 else len(part) % 4 == 1)]
        return bytes.fromhex(part) if chars == 2 else base64.b64decode(part + "=" * (-len(part) % 4))

    head = decode(code[at : at + 24])
    if head[:1] == b"\x30":
        top = _der(head, 0, len(code))
        code = code[at : at + -(-top[2] // group) * chars] if top else ""
    elif head.startswith(_OPENSSH):
        code = code[at:]
    else:
        return 0
    return min(-(-key_size(decode(code)) // group) * chars, len(code))


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every key in hex or base64. It may begin on any line of a run."""
    for pattern, chars, group in ((HEX_LINES, 2, 1), (BASE64_LINES, 4, 3)):
        for run in pattern.finditer(text):
            breaks = [m.span() for m in BREAK.finditer(text, *run.span(1))]
            lines = list(zip([run.start(1)] + [b for _, b in breaks], [a for a, _ in breaks] + [run.end(1)]))
            code = "".join(text[a:b] for a, b in lines)
            at = left = 0  # characters of the code before this line, and those of a key still to come
            for start, end in lines:
                if not left and (left := _encoded_size(code, at, chars, group)):
                    first = start
                at += end - start
                if left:
                    last = start + min(left, end - start)
                    left -= last - start
                    if not left:
                        yield first, last


def _signed_token(text: str) -> bool:
    header = text.split(".")[0]
    try:
        value = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("alg"), str)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the order of ``KINDS``."""
    text = text or ""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    spans += [("key", *span) for span in _encoded_keys(text)]
    spans += [("token", *m.span()) for m in TOKEN.finditer(text) if _signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, *, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with an array column ``into``: kind, start and end of every secret in the text.

    Positions are code points, end exclusive. A null text has no secrets. All rows and columns
    stay; a column that is already named ``into`` is replaced.
    """

    @F.arrow_udf(_SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py())] for t in texts], _SPANS_ARROW)

    return docs.withColumn(into, scan(F.col(text).cast("string")))


def joined(spans) -> F.Column:
    """kind:start:end of each span, with commas between."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: a count for each plain kind, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, into="found")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    plain = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )
