"""Credentials in texts: known forms, and encoded keys and tokens confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "signed", "key")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{8,})\.([A-Za-z0-9_-]*)\.([A-Za-z0-9_-]*)")
#: A line break between parts of an encoded text, which may be indented or written out as in JSON.
_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|(?:\\+r)?\\+n)[\x20\t]*")
#: Base64 or hex text of 24 characters or more, which may be folded into lines. An n or r that belongs to a
#: written-out break before it is not part of it.
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_=-])(?!(?<=\\)[nrt])|(?<=\\[nrt]))[A-Za-z0-9+/_-]{24,}"
                      rf"(?:{_BREAK.pattern}[A-Za-z0-9+/_-]+)*={{0,2}}")
#: Beginnings of the identifiers of password-based encryption.
_ENCRYPTION = (bytes.fromhex("06092a864886f70d0105"), bytes.fromhex("060a2a864886f70d010c01"))


def _unbase64(text: str) -> bytes:
    text = "".join(text.split()).rstrip("=").translate({ord("-"): "+", ord("_"): "/"})
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def is_signed_token(header: str) -> bool:
    """Whether the first part of a dotted token decodes to a JSON object that names an algorithm."""
    try:
        found = json.loads(_unbase64(header))
    except ValueError:
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``; None if its length doesn't fit."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start:start + n]), start + n
    return (tag, start, start + size) if start + size <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes are a private key: OpenSSH's own format, or a DER sequence of version and key.

    In DER, the outer length must fit all bytes, the first element must be a small version number, and the
    others must fill the sequence exactly, with an integer, sequence or byte string after the version. An
    encrypted key has the method of encryption, which must be one by password, and a byte string.
    """
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19])
        return 0 < size <= len(data) - 19
    outer = _element(data, 0)
    if outer is None or outer[0] != 0x30 or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = _element(data, at)
        if part is None:
            return False
        parts.append((part[0], data[part[1]:part[2]]))
        at = part[2]
    if len(parts) == 2:
        return parts[0][0] == 0x30 and parts[0][1].startswith(_ENCRYPTION) and parts[1][0] == 0x04
    return len(parts) >= 3 and parts[0] in ((2, b"\0"), (2, b"\1")) and parts[1][0] in (0x02, 0x04, 0x30)


def _unhex(text: str) -> bytes:
    return bytes.fromhex(text) if len(text) % 2 == 0 and re.fullmatch("[0-9A-Fa-f]+", text) else b""


def _key_places(encoded: str) -> Iterator[tuple[int, int]]:
    """``start, end`` of the private keys in an encoded text; each starts a line.

    Lines before and after a key may look encoded too. A DER key tells its length, so it is tried up to the line
    that reaches it; OpenSSH's form up to the first line of another length than its first, with and without it.
    """
    breaks = list(_BREAK.finditer(encoded))
    starts, ends = [0, *(b.end() for b in breaks)], [*(b.start() for b in breaks), len(encoded)]
    lines = [encoded[i:j] for i, j in zip(starts, ends)]
    before = [0, *accumulate(map(len, lines))]
    done = 0
    for first, line in enumerate(lines):
        if first < done or len(line) < 24 or not line.startswith(("M", "b3Bl", "30", "6f70", "6F70")):
            continue
        decode, bits = (_unhex, 4) if line[0] in "36" else (_unbase64, 6)
        head = decode(line[:24])
        if head[:1] == b"\x30":
            n = head[1] & 0x7F if head[1] & 0x80 else 0
            size = 2 + n + (int.from_bytes(head[2:2 + n]) if n else head[1])
            end = bisect_left(before, before[first] - size * 8 // -bits)
            tried = [end] if end <= len(lines) else []
        elif head.startswith(b"openssh-key-"):
            other = next((i for i in range(first, len(lines)) if len(lines[i]) != len(line)), len(lines) - 1)
            tried = [other + 1, other]
        else:
            continue
        for end in tried:
            if end > first and is_private_key(decode("".join(lines[first:end]))):
                yield starts[first], ends[end - 1]
                done = end
                break


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in a text, in code points, by start and then in the order of KINDS.

    ``assign`` is a value given to a name such as password or api_key, ``access`` an access key id, ``hex`` a
    run of hex digits, ``signed`` a signed token whose header decodes, and ``key`` an encoded private key.
    """
    text = text or ""
    lower = text.lower()
    found = []
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("signed", *m.span()) for m in _SIGNED.finditer(text) if is_signed_token(m[1])]
    for m in _ENCODED.finditer(text):
        found += [("key", m.start() + start, m.start() + end) for start, end in _key_places(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan(docs: DataFrame, text_col: str = "text", spans_name: str = "secrets") -> DataFrame:
    """``docs`` with the spans of all secrets of each whole text in a further column.

    Null and empty texts have none. Repeated rows stay, an empty table gives an empty result, and a column that is
    already called ``spans_name`` is replaced.
    """

    @F.pandas_udf(SPANS)
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)] for t in texts],
                         dtype=object)

    return docs.withColumn(spans_name, secrets(F.col(text_col).cast("string")))
