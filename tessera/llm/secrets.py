"""Finding secrets, and confirming encoded ones by what they decode to."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm._text import by_bytes, id_and_text

KINDS = ("assign", "access", "hex", "token", "key")
# Texts without any of these hold no secret.
ANY_CANDIDATE = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}|[A-Za-z0-9+/_-]{32}|[0-9A-F]{32}|[A-Za-z0-9_-]{8}\.[A-Za-z0-9_-]{2,}\."

_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")
# Base64, also broken into lines of the same block, up to a closing armour line.
_ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}(?:\r?\n(?!-----)[A-Za-z0-9+/_-]+)*={0,2}")
_HEX_ANY = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Fa-f])")
_SSH_KEY = re.compile(rb"(?:ssh-|ecdsa-sha2-|sk-)[a-z0-9@.-]+")


def _decoded(text: str) -> bytes:
    """Base64 in either alphabet, with or without padding; empty if it isn't any."""
    text = re.sub(r"[\r\n=]", "", text).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return b""


def is_signed_header(part: str) -> bool:
    """Whether ``part`` decodes to the header of a signed token."""
    try:
        header = json.loads(_decoded(part))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def _element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the DER element at ``at``, if its length fits in ``data``."""
    if at + 2 > len(data):
        return None
    tag, length, at = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        if not 1 <= size <= 4 or at + size > len(data):
            return None
        length, at = int.from_bytes(data[at : at + size], "big"), at + size
    return (tag, at, at + length) if at + length <= len(data) else None


def is_der_key(data: bytes) -> bool:
    """Whether ``data`` is one DER sequence whose parts fill it and start as a private or public key does."""
    whole = _element(data, 0)
    if whole is None or whole[0] != 0x30 or whole[2] != len(data):
        return False
    tags, at = [], whole[1]
    while at < len(data):
        part = _element(data, at)
        if part is None:
            return False
        tags.append(part[0])
        at = part[2]
    # Version and numbers or octets (private keys), or algorithm and bit string (public).
    return len(tags) >= 2 and (tags[0] == 0x02 and tags[1] in (0x02, 0x04, 0x30) or tags[:2] == [0x30, 0x03])


def is_ssh_key(data: bytes) -> bool:
    """Whether ``data`` is an OpenSSH private key or length-prefixed fields led by a key type."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    fields, at = [], 0
    while at + 4 <= len(data):
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        if end > len(data):
            return False
        fields.append(data[at + 4 : end])
        at = end
    return at == len(data) and len(fields) >= 2 and bool(_SSH_KEY.fullmatch(fields[0]))


def is_key(data: bytes) -> bool:
    return is_der_key(data) or is_ssh_key(data)


def key_lengths(encoded: str, at: int) -> list[int]:
    """The numbers of bytes that a key starting at ``at`` may have by its own length fields."""
    head = _decoded(encoded[at : at + 8])
    if len(head) == 6 and head[0] == 0x30:
        size = head[1] & 0x7F if head[1] & 0x80 else 0
        return [2 + size + int.from_bytes(head[2 : 2 + size], "big") if size else 2 + head[1]] if size <= 4 else []
    first = _decoded(encoded[at : at + 64])
    private = first.startswith(b"openssh-key-v1\0")
    if not private and not _SSH_KEY.match(first[4:]):
        return []
    rest = encoded[at:]
    data, ends = _decoded(rest[: len(rest) - (len(rest) % 4 == 1)]), []
    end = 15 if private else 0
    while end + 4 <= len(data):
        # The fourth field of a private key is a bare count.
        start, end = end + 4, end + 4 + (0 if private and len(ends) == 3 else int.from_bytes(data[end : end + 4], "big"))
        if ends and not private and _SSH_KEY.fullmatch(data[start:end]):
            break  # The next key of a list.
        ends.append(end)
    return [n for n in ends[5 if private else 1 :] if n <= len(data)]


def keys_in_block(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Keys in lines of base64: the whole block, or else those that fill some of its lines."""
    if is_der_key(_decoded(text[start:end])):
        return [(start, end)]
    lines = [(start + m.start(), start + m.end()) for m in re.finditer("[^\r\n]+", text[start:end])]
    encoded = "".join(text[a:b] for a, b in lines).rstrip("=")
    begins = [0]
    for a, b in lines:
        begins.append(min(begins[-1] + b - a, len(encoded)))
    line_at, found, line = {n: k for k, n in enumerate(begins)}, [], 0
    while line < len(lines):
        at = begins[line]
        ends = [at - (-4 * n // 3) for n in key_lengths(encoded, at)]
        after = max((line_at[e] for e in ends if e in line_at and is_key(_decoded(encoded[at:e]))), default=line)
        if after > line:
            found.append((lines[line][0], lines[after - 1][1]))
        line = max(after, line + 1)
    # A private key whose fields are cut short still shows by its first words.
    return found or ([(start, end)] if is_key(_decoded(text[start:end])) else [])


def find_in(text: str) -> list[tuple[str, int, int, bool]]:
    """Secrets of one text as kind, start, end and whether decoding confirmed them."""
    spans = [("assign", *m.span(), False) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [("access", *m.span(), False) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span(), False) for m in _HEX.finditer(text)]
    spans += [("token", *m.span(), True) for m in _SIGNED.finditer(text) if is_signed_header(m[0].partition(".")[0])]
    spans += [("key", *span, True) for m in _ENCODED.finditer(text) for span in keys_in_block(text, *m.span())]
    spans += [("key", *m.span(), True) for m in _HEX_ANY.finditer(text) if len(m[0]) % 2 == 0 and is_key(bytes.fromhex(m[0]))]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and its ``secrets``: kind, start and end (code points), and ``decoded``.

    Kinds ``assign``, ``access`` and ``hex`` follow from their form. Kinds
    ``token`` (signed tokens) and ``key`` (DER or OpenSSH keys in base64 or
    hex) are reported only when the candidate decodes to a valid header or to
    nested fields whose lengths add up. One row comes back for each row given;
    a null or empty text has none. Other columns are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("decoded", pa.bool_())])
        for batch in by_bytes(batches):
            maybe = pc.match_substring_regex(batch["text"], ANY_CANDIDATE).to_pylist()
            rows = [
                [dict(zip(("kind", "start", "end", "decoded"), s, strict=True)) for s in find_in(text.as_py())] if hit else []
                for hit, text in zip(maybe, batch["text"], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(one))], ["doc_id", "secrets"])

    return id_and_text(docs).mapInArrow(find, "doc_id long, secrets array<struct<kind: string, start: long, end: long, decoded: boolean>>")


def run_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts by form and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"CAST(size(filter(secrets, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS[:3]]
    certain = F.expr(joined.format("filter(secrets, s -> NOT s.decoded)"))
    return found.select("doc_id", *counts, F.sha2(certain, 256).alias("base_sha256"), F.expr(joined.format("secrets")).alias("spans"))
