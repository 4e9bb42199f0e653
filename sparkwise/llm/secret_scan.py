"""Secrets in texts: named patterns, and encoded keys and tokens confirmed by their structure.

Patterns find assignments of passwords and tokens, cloud access ids and long
hexadecimal runs.  Beyond them, every long base64 or hexadecimal run is decoded and
reported only if it parses: private keys must be a DER sequence whose nested
lengths fit exactly and whose fields are those of a known key format, encrypted ones
included, or carry the OpenSSH key header; signed tokens must have a JSON header that
names an algorithm.

Base64 keys may be wrapped over lines, with or without BEGIN and END lines, and the
line breaks may be escaped, as in JSON.  The size that a key states about itself
says how many of the lines that follow belong to it.  Only the few bytes that state
sizes are decoded until they all fit, so the time grows with the text alone.

Spans are (kind, start, end) in code points, end exclusive.  Defined results: a null
or empty text has no spans.  Repeated rows are scanned alike.
"""

from __future__ import annotations

import binascii
import json
import re
from base64 import b64decode, urlsafe_b64decode
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkwise.sources.tables import read_table

KINDS = ("assign", "access", "hex", "key", "token")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# White space inside encoded data, plain or escaped; a slash may be escaped too.
BREAK = r"(?:\s|\\++(?:[nrt]|(?=/)))"
BREAKS = re.compile(BREAK)
PEM = re.compile(
    rf"-----BEGIN ([A-Z0-9]+ )*PRIVATE KEY-----((?:[A-Za-z0-9+/=]|{BREAK})++)-----END ([A-Z0-9]+ )*PRIVATE KEY-----"
)
# Encoded keys begin with one of these: a DER sequence or the OpenSSH header.
KEY_START = re.compile(r"(?:M[A-P]|b3Blbn)[A-Za-z0-9+/]{10,}")
INSIDE_RUN = re.compile(r"[A-Za-z0-9+/]\Z(?<!\\[nrt])")
BASE64_LINE = re.compile(rf"{BREAK}*+([A-Za-z0-9+/]+)")
PADDING = re.compile("={0,2}")
HEX_KEY = re.compile(r"[0-9a-fA-F]{64,}")
# A token begins at the first "eyJ" of its run of letters, so each run is read once.
SIGNED = re.compile(
    r"(?<![A-Za-z0-9_-])(?>[A-Za-z0-9_-]*?(?=eyJ))([A-Za-z0-9_-]{4,}+\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]*+)"
)

MIN_ASSIGNED = 12
MIN_KEY = 40
OPENSSH = b"openssh-key-v1\x00"
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
# No key format has more fields side by side.
MAX_FIELDS = 10
# Object ids of encryption by password begin with one of these: PKCS #5 and PKCS #12.
BY_PASSWORD = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))

# Gives some bytes of decoded data: from where, and how many.  They are fewer at the end.
Reader = Callable[[int, int], bytes]


def der_fields(read: Reader, at: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, start and end of consecutive DER values; none unless they fill the bytes up to ``end`` exactly."""
    fields = []
    while at < end:
        head = read(at, 6)
        width = head[1] & 0x7F if len(head) > 1 and head[1] & 0x80 else 0
        if len(fields) == MAX_FIELDS or len(head) < 2 + width or width > 4 or head[1] == 0x80:
            return []
        size = int.from_bytes(head[2 : 2 + width], "big") if width else head[1]
        at += 2 + width + size
        if at > end:
            return []
        fields.append((head[0], at - size, at))
    return fields


def is_private_key(read: Reader, size: int) -> bool:
    """Whether decoded bytes are a private key: OpenSSH, PKCS #1, PKCS #8 (plain or encrypted) or SEC 1."""
    if read(0, len(OPENSSH)) == OPENSSH:
        return True
    outer = der_fields(read, 0, size)
    if len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    fields = der_fields(read, *outer[0][1:])
    tags = [tag for tag, _, _ in fields]
    if tags == [SEQUENCE, OCTETS]:
        algorithm = der_fields(read, *fields[0][1:])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID and read(algorithm[0][1], 9).startswith(BY_PASSWORD)
    if len(tags) < 2 or tags[0] != INTEGER or fields[0][2] - fields[0][1] != 1:
        return False
    if tags[1] == INTEGER:
        return len(tags) >= 6 and set(tags[:6]) == {INTEGER}
    if tags[1] == OCTETS:
        return fields[1][2] - fields[1][1] >= 16
    if tags[1] == SEQUENCE and len(tags) >= 3 and tags[2] == OCTETS:
        algorithm = der_fields(read, *fields[1][1:])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def holds_private_key(data: bytes) -> bool:
    """The same for bytes at hand."""
    return is_private_key(lambda at, n: data[at : at + n], len(data))


def _decoded(text: str) -> bytes:
    try:
        return b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


class WrappedLines:
    """Base64 lines that follow each other from a place on, read as one encoding."""

    def __init__(self, text: str, at: int):
        self.begins, self.offsets, lines, total = [], [], [], 0
        while m := BASE64_LINE.match(text, at):
            self.begins.append(m.start(1))
            self.offsets.append(total)
            lines.append(m[1])
            total += len(m[1])
            at = m.end()
        self.offsets.append(total)
        self.letters, self.end = "".join(lines), at

    def letter(self, at: int) -> int:
        """Which letter of the encoding stands at a place of the text."""
        line = bisect_right(self.begins, at) - 1
        return self.offsets[line] + at - self.begins[line]

    def line_end(self, letter: int) -> int | None:
        """Where the line ends whose last letter comes before ``letter``; None in the middle of a line."""
        line = bisect_left(self.offsets, letter)
        if line == 0 or line == len(self.offsets) or self.offsets[line] != letter:
            return None
        return self.begins[line - 1] + letter - self.offsets[line - 1]

    def reader(self, first: int) -> Reader:
        """Reads what is encoded from letter ``first`` on."""

        def read(at: int, n: int) -> bytes:
            part = self.letters[first + at // 3 * 4 : first + -(-(at + n) // 3) * 4]
            # A single letter of the last four holds no byte.
            return _decoded(part[: len(part) - (len(part) % 4 == 1)])[at % 3 : at % 3 + n]

        return read


def _der_size(head: bytes) -> int:
    """Bytes of the DER sequence that begins with ``head``; 0 if it does not begin like a private key."""
    width = head[1] & 0x7F if head[1] & 0x80 else 0
    start = 2 + width
    if head[0] != SEQUENCE or width > 4 or not head[start : start + 2].startswith((b"\x02\x01", b"\x30")):
        return 0
    return start + (int.from_bytes(head[2:start], "big") if width else head[1])


def _openssh_size(read: Reader) -> int:
    """Bytes of an OpenSSH key; 0 if it is cut short."""
    size = len(OPENSSH)
    for field in ("cipher", "derivation", "options", "keys", "public", "private"):
        stated = read(size, 4)
        if len(stated) < 4:
            return 0
        size += 4 + (0 if field == "keys" else int.from_bytes(stated, "big"))
    return size


def wrapped_keys(text: str, blocks: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Spans of base64 keys outside ``blocks``, which ascend."""
    lines, done, block = None, 0, 0
    for m in KEY_START.finditer(text):
        at, line_end = m.span()
        while block < len(blocks) and blocks[block][1] <= at:
            block += 1
        # An encoding begins where a run of its letters does, or after an escaped line break.
        inside = INSIDE_RUN.search(text[max(0, at - 2) : at])
        if inside or at < done or (block < len(blocks) and blocks[block][0] <= at):
            continue
        head = _decoded(text[at : at + 12])
        openssh = OPENSSH.startswith(head)
        if not openssh and not _der_size(head):
            continue
        if lines is None or at >= lines.end:
            lines = WrappedLines(text, at)
        first = lines.letter(at)
        read = lines.reader(first)
        size = _openssh_size(read) if openssh else _der_size(head)
        end = lines.line_end(first + -(-size * 4 // 3)) if size * 4 >= MIN_KEY * 3 - 3 else None
        if end is None or not is_private_key(read, size):
            # The header alone tells an OpenSSH key, even one that is cut short.
            end = line_end if openssh and line_end - at >= MIN_KEY and read(0, len(OPENSSH)) == OPENSSH else None
        if end is not None:
            done = PADDING.match(text, end).end()
            yield at, done, "key"


def _json_object(part: str) -> dict:
    try:
        value = json.loads(urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the named patterns."""
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def confirmed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of encoded private keys and signed tokens whose structure holds."""
    spans = []
    for m in PEM.finditer(text) if "PRIVATE KEY-----" in text else ():
        if holds_private_key(_decoded(BREAKS.sub("", m[2]))):
            spans.append((*m.span(), "key"))
    spans += list(wrapped_keys(text, spans))
    for m in HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and holds_private_key(bytes.fromhex(m[0])):
            spans.append((*m.span(), "key"))
    for m in SIGNED.finditer(text) if "eyJ" in text else ():
        header, payload, _ = m[1].split(".")
        if "alg" in _json_object(header) and _json_object(payload):
            spans.append((*m.span(1), "token"))
    return spans


def joined(spans: list[tuple[int, int, str]]) -> str:
    """kind:start:end of all spans by start, then kind."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def scanned(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans, and all spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for value in batch.column(1):
                text = value.as_py() or ""
                base = pattern_spans(text)
                kinds = [kind for _, _, kind in base]
                digest = sha256(joined(base).encode()).hexdigest()
                row = [*map(kinds.count, KINDS[:3]), digest, joined(base + confirmed_spans(text))]
                for column, cell in zip(columns, row):
                    column.append(cell)
            types = [pa.int64()] * 3 + [pa.string()] * 2
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return scanned(read_table(spark, data_dir, "documents"))
