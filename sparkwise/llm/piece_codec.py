"""Sentence-piece encoding of texts and decoding of ids, exactly as the merge rules define it.

A merge-type model starts from single characters and joins, again and again, the
adjacent pair that makes the piece with the best score (the leftmost of equals).
The encoder gets the same pieces without merging whole texts.  An Aho-Corasick
automaton lists the pieces that start at each position.  From the left, the longest
piece is taken that fits the one before it: merging the two from their characters
must give back just these two.  Where none fits, the position is marked as failed
and the last piece is replaced by a shorter one.

Texts are cut where no piece can lie across (before spaces, around line breaks), and
each worker remembers the ids of the stretches between.  A null text counts as
empty; an empty text has no ids.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, pairwise
from string import punctuation

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
BPE = 2
DOCS_AT_ONCE = 256
NO_PIECE = float("-inf")

# Every byte that is no valid UTF-8 becomes one replacement character.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceCodec(dict):
    """Encodes texts and decodes ids with one model; maps stretches of text to their packed ids."""

    # Stretches kept in memory: so many, and none longer than this.
    REMEMBERED, LONGEST = 500_000, 24

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = {p.type for p in proto.pieces}
        rules = proto.normalizer_spec
        if (
            proto.trainer_spec.model_type != BPE
            or BYTE not in kinds
            or kinds & {USER_DEFINED, UNUSED}
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not rules.escape_whitespaces
        ):
            raise ValueError("only merge-type models with byte pieces and unchanged texts are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.control = {i for i, p in enumerate(proto.pieces) if p.type == CONTROL}
        self.spaced = {i for piece, i in self.ids.items() if piece.startswith(SPACE)}
        self.bytes = [self._bytes(p) for p in proto.pieces]
        self.fits = lru_cache(1 << 20)(lambda left, right: self.merged(left + right) == [left, right])

        self.pieces = ahocorasick.Automaton()
        longer = [p for p in self.scores if len(p) > 1]
        for piece in longer:
            # A piece that merging never arrives at is never part of an encoding.
            if self.merged(piece) == [piece]:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.packed = {p: struct.pack("<i", i) for p, i in self.ids.items()}
        self.stretches = re.compile(self._stretch_pattern(longer)).findall

    @staticmethod
    def _stretch_pattern(longer: list[str]) -> str:
        """Matches stretches of text that no piece of several characters crosses into or out of."""
        words = [set(p.lstrip(SPACE)) for p in longer]
        if any(SPACE in word for word in words):
            return r"[\s\S]+"
        alone = "".join(c for c in "\n\r\t" if not any(c in word for word in words))
        # Punctuation, and all characters that share a piece with it, directly or by way of others.
        marks, more = set(), set(punctuation)
        while more:
            marks |= more
            more = set().union(*(word for word in words if word & marks)) - marks
        marks = "".join(sorted(marks))
        kinds = [f"{SPACE}*[^{re.escape(SPACE + alone + marks)}]+", f"{SPACE}*[{re.escape(marks)}]+", f"{SPACE}+"]
        return "|".join([*kinds, f"[{alone}]"] if alone else kinds)

    def _bytes(self, piece) -> bytes:
        if piece.type == BYTE:
            return bytes([int(piece.piece[3:5], 16)])
        if piece.type == CONTROL:
            return b""
        return (UNKNOWN_TEXT if piece.type == UNKNOWN else piece.piece.replace(SPACE, " ")).encode()

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by merging its characters."""
        parts, score = list(text), self.scores.get
        scores = [score(a + b, NO_PIECE) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > NO_PIECE:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            scores[max(at - 1, 0) : at + 2] = [score(a + b, NO_PIECE) for a, b in pairwise(parts[max(at - 1, 0) : at + 2])]
        return parts

    def split(self, text: str) -> list[str]:
        """The pieces of a text, by matching and backtracking; unknown characters stand alone."""
        fits, options = self.fits, [[c] for c in text]
        for end, piece in self.pieces.iter(text):
            options[end + 1 - len(piece)].append(piece)
        failed = bytearray(len(text) + 1)
        taken, at, last = [], 0, None
        choices = options[0]
        while True:
            for piece in reversed(choices):
                if not failed[at + len(piece)] and (last is None or fits(last, piece)):
                    taken.append(piece)
                    at += len(piece)
                    if at == len(text):
                        return taken
                    last, choices = piece, options[at]
                    break
            else:
                # Nothing follows here: go back and take a shorter piece before.
                failed[at] = 1
                piece = taken.pop()
                at -= len(piece)
                last = taken[-1] if taken else None
                choices = options[at][: options[at].index(piece)]

    def __missing__(self, stretch: str) -> bytes:
        packed = b"".join([self.packed.get(piece) or self._in_bytes(piece) for piece in self.split(stretch)])
        if len(stretch) <= self.LONGEST:
            if len(self) >= self.REMEMBERED:
                self.clear()
            self[stretch] = packed
        return packed

    def _in_bytes(self, unknown: str) -> bytes:
        return struct.pack(f"<{len(unknown.encode())}i", *(self.byte_ids[b] for b in unknown.encode()))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.stretches(self.prefix + text.replace(" ", SPACE))))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; control ids have none, but end a run of byte ids."""
        if self.control.isdisjoint(ids):
            runs = [ids] if ids else []
        else:
            runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
        texts = [b"".join(map(self.bytes.__getitem__, run)).decode("utf-8", "each_byte") for run in runs]
        if runs and self.prefix and runs[0][0] in self.spaced:
            texts[0] = texts[0][1:]
        return "".join(texts)


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file; each worker builds it once."""
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs`` (doc_id, text); ``model`` is a path on every worker."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                ids = [codec.encode(text.as_py()) for text in some.column(1)]
                ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([some.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """The rows of ``rows`` (doc_id, ids) with the ``text`` that their ids stand for; no ids, no text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCS_AT_ONCE):
                some = batch.slice(start, DOCS_AT_ONCE)
                texts = [codec.decode(ids.as_py() or []) for ids in some.column(1)]
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return rows.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids: numbers of ids and digests of ids and texts."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    rows = decoded(encoded(read_table(spark, data_dir, "documents"), model), model)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
