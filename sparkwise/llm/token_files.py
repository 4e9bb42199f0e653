"""Token ids in binary files from which single documents can be read.

A file is a run of independent Zstandard frames that hold 32-bit little-endian
token ids, whole documents one after the other; a document longer than a frame
fills several.  Skippable frames end the file: the document index (doc_id, number
of ids), its length, and a seek table in the public seekable format (sizes and the
low half of XXH64 of every frame).  A reader loads the two tables, then only the
frames that hold what it wants, and checks each frame's sum.

Files are in ascending doc_id order, and so are the documents within them.  Each
is written under a name of the attempt's own and then moved to its final name, so
a repeated or lost attempt leaves no half-written file.

Defined results: a null text counts as empty; an empty text still has its end id.
Rows with a null doc_id come first.  Repeated rows are written as often as they
come.
"""

from __future__ import annotations

import os
import re
import string
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored
from sparkwise.session import work_path
from sparkwise.sources.tables import read_table

END_ID = 0
FRAME_IDS = 1 << 16
SKIPPABLE_INDEX, SKIPPABLE_SEEK, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NULL_ID = -(1 << 63)
TOKENIZER = "byte_bpe_50k.json"

# The tokenizer never joins a word to what follows its white space, nor Latin letters to punctuation
# other than an apostrophe.  So a text can be encoded piece by piece: letters or marks with the space
# before them, other runs of characters, or white space.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_MARKS = re.escape(string.punctuation.replace("'", ""))
PIECES = re.compile(
    rf" ?[{_LETTERS}]+(?![^{_SPACE}{_MARKS}])| ?[{_MARKS}]+(?![^{_SPACE}{_LETTERS}])"
    rf"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)


class _Pieces(dict):
    """Piece of text to its encoded ids; forgets all when it grows large."""

    LIMIT = 500_000

    def __init__(self, path: str, special_ids: bool):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_ids
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content for token in added]

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            # Such a string can be one token wherever it stands.
            return self._packed(text)
        return b"".join(map(self.__getitem__, PIECES.findall(text)))

    def _packed(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        self[piece] = packed = self._packed(piece)
        return packed


@lru_cache(maxsize=2)
def _pieces(path: str, special_ids: bool) -> _Pieces:
    return _Pieces(path, special_ids)


def encoder(path: str, special_ids: bool = False) -> Callable[[str], bytes]:
    """A function from text to its ids as little-endian 32-bit integers.

    With ``special_ids``, the name of a special token in a text becomes that token's id;
    else it is plain text.
    """
    return _pieces(path, special_ids).encode


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileWriter:
    """Writes documents to an open binary file."""

    def __init__(self, file, frame_ids: int = FRAME_IDS, level: int = 3):
        self.file, self.frame_bytes = file, 4 * frame_ids
        self.compress = zstandard.ZstdCompressor(level=level).compress
        self.buffer, self.frames, self.docs = bytearray(), [], []

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.buffer and len(self.buffer) + len(ids) > self.frame_bytes:
            self._flush()
        self.docs.append((doc_id, len(ids) // 4))
        for start in range(0, len(ids), self.frame_bytes):
            self.buffer += ids[start : start + self.frame_bytes]
            if len(self.buffer) >= self.frame_bytes:
                self._flush()

    def _flush(self) -> None:
        content = bytes(self.buffer)
        frame = self.compress(content)
        self.file.write(frame)
        self.frames.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.buffer.clear()

    def finish(self) -> None:
        if self.buffer:
            self._flush()
        index = zstandard.ZstdCompressor().compress(np.array(self.docs, "<i8").tobytes())
        self.file.write(_skippable(SKIPPABLE_INDEX, index))
        table = np.array(self.frames, "<u4").tobytes()
        end = struct.pack("<IBI", len(self.frames), 0x80, SEEK_END)
        # The index frame's length, so that a reader finds it from the end.
        self.file.write(struct.pack("<III", SKIPPABLE_INDEX, 4, len(index)))
        self.file.write(_skippable(SKIPPABLE_SEEK, table + end))


class TokenFile:
    """Reads documents from an open, seekable binary file."""

    def __init__(self, file):
        self.file = file
        size = file.seek(0, os.SEEK_END)
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEK_END:
            raise ValueError("no seek table at the end of the file")
        table_at = size - 9 - 12 * count
        self.frames = np.frombuffer(self._read(table_at, 12 * count), "<u4").reshape(-1, 3)
        index_size = struct.unpack("<I", self._read(table_at - 12, 4))[0]
        index = self._read(table_at - 20 - index_size, index_size)
        self.docs = np.frombuffer(zstandard.ZstdDecompressor().decompress(index), "<i8").reshape(-1, 2)
        self.frame_at = np.concatenate([[0], np.cumsum(self.frames[:, 0], dtype=np.int64)])
        self.content_at = np.concatenate([[0], np.cumsum(self.frames[:, 1], dtype=np.int64)])
        self.doc_at = np.concatenate([[0], np.cumsum(self.docs[:, 1]) * 4])
        self.last: tuple[int, bytes] = (-1, b"")

    def _read(self, at: int, size: int) -> bytes:
        self.file.seek(at)
        return self.file.read(size)

    def _frame(self, k: int) -> bytes:
        if self.last[0] != k:
            frame = self._read(int(self.frame_at[k]), int(self.frames[k, 0]))
            content = zstandard.ZstdDecompressor().decompress(frame)
            if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != self.frames[k, 2]:
                raise ValueError(f"frame {k} is damaged")
            self.last = k, content
        return self.last[1]

    def ids(self, place: int) -> bytes:
        """Ids of the document at ``place`` in the file; only its frames are decompressed."""
        start, end = int(self.doc_at[place]), int(self.doc_at[place + 1])
        k = int(np.searchsorted(self.content_at, start, "right")) - 1
        parts = []
        while start < end:
            base = int(self.content_at[k])
            parts.append(self._frame(k)[start - base : end - base])
            start, k = int(self.content_at[k + 1]), k + 1
        return b"".join(parts)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    return fs.FileSystem.from_uri(uri) if re.match(r"\w+:", uri) else (fs.LocalFileSystem(), uri)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Encode and write all documents; returns file_no, path, n_docs and n_ids of each file.

    ``folder`` must be one that every executor reaches.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer, special_ids=True), struct.pack("<I", end_id)
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        draft = f"{base}/_{uuid.uuid4().hex}"
        file_no, n_ids = None, 0
        with store.open_output_stream(draft) as file:
            writer = TokenFileWriter(file)
            for batch in batches:
                numbers = batch.column(2)
                file_no = numbers[0].as_py() if len(numbers) and file_no is None else file_no
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    ids = encode(text.as_py() or "") + end
                    writer.add(NULL_ID if doc_id is None else doc_id, ids)
                    n_ids += len(ids) // 4
            writer.finish()
        if file_no is None:
            store.delete_file(draft)
            return
        name = f"tokens-{file_no:06d}.zst"
        store.move(draft, f"{base}/{name}")
        row = [[file_no], [f"{folder}/{name}"], [len(writer.docs)], [n_ids]]
        types = [pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(row, types)], ["file_no", "path", "n_docs", "n_ids"]
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("file_no", F.spark_partition_id())
    )
    return stored(ordered.mapInArrow(write, "file_no int, path string, n_docs long, n_ids long"), "token_files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in all files), n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, at = _store(path)
                with store.open_input_file(at) as file:
                    tokens = TokenFile(file)
                    sums = [crc32(tokens.ids(k)) for k in range(len(tokens.docs))]
                    doc_ids = tokens.docs[:, 0]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids.copy(), mask=doc_ids == NULL_ID),
                            pa.array(first + tokens.doc_at[:-1] // 4),
                            pa.array(tokens.docs[:, 1].copy()),
                            pa.array(sums, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One row for each file.
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    one_each = starts.repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return one_each.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to files and describe what can be read back from them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    folder = work_path(spark, "llm", "tokens", unique=True)
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer))
