"""Token files with direct access to any token.

Ids are split into 8-bit chunks. The first level holds every id's low chunk; a bitmap marks the ids
that go on, whose next chunks form the next level, and so forth. A directory of bit counts tells how
many ids before a place go on, which is where a token's next chunk lies, so a token is read without
decoding its neighbours. Small ids take one byte, larger ones as many as they need.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobilake.llm.common import text_or_empty, written
from mobilake.llm.files import create, read_bytes
from mobilake.llm.tokens import id_encoder
from mobilake.session import run_folder

MAGIC = b"DACTOKEN"
FILE_IDS = 4_000_000
#: Bytes of bitmap for each entry of the directory.
STEP = 64
NO_ID = -(2**63)


def pack(doc_ids: list[int | None], ends: list[int], ids: np.ndarray) -> bytes:
    """One file: document ids, where each document's ids end, and the levels of all ids."""
    out, levels = [], 0
    while True:
        rest = ids >> 8
        on = rest > 0
        bits = np.packbits(on, bitorder="little")
        bits = np.pad(bits, (0, -len(bits) % STEP))
        counts = np.bitwise_count(bits).reshape(-1, STEP).sum(1, dtype="<u8")
        directory = np.concatenate([[0], np.cumsum(counts)]).astype("<u8")
        out += [struct.pack("<QQ", len(ids), len(bits)), directory.tobytes(), bits.tobytes(), (ids & 0xFF).astype(np.uint8).tobytes()]
        levels += 1
        if not on.any():
            break
        ids = rest[on]
    known = np.array([NO_ID if d is None else d for d in doc_ids], "<i8")
    return b"".join([MAGIC, struct.pack("<QQ", len(doc_ids), levels), known.tobytes(), np.array(ends, "<u8").tobytes(), *out])


class TokenFile:
    """Reads a packed file: ``file[i]`` is token i, ``file.tokens(a, b)`` a range of them."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        docs, levels = struct.unpack_from("<QQ", data, 8)
        self.doc_ids = [None if d == NO_ID else int(d) for d in np.frombuffer(data, "<i8", docs, 24)]
        self.ends = np.frombuffer(data, "<u8", docs, 24 + 8 * docs).astype(np.int64)
        self.levels, at = [], 24 + 16 * docs
        for _ in range(levels):
            n, size = struct.unpack_from("<QQ", data, at)
            entries = size // STEP + 1
            directory = np.frombuffer(data, "<u8", entries, at + 16)
            bits = np.frombuffer(data, np.uint8, size, at + 16 + 8 * entries)
            self.levels.append((directory, bits, np.frombuffer(data, np.uint8, n, at + 16 + 8 * entries + size)))
            at += 16 + 8 * entries + size + n

    def _before(self, level: int, place: int) -> int:
        """How many ids before ``place`` go on to the next level."""
        directory, bits, _ = self.levels[level]
        byte, bit = divmod(place, 8)
        block = byte // STEP
        partly = int(bits[byte]) & ((1 << bit) - 1) if bit else 0
        return int(directory[block]) + int(np.bitwise_count(bits[block * STEP : byte]).sum()) + partly.bit_count()

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (_, bits, low) in enumerate(self.levels):
            value |= int(low[place]) << 8 * level
            if not bits[place // 8] >> place % 8 & 1:
                break
            place = self._before(level, place)
        return value

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        _, bits, low = self.levels[level]
        out = low[start:end].astype(np.uint32)
        first = start // 8
        on = np.unpackbits(bits[first : (end + 7) // 8], bitorder="little")[start - 8 * first : end - 8 * first].astype(bool)
        if on.any():
            at = self._before(level, start)
            out[on] |= self.tokens(at, at + int(on.sum()), level + 1) << 8
        return out


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all texts and write their ids in ascending order of document id.

    Returns the files in order: path, how many ids they hold and how many come before them. A NULL
    text counts as empty and keeps only its end id. NULL ids come first, repeated ids follow each
    other. An empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = id_encoder(tokenizer), end_id.to_bytes(4, "little")
        part, number, known, ends, ids = TaskContext.get().partitionId(), 0, [], [], bytearray()

        def flush() -> pa.RecordBatch:
            path, stream = create(folder, ".tokens")
            with stream:
                stream.write(pack(known, ends, np.frombuffer(bytes(ids), "<u4")))
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "path": [path], "ids": [ends[-1]]})

        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                for doc, got in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist()), strict=True):
                    ids += b"".join([*got, end])
                    known.append(doc), ends.append(len(ids) // 4)
                    if ends[-1] >= FILE_IDS:
                        yield flush()
                        number, known, ends, ids = number + 1, [], [], bytearray()
        if known:
            yield flush()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "part long, number long, path string, ids long"), "token-files")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "ids", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))


def read_documents(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files; ``start`` counts the ids
    of all documents before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(read_bytes(path))
                starts = np.concatenate([[0], file.ends[:-1]]).astype(np.int64)
                crcs = [zlib.crc32(file.tokens(int(a), int(b)).astype("<u4").tobytes()) for a, b in zip(starts, file.ends, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.doc_ids, pa.int64()), "start": starts + before, "n_tokens": file.ends - starts, "ids_crc32": pa.array(crcs, pa.int64()),
                })

    spread = files.select("path", "before").repartition(max(1, min(files.count(), 10_000)))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def stored_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write all documents' tokens to the shared folder and list what the files hold."""
    return read_documents(write_tokens(docs, run_folder(docs.sparkSession, "tokens"), tokenizer))
