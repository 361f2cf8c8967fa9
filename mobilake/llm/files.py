"""Files that tasks write and read themselves, in any store that both Spark and Arrow can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, AbstractContextManager]:
    """A new file under ``folder``: its path and an open stream.

    Every attempt of a task gets its own name. Readers go by the names that successful tasks
    return, so what a lost or repeated attempt left behind is never read.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None)


def open_stream(path: str) -> AbstractContextManager:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_stream(name, compression=None)


def read_bytes(path: str) -> bytes:
    with open_stream(path) as stream:
        return stream.read()


def batches_of(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """The rows of a Parquet folder that Spark has written, some at a time and always in the same order."""
    store, root = fs.FileSystem.from_uri(folder)
    for path in sorted(f.path for f in store.get_file_info(fs.FileSelector(root)) if f.path.endswith(".parquet")):
        with store.open_input_file(path) as file:
            yield from pq.ParquetFile(file).iter_batches(batch_size=rows)
