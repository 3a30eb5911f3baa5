"""Folders of text files, one document per file."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Texts that a task holds before it passes them on.
BATCH_BYTES = 4_000_000


def _uri(path: str) -> str:
    """The path as Arrow takes it: Hadoop writes local paths with one slash."""
    return re.sub("^file:/+", "/", path)


def write_texts(docs: DataFrame, path: str) -> int:
    """Write each non-null ``text`` as a UTF-8 file named by its ``doc_id``; returns the number of files.

    ``path`` is a folder that all executors reach.  A task that runs again writes the same files again.
    """
    folder = _uri(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                with files.open_output_stream(f"{root}/{doc_id}.txt") as out:
                    out.write(text.encode())
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})

    written = docs.where("text is not null").select("doc_id", "text").mapInArrow(write, "files long")
    return written.agg(F.sum("files")).first()[0] or 0


def read_texts(doc_ids: DataFrame, path: str) -> DataFrame:
    """doc_id, found and the whole text of the file of every ``doc_id``; bytes that aren't UTF-8 become U+FFFD.

    A file that is missing (``found`` is false) or can't be read gives empty text.
    """
    folder = _uri(path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows, size = [], 0
            for doc_id in batch.column("doc_id").to_pylist():
                found, content = True, b""
                try:
                    with files.open_input_stream(f"{root}/{doc_id}.txt", compression=None) as file:
                        content = file.read()
                except FileNotFoundError:
                    found = False
                except OSError as error:
                    log.warning("unreadable file of document %s: %s", doc_id, error)
                rows.append((doc_id, found, content.decode("utf-8", "replace")))
                size += len(content)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "found", "text"])
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "found", "text"])

    return doc_ids.select("doc_id").mapInArrow(read, "doc_id long, found boolean, text string")
