"""Helpers shared by the corpus operators: Arrow batches, word bytes, samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_slices(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str | None = None,
               slice_bytes: int = 4_000_000) -> DataFrame:
    """Apply ``fn`` to Arrow slices of ``df``; it returns the output columns by name.

    Slices hold about ``slice_bytes`` of the ``text`` column (one row at least),
    which bounds what a task keeps in memory however long the texts are.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, text, slice_bytes):
                cols = fn(part)
                yield pa.RecordBatch.from_arrays([pa.array(cols[f.name], f.type) for f in out], schema=out)

    return df.mapInArrow(run, schema)


def add_columns(df: DataFrame, fn: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text",
                slice_bytes: int = 16_000_000) -> DataFrame:
    """Add the columns that ``fn`` returns; columns of ``df`` that have their names are replaced."""
    new = StructType.fromDDL(schema)
    df = df.drop(*new.names)
    columns = df.columns
    old = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    return map_slices(df, lambda batch: {c: batch.column(c) for c in columns} | fn(batch), f"{old}, {schema}", text, slice_bytes)


def _slices(batch: pa.RecordBatch, text: str | None, slice_bytes: int) -> Iterator[pa.RecordBatch]:
    if text is None or batch.num_rows == 0:
        if batch.num_rows:
            yield batch
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def remainder(doc_id: Column, parts: int) -> Column:
    """Fold of a document: CRC-32 of its id written in decimal, modulo ``parts``."""
    return F.crc32(doc_id.cast("string")) % parts


def bounded_sample(df: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """About ``per_stratum`` rows of each stratum, drawn by a hash of ``key``; all rows of smaller strata.

    Only the counts of the strata are joined back, so nothing is sorted or
    gathered, and the same rows are drawn on every run.
    """
    counts = df.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_rows"))
    drawn = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 20)) * F.col("_rows") < F.lit(per_stratum << 20)
    return (df.join(F.broadcast(counts), F.col(stratum) == F.col("_stratum")).where(drawn)
            .drop("_stratum", "_rows"))


def words_of(data: bytes) -> bytes:
    """The words of a text, joined by one space."""
    return b" ".join(data.split())


def word_spans(lines: list[bytes]) -> tuple[np.ndarray, ...]:
    """Where the words of several ``words_of`` lines lie in one array of bytes.

    Returns the bytes, start and end of every word, the first and last word of
    every line that has words, and the positions of those lines.
    """
    full = np.array([i for i, line in enumerate(lines) if line], np.int64)
    data = np.frombuffer(b"\n".join(lines[i] for i in full), np.uint8)
    if not len(full):
        return data, full, full, full, full, full
    ends = np.append(np.flatnonzero((data == 32) | (data == 10)), len(data))
    starts = np.append(0, ends[:-1] + 1)
    last = np.flatnonzero(np.append(data[ends[:-1]] == 10, True))
    return data, starts, ends, np.append(0, last[:-1] + 1), last, full


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """XXH64 of many short byte ranges at once; ranges of 32 bytes or more go one by one."""
    u = np.uint64
    p1, p2, p3, p4, p5 = map(u, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
    turn = lambda x, n: (x << u(n)) | (x >> u(64 - n))
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.as_strided(padded[:8].view(np.uint64), (len(data) + 1,), (1,))
    size = end - start
    h = u(seed) + p5 + size.astype(np.uint64)
    at = start.copy()
    for _ in range(3):
        k = np.flatnonzero((end - at >= 8) & (size < 32))
        h[k] = turn(h[k] ^ (turn(eight[at[k]] * p2, 31) * p1), 27) * p1 + p4
        at[k] += 8
    k = np.flatnonzero((end - at >= 4) & (size < 32))
    h[k] = turn(h[k] ^ ((eight[at[k]] & u(0xFFFFFFFF)) * p1), 23) * p2 + p3
    at[k] += 4
    for _ in range(3):
        k = np.flatnonzero((end - at >= 1) & (size < 32))
        h[k] = turn(h[k] ^ ((eight[at[k]] & u(0xFF)) * p5), 11) * p1
        at[k] += 1
    h = (h ^ (h >> u(33))) * p2
    h = (h ^ (h >> u(29))) * p3
    h ^= h >> u(32)
    raw = data.tobytes() if (size >= 32).any() else b""
    for i in np.flatnonzero(size >= 32).tolist():
        h[i] = xxhash.xxh64_intdigest(raw[start[i]:end[i]], seed)
    return h
