"""Byte-pair encoding and decoding with reuse of repeated chunks.

A rolling hash cuts texts into chunks whose borders depend on the content
only, so a passage that documents share falls into the same chunks and is
encoded once per batch.  Around every join the text is encoded again, from the
last border before it that no context can move to the first such border after
it, where both encodings agree for certain.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import add_columns, map_slices, table, texts

#: How a byte-level tokenizer parts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space that is encoded apart: the pattern gives up on those of about a million characters.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: Chunks have 2 ** CHUNK_BITS bytes on average.
CHUNK_BITS = 10


def _byte_of() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable ones themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder and decoder for a byte-level vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, vocabulary: str, chunk_bits: int = CHUNK_BITS):
        self._chunk_bits = chunk_bits
        spec = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of()
        ranks = {bytes(byte[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self._ranks, self._special = ranks, tuple(special)
        self._bpe = tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
        self.size = size = max(self._bytes) + 1
        # Between a visible ASCII character and ASCII white space, a text is always parted.
        self._opens, self._closes = bytearray(size), bytearray(size)
        for i, b in self._bytes.items():
            self._opens[i] = b[:1] in (b" ", b"\n", b"\t", b"\r")
            self._closes[i] = 33 <= b[-1] <= 126
        self._seen: dict[bytes, list[int]] = {}

    @cached_property
    def _unparted(self) -> tiktoken.Encoding:
        """The same merges over a text that isn't parted first."""
        return tiktoken.Encoding("unparted", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={})

    def plain(self, text: str) -> list[int]:
        """Ids of a text encoded in one go; special tokens in it keep their ids."""
        ids, done = [], 0
        for run in LONG_SPACE.finditer(text):
            # The last white-space character before a word belongs to what follows.
            whole = run.end() == len(text) or text.startswith(self._special, run.end())
            end = run.end() if whole else run.end() - 1
            ids += self._bpe.encode(text[done:run.start()], allowed_special="all")
            ids += self._unparted.encode_ordinary(text[run.start():end])
            done = end
        return ids + self._bpe.encode(text[done:], allowed_special="all")

    def decode(self, ids: list[int]) -> str:
        """Text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return self._bpe.decode_bytes(ids).decode("utf-8", "replace")

    def _border(self, ids: list[int], at: range) -> int | None:
        opens, closes = self._opens, self._closes
        return next((i for i in at if opens[ids[i]] and closes[ids[i - 1]]), None)

    def encode(self, text: str) -> list[int]:
        """Ids of a text, the same as ``plain`` gives, with chunks met before reused."""
        ids: list[int] = []
        held: list[bytes] = []  # text since the last sure border, when a chunk had none
        for chunk in chunks(text.encode(), self._chunk_bits):
            own = self._seen.get(chunk)
            if own is None:
                own = self._seen[chunk] = self.plain(chunk.decode())
            if not ids and not held:
                ids = own.copy()
                continue
            if not held:
                start = self._border(ids, range(len(ids) - 1, 0, -1)) or 0
                held = [b"".join(map(self._bytes.__getitem__, ids[start:]))]
                del ids[start:]
            end = self._border(own, range(1, len(own)))
            if end is None:
                held.append(chunk)
                continue
            held.append(b"".join(map(self._bytes.__getitem__, own[:end])))
            ids += self.plain(b"".join(held).decode())
            ids += own[end:]
            held = []
        return ids + self.plain(b"".join(held).decode()) if held else ids


def chunks(data: bytes, bits: int = CHUNK_BITS) -> list[bytes]:
    """Cut after every 8 bytes whose hash has ``bits`` leading zeros, never inside a character."""
    if len(data) < 16:
        return [data] if data else []
    raw = np.frombuffer(data, np.uint8)
    eight = np.lib.stride_tricks.as_strided(raw[:8].view(np.uint64), (len(raw) - 8,), (1,))
    chosen = (eight * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits) == 0
    cuts = np.flatnonzero(chosen & ((raw[8:] & 0xC0) != 0x80)) + 8
    edges = [0, *cuts.tolist(), len(data)]
    return [data[a:b] for a, b in zip(edges, edges[1:])]


def vocabulary_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids`` (array of int) to the documents; null texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def run(batch):
        bpe = ByteBpe(shared.value)
        return {"ids": [bpe.encode(t) for t in texts(batch)]}

    return add_columns(docs, run, "ids array<int>")


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the ids in decimal, joined by commas, and of the decoded
    text.  Null texts count as empty.  Ids and texts stay inside the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def run(batch):
        bpe = ByteBpe(shared.value)
        names = [str(i) for i in range(bpe.size)]
        rows = []
        for text in texts(batch):
            ids = bpe.encode(text)
            rows.append((len(ids), hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
                         hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
        return {"doc_id": batch.column("doc_id")} | dict(zip(("n_tokens", "ids_sha256", "decoded_sha256"), zip(*rows)))

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), run,
                      "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", "text", 16_000_000)


def document_tokens(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Round trip of every document; the vocabulary defaults to byte_bpe_50k.json in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip_digests(table(spark, data_dir, "documents"), path)
