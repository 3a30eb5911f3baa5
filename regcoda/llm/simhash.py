"""Near duplicates by SimHash and anchor points.

Every document gets a 64-bit fingerprint of its word shingles.  Two
fingerprints that differ in few bits lie near a common anchor: the anchors are
the codewords of a covering code (two binary Golay codes of length 23, which
reach every point within 3 bits each).  Each fingerprint is at home at its
nearest anchor and is copied to every anchor within the covering radius plus
the threshold, so one join on the anchor finds every close pair once.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import hash_ranges, map_slices, table, texts, word_spans, words_of
from regcoda.llm.components import components
from regcoda.session import cut_lineage

SHINGLE_WORDS, MAX_BITS, SEED = 3, 2, 42
#: Length, covering radius and generator polynomial of the binary Golay code.
CODE_LENGTH, CODE_RADIUS, GENERATOR = 23, 3, 0b101011100011


def _bit_counts(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many hashes of each group have each bit set; group i starts at first[i] and none is empty."""
    size = np.diff(np.append(first, len(h)))
    # Eight counters share a number and hold up to 255, so longer groups are summed in pieces.
    pieces = -(-size // 255)
    group = np.repeat(np.arange(len(first)), pieces)
    piece = np.arange(len(group)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = first[group] + 255 * piece
    counts = np.zeros((len(first), 64), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((h >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        bytes_ = lanes.view(np.uint8).reshape(-1, 8).astype(np.int64)
        counts[:, bit::8] = np.add.reduceat(bytes_, np.cumsum(pieces) - pieces, axis=0)
    return counts


def simhashes(docs: list[str], words: int, seed: int = SEED) -> np.ndarray:
    """Fingerprint of every text: a bit is set if it is in over half of the shingle hashes; zero without words."""
    found = np.zeros(len(docs), np.uint64)
    lines = [words_of(d.encode().lower()) for d in docs]  # bytes lower-case A-Z only
    data, starts, ends, first, last, full = word_spans(lines)
    if not len(full):
        return found
    shingles = np.maximum(last - first + 2 - words, 1)
    doc = np.repeat(np.arange(len(full)), shingles)
    offset = np.cumsum(shingles) - shingles
    word = first[doc] + np.arange(len(doc)) - offset[doc]
    counts = np.zeros((len(full), 64), np.int64)
    for a in range(0, len(doc), 500_000):
        part = slice(a, a + 500_000)
        h = hash_ranges(data, starts[word[part]], ends[np.minimum(word[part] + words - 1, last[doc[part]])], seed)
        ids, at = np.unique(doc[part], return_index=True)
        counts[ids] += _bit_counts(h, at)
    bits = 2 * counts > shingles[:, None]
    found[full] = np.packbits(bits, axis=1, bitorder="little").view(np.uint64).ravel()
    return found


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (a long with the 64 bits) of every document; null texts count as empty."""
    def run(batch):
        return {"doc_id": batch.column("doc_id"), "fp": simhashes(texts(batch), words).view(np.int64)}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fp long", "text")


def _syndromes(x: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit numbers by the generator polynomial: zero for codewords."""
    x = x.copy()
    for bit in range(CODE_LENGTH - 1, CODE_LENGTH - 13, -1):
        x ^= ((x >> bit) & 1) * (GENERATOR << (bit - 11))
    return x


def _errors(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Differences of up to ``most`` bits to a codeword, by syndrome: patterns and their weights, padded with weight 99."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(CODE_LENGTH), n)], np.int64)
    weights = np.bitwise_count(patterns).astype(np.int64)
    syndrome = _syndromes(patterns)
    order = np.argsort(syndrome, kind="stable")
    size = np.bincount(syndrome, minlength=2048)
    column = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
    table_ = np.zeros((2048, size.max()), np.int64)
    weight = np.full(table_.shape, 99, np.int64)
    table_[syndrome[order], column] = patterns[order]
    weight[syndrome[order], column] = weights[order]
    return table_, weight


def anchors(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fp, anchor, home) for every anchor within the covering radius plus ``max_bits``; ``home`` marks the nearest."""
    def run(batch):
        patterns, weights = _errors(CODE_RADIUS + max_bits)
        fp = batch.column("fp").to_numpy()
        out = []
        for a in range(0, len(fp), 5_000):
            x = fp[a:a + 5_000]
            low, high = x & (1 << CODE_LENGTH) - 1, (x >> CODE_LENGTH) & (1 << CODE_LENGTH) - 1
            s, t = _syndromes(low), _syndromes(high)
            near = weights[s][:, :, None] + weights[t][:, None, :] <= 2 * CODE_RADIUS + max_bits
            i, j, k = np.nonzero(near)
            anchor = (low[i] ^ patterns[s[i], j]) | (high[i] ^ patterns[t[i], k]) << CODE_LENGTH
            home = (weights[s[i], j] <= CODE_RADIUS) & (weights[t[i], k] <= CODE_RADIUS)
            out.append((x[i], anchor, home))
        return {name: np.concatenate(c) for name, c in zip(("fp", "anchor", "home"), zip(*out))}

    return map_slices(fps.select("fp"), run, "fp long, anchor long, home boolean")


def close_pairs(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a < b) of distinct fingerprints that differ in ``max_bits`` bits or fewer, each once."""
    near = anchors(fps, max_bits)
    home = near.where("home").select("anchor", F.col("fp").alias("a"))
    other = near.select("anchor", F.col("fp").alias("b"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return home.join(other.hint("merge"), (home["anchor"] == other["anchor"]) & (F.col("a") < F.col("b")) & (apart <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hexadecimal digits) and component_id of every document.

    Fingerprints link at ``max_bits`` differing bits or fewer; component_id is
    the smallest doc_id reachable over links.  Texts without words share the
    fingerprint zero.  Equal fingerprints are compared once, so copies add no
    pairs.  All these tables grow with the documents, so none is broadcast.
    """
    rows = cut_lineage(fingerprints(docs, words))
    distinct = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = components(close_pairs(distinct, max_bits)).withColumnRenamed("id", "fp")
    # Components hold fingerprints; each takes the smallest doc_id among them.
    joined = distinct.join(linked.hint("merge"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest.hint("merge"), "component").select("fp", "component_id")
    return rows.join(classes.hint("merge"), "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
