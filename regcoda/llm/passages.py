"""Removal of long passages that repeat across documents.

Every 50 consecutive words are a window.  Each window belongs to the bucket of
its minimiser, the smallest hash among its short word runs, and neighbouring
windows with the same minimiser travel there as one string.  Inside a bucket
the windows are sorted, which finds equal ones exactly.  Word runs that are
frequent in the corpus come last in the order of hashes, so a common line
doesn't pull different windows into one bucket; windows made of nothing else
are equal strings, which are merged before they travel.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import hash_ranges, map_slices, table, texts, word_spans, words_of
from regcoda.session import cut_lineage

#: Words in a window and in the runs that minimisers are chosen from.
WINDOW, RUN = 50, 8
#: A run is frequent from this many occurrences on, or from this share of all words; the share bounds their number.
FREQUENT, FREQUENT_SHARE = 1_000, 1e-6
#: Different strings that a bucket compares in memory; larger buckets are compared window by window across the cluster.
CROWDED = 5_000
#: Windows in one string; only texts that repeat themselves reach it.
LONGEST = 4_096


def _run_hashes(lines: list[bytes]) -> tuple[tuple[np.ndarray, ...], np.ndarray, np.ndarray]:
    """Word spans of the lines, each word's line, and a positive hash of the RUN words from each word on."""
    spans = word_spans(lines)
    data, starts, ends, first, last, full = spans
    word = hash_ranges(data, starts, ends, 0)
    run = np.zeros(max(len(word) - RUN + 1, 0), np.uint64)
    for k in range(RUN):
        run = run * np.uint64(0x9E3779B97F4A7C15) + word[k:k + len(run)]
    run = (run ^ (run >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return spans, np.repeat(np.arange(len(full)), last - first + 1), (run >> np.uint64(2)).view(np.int64)


def _packed(lines: list[bytes], frequent: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share a minimiser: line, first word, number of windows, minimiser, start and end byte."""
    (_, starts, ends, first, _, full), line, order = _run_hashes(lines)
    none = np.zeros(0, np.int64)
    count = len(starts) - window + 1
    if count <= 0:
        return (none,) * 6
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, order), len(frequent) - 1)
        order = np.where(frequent[at] == order, order | 1 << 62, order)
    width, size, least = window - RUN + 1, 1, order
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    if size < width:
        least = np.minimum(least[:size - width], least[width - size:])
    at = np.flatnonzero(line[:count] == line[window - 1:])
    if not len(at):
        return (none,) * 6
    full_up = (at - first[line[at]])[1:] % LONGEST == 0
    new = np.append(True, (np.diff(at) > 1) | (np.diff(least[at]) != 0) | (np.diff(line[at]) != 0) | full_up)
    begin = np.flatnonzero(new)
    windows = np.diff(np.append(begin, len(at)))
    word = at[begin]
    return full[line[word]], word - first[line[word]], windows, least[word], starts[word], ends[word + windows + window - 2]


def frequent_runs(docs: DataFrame) -> np.ndarray:
    """Hashes of the word runs that are frequent in the whole corpus, sorted; 1 / FREQUENT_SHARE at most."""
    def count(batch):
        _, line, run = _run_hashes([words_of(t.encode()) for t in texts(batch)])
        run, n = np.unique(run[line[:len(run)] == line[RUN - 1:]] if len(run) else run, return_counts=True)
        often = n >= 4
        # Rare runs of a slice only add to the total, under the key -1.
        return {"run": np.append(run[often], -1), "n": np.append(n[often], n.sum())}

    counts = map_slices(docs.select("text"), count, "run long, n long", "text").groupBy("run").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts.where((F.col("n") >= FREQUENT) | (F.col("run") == -1)))
    total = counts.where("run = -1").first()
    least = max(FREQUENT, int(FREQUENT_SHARE * total.n)) if total else FREQUENT
    return np.sort(np.array([r.run for r in counts.where(f"run <> -1 and n >= {least}").collect()], np.int64))


def _first_documents(bucket: list[tuple[int, int, int, bytes]], window: int) -> Iterator[tuple[int, int, int, int]]:
    """(key, offset, windows, first_id) of the stretches of each string whose windows some document had first.

    The strings of a bucket come with their key and the smallest and largest
    document that has them.  Stretches that no larger document has are left out.
    """
    if len(bucket) == 1:
        key, first, latest, packed = bucket[0]
        if first < latest:
            yield key, 0, packed.count(b" ") + 2 - window, first
        return
    windows, owners = [], []
    for i, (_, first, _, packed) in enumerate(bucket):
        at = [0, *accumulate(len(w) + 1 for w in packed.split(b" "))]
        owners.append([first] * (len(at) - window))
        windows += [(packed[at[j]:at[j + window] - 1], first, i, j) for j in range(len(at) - window)]
    windows.sort()
    before, owner = None, None
    for text, first, i, j in windows:
        if text != before:
            before, owner = text, first
        owners[i][j] = owner
    for (key, _, latest, _), firsts in zip(bucket, owners):
        offset = 0
        for owner, same in groupby(firsts):
            n = len(list(same))
            if owner < latest:
                yield key, offset, n, owner
            offset += n


def _first_documents_by_window(strings: DataFrame, window: int) -> DataFrame:
    """The same as ``_first_documents``, for strings of buckets too large for one task: one row per window."""
    words = F.split(F.col("packed").cast("string"), " ")
    cut = F.transform(F.sequence(F.lit(0), F.size(words) - window), lambda i: F.array_join(F.slice(words, i + 1, window), " "))
    each = strings.select("bucket", "key", "first", "latest", F.posexplode(cut).alias("offset", "text"))
    owners = each.groupBy("text").agg(F.min("first").alias("owner"))
    return each.join(owners, "text").where("owner < latest").select(
        "bucket", "key", F.col("offset").cast("long"), F.lit(1).cast("long").alias("windows"), F.col("owner").alias("first"))


def repeated_stretches(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, start, windows): runs of windows that also start in a document with a smaller doc_id."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_runs(docs))
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def minimisers(batch):
        line, _, _, least, _, _ = _packed([words_of(t.encode()) for t in texts(batch)], shared.value, window)
        pairs = np.unique(np.stack([line, least]), axis=1)
        return {"doc_id": batch.column("doc_id").take(pa.array(pairs[0])), "bucket": pairs[1]}

    found = cut_lineage(map_slices(docs, minimisers, "doc_id long, bucket long", "text"))
    # Most buckets hold windows of one document only; their text stays where it is.
    common = found.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("bucket")
    wanted = found.join(common, "bucket").groupBy("doc_id").agg(F.collect_list("bucket").alias("buckets"))

    def pack(batch):
        lines = [words_of(t.encode()) for t in texts(batch)]
        line, start, windows, least, low, high = _packed(lines, shared.value, window)
        joined = b"\n".join(x for x in lines if x)
        sets = [set(b) for b in batch.column("buckets").to_pylist()]
        keep = [i for i, (d, b) in enumerate(zip(line.tolist(), least.tolist())) if b in sets[d]]
        return {"doc_id": batch.column("doc_id").take(pa.array(line[keep])), "start": start[keep], "bucket": least[keep],
                "packed": [joined[low[i]:high[i]] for i in keep]}

    strings = map_slices(docs.join(wanted, "doc_id"), pack, "doc_id long, start long, bucket long, packed binary", "text")
    strings = cut_lineage(strings.withColumn("key", F.xxhash64("packed", "bucket")))
    distinct = strings.groupBy("bucket", "key", "packed").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("latest"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(b.column(c).to_pylist() for c in ("bucket", "key", "first", "latest", "packed"))))
        out = []
        for bucket, group in groupby(rows, key=lambda r: r[0]):
            out += [(bucket, *found) for found in _first_documents([r[1:] for r in group], window)]
            if len(out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

    names = ["bucket", "key", "offset", "windows", "first"]
    large = cut_lineage(strings.select("bucket", "key").distinct().groupBy("bucket").count().where(F.col("count") > CROWDED))
    small, by_window = distinct, None
    if not large.isEmpty():
        small = distinct.join(large, "bucket", "left_anti")
        by_window = _first_documents_by_window(distinct.join(large, "bucket", "left_semi"), window)
    firsts = small.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        compare, ", ".join(f"{n} long" for n in names))
    if by_window is not None:
        firsts = firsts.unionByName(by_window)
    return strings.select("doc_id", "start", "bucket", "key").join(firsts, ["bucket", "key"]).where("doc_id > first").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "windows")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to (doc_id, text): ``kept`` (the words that stay, joined by one space), n_words and n_removed.

    A word goes if it lies in a window whose words also start in a document
    with a smaller doc_id; so the first document keeps a passage.  Windows are
    judged on the input.  Texts shorter than a window stay; null texts have no
    words.
    """
    stretches = cut_lineage(repeated_stretches(docs, window)).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("stretches"))

    def cut(batch):
        kept, total, removed = [], [], []
        for text, parts in zip(texts(batch), batch.column("stretches").to_pylist()):
            words = text.encode().split()
            if parts:
                stay = np.ones(len(words), bool)
                for p in parts:
                    stay[p["start"]:p["start"] + p["windows"] + window - 1] = False
                left = [words[i] for i in np.flatnonzero(stay)]
            else:
                left = words
            kept.append(b" ".join(left).decode())
            total.append(len(words))
            removed.append(len(words) - len(left))
        return {"doc_id": batch.column("doc_id"), "kept": kept, "n_words": total, "n_removed": removed}

    rows = docs.select(F.col("doc_id").cast("long"), "text").join(stretches, "doc_id", "left")
    return map_slices(rows, cut, "doc_id long, kept string, n_words long, n_removed long", "text", 16_000_000)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every document; the text that stays is given by its SHA-256."""
    return without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
