"""URL filter: host rules first, then a character language-model ratio.

Two smoothed variable-order Markov models are trained, one on accepted and one
on rejected URLs.  A URL that no rule decides is kept when its log-likelihood
difference per character reaches a threshold calibrated on held-out URLs.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import add_columns, map_slices, table

#: (host, path, verdict): a rule holds for its host and all subdomains, under its path.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow")]

#: Characters the models tell apart; digits count as one, all else as another. Symbol 0 stands before the URL.
ALPHABET = string.ascii_lowercase + "./-_?=&%:#"
SYMBOLS = len(ALPHABET) + 3
#: Characters in the longest n-gram; the models hold SYMBOLS ** ORDER cells at most.
ORDER = 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty when it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    fits = []
    for h, p, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r)):
        fit = ((host == h) | host.endswith("." + h)) & path.startswith(p)
        fits.append(F.when(fit, F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def _grams(urls: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Longest n-gram ending at every character of every URL, as a number, and each URL's length in bytes."""
    code = np.full(256, SYMBOLS - 1, np.int64)
    for i, c in enumerate(ALPHABET):
        code[ord(c)] = code[ord(c.upper())] = i + 1
    code[48:58] = SYMBOLS - 2
    raw = [u.encode() for u in urls]
    length = np.array([len(r) for r in raw], np.int64)
    pad = b"\0" * (ORDER - 1)
    seq = np.frombuffer(pad + pad.join(raw), np.uint8)
    real = np.ones(len(seq), bool)
    starts = np.concatenate([[0], np.cumsum(length[:-1] + ORDER - 1)]) if len(raw) else np.zeros(0, np.int64)
    for k in range(ORDER - 1):
        real[starts + k] = False
    code = np.where(real, code[seq], 0)
    gram = np.zeros(len(seq), np.int64)
    for k in range(ORDER):
        gram[k:] += code[:len(seq) - k] * SYMBOLS ** k
    return gram[real], length


def gram_counts(urls: DataFrame, label: str) -> DataFrame:
    """How often each n-gram of the longest order occurs, by label, over all rows."""
    def count(batch):
        rows = {}
        labels = batch.column(label).to_pylist()
        text = [u or "" for u in batch.column("url").to_pylist()]
        for value in set(labels):
            gram, n = np.unique(_grams([t for t, x in zip(text, labels) if x == value])[0], return_counts=True)
            rows[value] = (gram, n)
        return {"label": [v for v, (g, _) in rows.items() for _ in range(len(g))],
                "gram": np.concatenate([g for g, _ in rows.values()]),
                "n": np.concatenate([n for _, n in rows.values()])}

    parts = map_slices(urls.select("url", label), count, "label boolean, gram long, n long", "url")
    return parts.groupBy("label", "gram").agg(F.sum("n").alias("n"))


def _log_probabilities(count: np.ndarray) -> np.ndarray:
    """Log-probability of the last character of every n-gram.

    A context backs off to the next shorter one by the weight of its distinct
    followers, so each context is used to the order its counts support.
    """
    p = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for order in range(1, ORDER + 1):
        c = count.reshape(-1, SYMBOLS ** (order - 1), SYMBOLS).sum(0)
        kinds, total = (c > 0).sum(1, keepdims=True), c.sum(1, keepdims=True)
        lower = np.tile(p, (c.shape[0] // p.shape[0], 1))
        p = np.where(total > 0, (c + kinds * lower) / np.maximum(total + kinds, 1), lower)
    return np.log(p).ravel()


def fit_ratio(labelled: DataFrame, label: str = "accepted") -> tuple[np.ndarray, float]:
    """Score of every n-gram and the calibrated threshold, from URLs with a boolean label.

    A fifth of the URLs, by hash, is held out of the counts.  The threshold is
    the score that errs least on them, both classes weighing the same.  If
    either class is missing, everything is accepted.
    """
    fold = F.pmod(F.xxhash64("url"), F.lit(5))
    rows = gram_counts(labelled.where(F.col("url").isNotNull() & (fold > 0)), label).toPandas()
    count = {v: np.bincount(g.gram, g.n, SYMBOLS ** ORDER) for v, g in rows.groupby("label")}
    if len(count) < 2:
        return np.zeros(SYMBOLS ** ORDER, np.float32), -np.inf
    weights = (_log_probabilities(count[True]) - _log_probabilities(count[False])).astype(np.float32)
    held = score(labelled.where(F.col("url").isNotNull() & (fold == 0)), weights)
    hist = (held.groupBy(label, F.round(F.col("score") * 100).cast("long").alias("bin")).count()
            .groupBy("bin").pivot(label, [True, False]).sum("count").na.fill(0).toPandas().sort_values("bin"))
    if hist.empty or not hist["true"].sum() or not hist["false"].sum():
        return weights, 0.0
    lost = np.concatenate([[0], np.cumsum(hist["true"])]) / hist["true"].sum()
    passed = 1 - np.concatenate([[0], np.cumsum(hist["false"])]) / hist["false"].sum()
    at = int(np.argmin(lost + passed))
    edges = np.concatenate([[hist.bin.min() - 1], hist.bin])
    return weights, float(edges[at] + 0.5) / 100


def score(urls: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``: mean log-likelihood difference per character; null for null or empty URLs."""
    shared = urls.sparkSession.sparkContext.broadcast(weights)

    def run(batch):
        gram, length = _grams([u or "" for u in batch.column("url").to_pylist()])
        total = np.bincount(np.repeat(np.arange(len(length)), length), shared.value[gram], len(length))
        mean = total / np.maximum(length, 1)
        return {"score": [m if k else None for m, k in zip(mean, length)]}

    return add_columns(urls, run, "score double", "url")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Host, path, matching rule, score and verdict (allow or block) of every row's ``url``.

    URLs that the rules decide train the models; the models decide the others.
    Null and empty URLs are blocked.  Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("found", found).select(
        "page_id", "url", "host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("by_rule"))
    labelled = judged.where("rule is not null").select("url", (F.col("by_rule") == "allow").alias("accepted"))
    weights, threshold = fit_ratio(labelled)
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return score(judged, weights).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "score")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's URL by the default rules and the models they train."""
    return judge_urls(table(spark, data_dir, "pages"))
