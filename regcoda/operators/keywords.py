"""Keyword-frequency content analysis of texts against a term dictionary.

Each text is tokenised once into maximal runs of Unicode letters, digits and
underscore (lower-cased), the tokens are exploded and matched to the
dictionary with a broadcast hash join (the dictionary is a coding list of a
few dozen terms), and counts are partial-aggregated before the only shuffle.
Cost is O(tokens), independent of dictionary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def keyword_dictionary(code_lists: DataFrame, list_name: str = "keyword") -> DataFrame:
    """(term, category) bridge: lower-cased terms; a term in two categories has two rows."""
    return (
        code_lists.filter(F.col("list_name") == list_name)
        .select(F.lower(F.col("entry_key")).alias("term"), F.col("entry_value").alias("category"))
        .distinct()
    )


def dictionary_terms(bridge: DataFrame) -> DataFrame:
    return bridge.select("term").distinct()


def texts(source_texts: DataFrame) -> DataFrame:
    """doc_id and body with null read as empty."""
    return source_texts.select("doc_id", F.coalesce(F.col("body"), F.lit("")).alias("body"))


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, term, n) for every dictionary term occurring as a whole token (n > 0)."""
    toks = docs.select("doc_id", F.explode(F.regexp_extract_all(F.lower("body"), F.lit(TOKEN_PATTERN), 0)).alias("term"))
    return (
        toks.join(F.broadcast(terms), "term", "left_semi")
        .groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))
    )


def density(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Per text: characters, total hits over distinct terms, hits per 1,000 characters (half-even, 2 dp)."""
    hits = counts.groupBy("doc_id").agg(F.sum("n").alias("total_hits"))
    return (
        docs.select("doc_id", F.char_length("body").cast("long").alias("total_chars"))
        .join(hits, "doc_id", "left")
        .select(
            "doc_id", "total_chars",
            F.coalesce("total_hits", F.lit(0)).cast("long").alias("total_hits"),
        )
        .withColumn("density", F.bround(1000.0 * F.col("total_hits") / F.greatest("total_chars", F.lit(1)), 2))
    )


def _zero_filled(doc_ids: DataFrame, long: DataFrame, key: str, keys: list[str], value: str) -> DataFrame:
    """Every (doc_id, key) for the given key values, value 0 where absent, via pivot (no cross join)."""
    if not keys:
        return doc_ids.sparkSession.createDataFrame([], f"doc_id long, {key} string, {value} long")
    wide = long.groupBy("doc_id").pivot(key, keys).agg(F.sum(value))
    filled = doc_ids.join(wide, "doc_id", "left")
    out = filled.unpivot(["doc_id"], keys, key, value)
    return out.select("doc_id", key, F.coalesce(F.col(value), F.lit(0)).cast("long").alias(value))


def category_split(docs: DataFrame, counts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per (doc_id, category): hits of the category's terms; a term in two categories counts in both."""
    cats = sorted(r[0] for r in bridge.select("category").distinct().collect())
    hits = counts.join(F.broadcast(bridge), "term").select("doc_id", "category", F.col("n").alias("hits"))
    return _zero_filled(docs.select("doc_id"), hits, "category", cats, "hits")


def top_terms(counts: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("doc_id").orderBy(F.desc("n"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
        .select("doc_id", "rank", "term", "n")
    )


def corpus_totals(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Per dictionary term: total hits, texts containing it, rank by total (ties to smaller term)."""
    tot = counts.groupBy("term").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("n_docs"))
    out = terms.join(tot, "term", "left").select(
        "term", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
    )
    # One row per dictionary term (a coding list), so a global ordering window is small.
    w = Window.orderBy(F.desc("total"), F.asc("term"))
    return out.withColumn("rank", F.row_number().over(w))


def matrix(docs: DataFrame, counts: DataFrame, terms: DataFrame, k: int = 15) -> DataFrame:
    """(doc_id, term, n) for every text and each of the k terms with the highest total, zero filled."""
    top = corpus_totals(counts, terms).filter(F.col("rank") <= k)
    top_list = [r[0] for r in top.select("term").collect()]
    return _zero_filled(docs.select("doc_id"), counts, "term", top_list, "n")


def concordance(docs: DataFrame, terms: list[str], width: int = 5) -> DataFrame:
    """Every dictionary term in the texts with up to ``width`` tokens on either side.

    The tokens stay in one array per text; only the hits become rows.
    """
    tokens = F.col("tokens")
    places = F.array_compact(F.transform(tokens, lambda t, i: F.when(t.isin(terms), i + 1)))

    def around(at):
        start = F.greatest(F.lit(1), at - width)
        return F.struct(at.cast("long").alias("position"), F.element_at(tokens, at).alias("term"),
                        F.array_join(F.slice(tokens, start, at - start), " ").alias("before"),
                        F.array_join(F.slice(tokens, at + 1, F.lit(width)), " ").alias("after"))

    split = docs.select("doc_id", F.regexp_extract_all(F.lower("body"), F.lit(TOKEN_PATTERN), 0).alias("tokens"))
    return split.select("doc_id", F.explode(F.transform(places, around)).alias("hit")).select("doc_id", "hit.*")
