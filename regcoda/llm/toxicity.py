"""Toxicity score from a weighted lexicon.

Texts are folded (case, look-alike letters, digits used as letters), the terms
of the lexicon are found at word starts in one pass by an Aho-Corasick
automaton, and the weights found are divided by the number of words.  A term
doesn't count inside an exception phrase.  Terms, weights and exceptions are
learned from labelled documents, and more can be given.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import add_columns, bounded_sample, map_slices, remainder, table, texts
from regcoda.session import cut_lineage

#: Letters of other alphabets, digits and signs that are written in place of Latin letters.
LOOKALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "к": "k",
              "м": "m", "т": "t", "α": "a", "ο": "o", "ρ": "p", "ι": "i", "ν": "v", "κ": "k", "τ": "t", "υ": "u",
              "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

#: Labelled documents per class that are learned from, about; drawn by hash.
SAMPLE_ROWS = 8_000
#: A term has 3 to 12 characters from a word's start on, is in 3 toxic documents and has at least this evidence.
TERM_LENGTH, TOXIC_DOCUMENTS, EVIDENCE = (3, 12), 3, 14.0
#: The score at the calibrated density; higher scores count as toxic.
CUT = 0.3


@dataclass
class Lexicon:
    """Weights of terms (word starts), exception phrases, and the density that separates toxic texts."""

    terms: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    density: float = 0.1


class _Folding(dict):
    """Character map that learns a character when it first meets it: letters stay, look-alikes change, others part words."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        self[code] = out = LOOKALIKES.get(char) or (char if char.isalpha() else " ")
        return out


def fold(text: str, folding: dict | None = None) -> str:
    """Lower-cased text in plain letters and spaces, with a space on either side."""
    return f" {text.lower().translate(_Folding() if folding is None else folding)} "


def _word_starts(text: str) -> set[str]:
    """The starts of all words; a whole word also counts with the space that ends it."""
    low, high = TERM_LENGTH
    return {w[:n] for w in {w + " " for w in text.split()} for n in range(low, min(len(w), high) + 1)}


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.terms.items():
        found.add_word(" " + term, (len(term), weight))
    for phrase in lexicon.exceptions:
        found.add_word(" " + phrase, (len(phrase), None))
    if len(found):
        found.make_automaton()
    return found


def _density(text: str, found: ahocorasick.Automaton) -> float:
    """Weight per hundred words of the terms outside exceptions; of terms that start together only the heaviest counts."""
    if not len(found) or not text:
        return 0.0
    weights: dict[int, float] = {}
    spared: set[int] = set()
    for end, (length, weight) in found.iter(text):
        start = end - length
        if weight is None:
            spared.update(i for i in range(start, end) if text[i] == " ")
        else:
            weights[start] = max(weight, weights.get(start, 0.0))
    total = sum(w for start, w in weights.items() if start not in spared)
    return 100 * total / len(text.split()) if total else 0.0


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: list[str] = (), sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Lexicon from the documents that ``labels`` (doc_id, toxic: 0 or 1; null is left out) covers.

    The labels are sampled before the texts are looked up, so texts don't move.

    A word start is a term if it is far more common in toxic documents than in
    others.  Longer word starts that continue a term but are as common in other
    documents become exceptions.
    """
    drawn = bounded_sample(labels.select("doc_id", "toxic").where("toxic is not null"), "toxic", "doc_id", sample_rows)
    # About twice sample_rows labels, whatever the size of the tables.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))
    documents = {int(r.toxic): r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not documents.get(1) or not documents.get(0):
        return Lexicon({}, list(exceptions))

    def count(batch):
        folding, seen = _Folding(), {}
        for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
            for term in _word_starts(fold(text, folding)):
                seen.setdefault(term, [0, 0])[int(toxic)] += 1
        return {"term": list(seen), "clean": [c for c, _ in seen.values()], "toxic": [t for _, t in seen.values()]}

    counts = map_slices(sample.select("text", "toxic"), count, "term string, clean long, toxic long", "text", 8_000_000)
    share = lambda column, total: (F.col(column) + 0.5) / (total + 1)
    counts = counts.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).withColumn(
        "weight", F.log(share("toxic", documents[1]) / share("clean", documents[0])))
    evidence = F.col("toxic") * F.col("weight")
    # The size of the sample bounds the lexicon: only word starts with enough evidence in it are collected.
    rows = counts.where((F.col("toxic") >= TOXIC_DOCUMENTS) & (F.col("weight") > 1.5) & (evidence >= EVIDENCE)).collect()
    terms: dict[str, float] = {}
    for row in sorted(rows, key=lambda r: (len(r.term), r.term)):
        # A longer term is needed only if it says clearly more than the one it continues.
        if row.weight > max((terms.get(row.term[:n], 0.0) for n in range(1, len(row.term))), default=0.0) + 0.7:
            terms[row.term] = row.weight
    starts = F.explode(F.transform(F.sequence(F.lit(TERM_LENGTH[0]), F.length("term") - 1), lambda n: F.substring("term", 1, n)))
    spark = docs.sparkSession
    known = spark.createDataFrame([(t,) for t in terms], "start string")
    usual = counts.where((F.length("term") > TERM_LENGTH[0]) & (F.col("clean") >= 3) & (F.col("weight") < 0.5))
    spared = (usual.withColumn("start", starts).join(F.broadcast(known), "start", "left_semi")
              .select("term").distinct().orderBy("term").collect())
    lexicon = Lexicon(terms, [*exceptions, *(r.term for r in spared)])
    return Lexicon(lexicon.terms, lexicon.exceptions, _separating_density(sample, lexicon))


def _separating_density(sample: DataFrame, lexicon: Lexicon) -> float:
    """Density that errs least on the sample, both classes weighing the same, in the middle of the gap."""
    rows = np.array(densities(sample, lexicon).select("toxic", "density").collect(), float)
    toxic, clean = np.sort(rows[rows[:, 0] == 1, 1]), np.sort(rows[rows[:, 0] == 0, 1])
    levels = np.unique(rows[:, 1])
    if len(levels) < 2:
        return 0.1
    middles = np.sqrt(np.maximum(levels[:-1], levels[1] / 10) * levels[1:])
    missed = np.searchsorted(toxic, middles) / len(toxic)
    wrong = 1 - np.searchsorted(clean, middles) / len(clean)
    return float(middles[(missed + wrong).argmin()])


def densities(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``density``: weight of the lexicon's terms per hundred words."""

    def run(batch):
        folding, found = _Folding(), _automaton(lexicon)
        return {"density": [_density(fold(t, folding), found) for t in texts(batch)]}

    return add_columns(docs, run, "density double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is CUT or more); null and empty texts score 0."""
    half = lexicon.density * (1 - CUT) / CUT
    score = F.col("density") / (F.col("density") + half)
    return densities(docs, lexicon).withColumn("score", score).drop("density").withColumn(
        "predicted", (F.col("score") >= CUT).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; a quarter of the documents is held out of the learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = remainder(F.col("doc_id"), 4) == 2
    labels = table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    lexicon = learn_lexicon(docs, labels)
    return score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
