"""Personal data in texts, and the words that give it away, with DataFrame functions only.

E-mail and IP addresses, card and phone numbers are found by their form.  Each
of them is an entity to protect.  How much a word near it tells about it is
estimated from the corpus: the pointwise mutual information of entity and word,
in bits, against the information content of the entity.  A word that gives away
most of that content is removed wherever it stands in a text with the entity;
the entity itself is generalised to its kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regcoda.llm.common import table
from regcoda.session import cut_lineage

#: What entities look like.  Possessive repeats and fixed starts keep the search linear in long runs of letters or digits.
EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A number up to 255, leading zeros allowed.
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: A word of letters only, with one closing mark at most.
TERM = r"(?<!\S)\p{L}{3,}+(?=[.,;:!?]?(?!\S))"
#: Characters on either side of an entity whose words are compared with it.
REACH = 100
#: A word goes if it gives away this share of an entity's information content, and one bit at least.
SHARE = 0.9
#: Numbers added up in one go for running sums.
BLOCK = 512


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running(lengths: Column) -> Column:
    """0 and the sums of the first 1, 2, ... numbers."""
    return F.aggregate(lengths, F.array(F.lit(0).cast("long")), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def _sums_before(lengths: Column) -> Column:
    """For each number of an array that isn't empty, the sum of those before it; blocks keep the cost near linear."""
    blocks = F.transform(F.sequence(F.lit(1), F.size(lengths), F.lit(BLOCK)), lambda i: _running(F.slice(lengths, i, BLOCK)))
    return _let(blocks, lambda each: _let(_running(F.transform(each, lambda b: F.element_at(b, -1))), lambda offset: F.flatten(
        F.transform(each, lambda b, i: F.transform(F.slice(b, F.lit(1), F.size(b) - 1), lambda n: n + offset[i])))))


def matches(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches; code points, end exclusive."""
    def placed(values: Column) -> Column:
        # The text between the matches tells where they are.
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda gap, v: F.struct(
            F.char_length(gap).cast("long").alias("gap"), F.char_length(v).cast("long").alias("size"), v.alias("value")))
        return _let(steps, lambda step: F.zip_with(step, _sums_before(F.transform(step, lambda s: s["gap"] + s["size"])), lambda s, before: F.struct(
            (before + s["gap"]).alias("start"), (before + s["gap"] + s["size"]).alias("end"), s["value"].alias("value"))))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(F.size(values) > 0, placed(values)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")))


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i)) % 10 == 0


def entities(text: Column) -> Column:
    """Array of (kind, start, end, value): by kind (email, ip, card, phone), then start."""
    digits = lambda m: F.regexp_replace(m["value"], "[^0-9]", "")
    sound = {
        "email": (EMAIL, lambda m: F.lit(True)),
        "ip": (IP, lambda m: m["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        "card": (CARD, lambda m: F.when(F.length(digits(m)).between(13, 19), _luhn(digits(m))).otherwise(False)),
        "phone": (PHONE, lambda m: F.length(digits(m)).between(9, 15)),
    }
    return F.concat(*[_of_kind(kind, F.filter(matches(text, pattern), keep)) for kind, (pattern, keep) in sound.items()])


def _of_kind(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))


def revealing_terms(texts: DataFrame, corpus: DataFrame, reach: int = REACH, share: float = SHARE) -> DataFrame:
    """digest and ``terms`` (array of start, end, value): the words to remove from each text.

    ``texts`` has one row per different text with entities: digest, copies,
    text and found (its entities).  ``corpus`` has the texts of all documents.
    """
    words = texts.select("digest", "copies", F.explode(matches(F.col("text"), TERM)).alias("m")).select(
        "digest", "copies", F.lower("m.value").alias("term"), "m.start", "m.end", "m.value")
    named = texts.select("digest", "copies", F.explode("found").alias("e")).select(
        "digest", "copies", F.concat_ws(":", "e.kind", F.lower("e.value")).alias("entity"), F.col("e.start").alias("from"), F.col("e.end").alias("to"))
    # Stretches of text as long as the reach: a word near an entity is in one that the entity's reach touches.
    stretch = lambda place: F.floor(place / reach)
    near = named.withColumn("part", F.explode(F.sequence(stretch(F.greatest(F.col("from") - reach, F.lit(0))), stretch(F.col("to") + reach))))
    pairs = cut_lineage(words.withColumn("part", stretch(F.col("start"))).join(near.drop("copies"), ["digest", "part"])
                        .where((F.col("end") >= F.col("from") - reach) & (F.col("start") <= F.col("to") + reach))
                        .select("digest", "copies", "entity", "term").distinct())

    together = pairs.groupBy("entity", "term").agg(F.sum("copies").alias("n_both"))
    entity = named.select("digest", "copies", "entity").distinct().groupBy("entity").agg(F.sum("copies").alias("n_entity"))
    # Words are counted in each task first, so the vocabulary is shuffled and not the texts.
    term = (corpus.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0)))).alias("term"))
            .groupBy("term").agg(F.count(F.lit(1)).alias("n_term")))
    total = corpus.count()
    told = F.log2(F.col("n_both") * F.lit(float(total)) / F.col("n_entity") / F.col("n_term"))
    content = F.log2(F.lit(float(total)) / F.col("n_entity"))
    telling = (together.join(entity, "entity").join(term, "term")
               .where(told >= F.greatest(F.lit(share) * content, F.lit(1.0)) - 1e-9).select("entity", "term"))
    removed = pairs.join(telling, ["entity", "term"]).select("digest", "term").distinct()
    return words.join(removed, ["digest", "term"]).groupBy("digest").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "value"))).alias("terms"))


def find_personal_data(docs: DataFrame, reach: int = REACH, share: float = SHARE) -> DataFrame:
    """doc_id, text and spans (array of kind, start, end, value) of every row of ``docs``.

    Spans come by kind (email, ip, card, phone, term), then start.  Null texts
    count as empty and have none, nor have texts without an entity.  Rows that
    share a text get the same spans, whatever their doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    found = cut_lineage(docs.select("doc_id", text.alias("text")).withColumn("found", entities(F.col("text")))
                        .withColumn("digest", F.when(F.size("found") > 0, F.sha2("text", 256))))
    private = found.where("digest is not null")
    texts = private.groupBy("digest").agg(F.count(F.lit(1)).alias("copies"), F.first("text").alias("text"), F.first("found").alias("found"))
    terms = F.when(F.col("terms").isNull(), F.slice("found", 1, 0)).otherwise(_of_kind("term", F.col("terms")))
    more = private.join(revealing_terms(cut_lineage(texts), found.select("text"), reach, share), "digest", "left")
    return (found.where("digest is null").select("doc_id", "text", F.col("found").alias("spans"))
            .unionByName(more.select("doc_id", "text", F.concat("found", terms).alias("spans"))))


def sanitised(found: DataFrame) -> DataFrame:
    """doc_id and text of ``find_personal_data`` with entities replaced by their kind in brackets and telling words removed.

    Where spans overlap, the one that starts first is replaced whole, and the
    rest of the other one goes with it.
    """
    def clean(text: Column) -> Column:
        spans = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(chars: Column) -> Callable[[Column, Column], Column]:
            def add(state: Column, s: Column) -> Column:
                gap = F.array_join(F.slice(chars, (state["at"] + 1).cast("int"), F.greatest(s["start"] - state["at"], F.lit(0)).cast("int")), "")
                label = F.when((s["kind"] == "term") | (s["start"] < state["at"]), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
                return F.struct(F.greatest(s["end"], state["at"]).alias("at"), F.concat(state["parts"], F.array(gap, label)).alias("parts"))
            return add

        return _let(F.split(text, ""), lambda chars: F.aggregate(spans, begin, step(chars), lambda state: F.concat(
            F.array_join(state["parts"], ""), F.array_join(F.slice(chars, (state["at"] + 1).cast("int"), F.size(chars)), ""))))

    return found.select("doc_id", F.when(F.size("spans") > 0, clean(F.col("text"))).otherwise(F.col("text")).alias("text"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, the digest of the entities' places and all places."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(places(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), places("spans").alias("spans"))
