"""Small documents that the tests make up: odd texts, copies and plain prose."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"

ODD = [None, "", " \n\t", "a", "one two", "\u00a0", "é" * 300, "x" * 5000, "a  b\n\n\n c \u2003d", "<|endoftext|> end <|endof text|>",
       "I'll say: it's 12,345 'quoted'  \r\n", "日本語のテキスト です", "👩‍👩‍👧 ok", "123 456", "word " * 3000]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary):x}{rng.choice(['', '.', ','])}" for _ in range(words))


def documents(spark, texts, **columns):
    rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["s"] * len(texts))[i], None, "extra")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
