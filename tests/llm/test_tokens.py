"""BPE with chunk reuse and edit-aware counts against the tokenizers library."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from regcoda.llm.bpe import ByteBpe, encode_documents, round_trip_digests, vocabulary_text
from regcoda.llm.token_counts import apply_edits, build_trees
from tests.llm.rows import ODD, SCHEMA, documents, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = ["the ", " ", "\n", "  ", "é", "it's", "<|endoftext|>", "\u00a0", "12", "!?", "\t", "Straße", "日本", "<|end", "of", "text|>", "aaaa", "\u2003"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_joins_are_exact_wherever_chunks_are_cut(library):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(200))) for _ in range(300)] + [t for t in ODD if t]
    for bits in (2, 4, 10):
        bpe = ByteBpe(vocabulary_text(PATH), bits)
        for text in texts:
            ids = library.encode(text, add_special_tokens=False).ids
            assert bpe.encode(text) == ids
            assert bpe.decode(ids) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\r\n", "\u3000", "\x1c"])
def test_long_white_space(library, space):
    bpe, run = ByteBpe(vocabulary_text(PATH)), space * 2_000_000
    for text in (run, "a " + run + "word", run + "\u00a0<|endoftext|>" + space * 1500 + "!" + space * 999 + "é"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert bpe.encode(text) == ids and bpe.plain(text) == ids


def test_long_words(library):
    bpe = ByteBpe(vocabulary_text(PATH))
    for text in ("a" * 1_500_000, "7" * 1_500_000, "!" * 1_500_000 + " x"):
        assert bpe.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_round_trip_of_documents(spark, library):
    texts = ODD + [prose(random.Random(7), 2000)] * 2
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    docs = documents(spark, texts)
    got = {r.doc_id: tuple(r)[1:] for r in round_trip_digests(docs, PATH).collect()}
    assert got == {i: (len(x), sha(",".join(map(str, x))), sha(texts[i] or "")) for i, x in enumerate(ids)}
    assert {r.doc_id: r.ids for r in encode_documents(docs, PATH).collect()} == dict(enumerate(ids))
    assert round_trip_digests(spark.createDataFrame([], SCHEMA), PATH).count() == 0


def test_counts_after_edits_equal_a_full_count(spark, library):
    rng = random.Random(8)
    texts = ODD + [prose(rng, 500) for _ in range(5)] + ["".join(rng.choices(PIECES, k=900)) for _ in range(40)]
    rows, want = [], {}
    for i, text in enumerate(texts):
        edits, now = [], text or ""
        for _ in range(8):
            start, removed, new = rng.randrange(len(now) + 5), rng.choice([0, 1, 5, 700]), "".join(rng.choices(PIECES, k=rng.randrange(4)))
            edits.append((start, removed, new))
            now = now[:start] + new + now[start + removed:]
        rows.append((i, text, edits if i else None))
        want[i] = now if i else ""
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,removed:long,inserted:string>>")
    for r in apply_edits(build_trees(docs, PATH), PATH).collect():
        assert r.text == want[r.doc_id]
        assert r.n_tokens == len(library.encode(r.text, add_special_tokens=False).ids) and r.chars[1] == len(r.text)
        assert r.tokens_before == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
