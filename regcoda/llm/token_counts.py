"""Token counts that follow edits.

Each document keeps a segment tree over runs of its pre-tokens: characters and
tokens per run, and their sums up to the root.  An edit encodes only the runs
it touches, widened to borders that no context can move, and updates the sums
above them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcoda.llm.bpe import ByteBpe, vocabulary_text
from regcoda.llm.common import add_columns, map_slices, texts

#: Characters in a run when the tree is built, about.
RUN_CHARS = 256
TREE = "chars array<long>, tokens array<long>"
EDITS = "array<struct<start:bigint,removed:bigint,inserted:string>>"


class CountTree:
    """Characters and tokens of a text's runs and their sums: node i has the children 2i and 2i + 1, the root is 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens, self.leaves = chars, tokens, len(chars) // 2

    @classmethod
    def build(cls, text: str, bpe: ByteBpe) -> CountTree:
        border, cuts = re.compile(r"[!-~](?=[ \t\r\n])"), [0]
        while found := border.search(text, cuts[-1] + RUN_CHARS):
            cuts.append(found.end())
        runs = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        leaves = 1 << (len(runs) - 1).bit_length()
        spare = [0] * (leaves - len(runs))
        tree = cls([0] * leaves + [len(r) for r in runs] + spare, [0] * leaves + [len(bpe.plain(r)) for r in runs] + spare)
        for i in range(leaves - 1, 0, -1):
            tree._sum(i)
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def _find(self, at: int) -> tuple[int, int]:
        """Leaf that holds character ``at`` and the position where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _put(self, leaf: int, chars: int, tokens: int) -> None:
        self.chars[leaf], self.tokens[leaf] = chars, tokens
        while leaf > 1:
            leaf //= 2
            self._sum(leaf)

    def edit(self, text: str, start: int, removed: int, inserted: str, bpe: ByteBpe) -> tuple[str, int]:
        """Replace ``removed`` characters from ``start`` on; returns the new text and the characters encoded for it."""
        start = min(max(start, 0), len(text))
        stop = min(start + max(removed, 0), len(text))
        new = text[:start] + inserted + text[stop:]
        grown = len(new) - len(text)
        first, low = self._find(min(start, max(len(text) - 1, 0)))
        last, high = self._find(min(stop, max(len(text) - 1, 0)))
        high += self.chars[last]
        sure = lambda i: i in (0, len(new)) or "!" <= new[i - 1] <= "~" and new[i] in " \t\r\n"
        while not sure(low):
            first, low = self._find(low - 1)
        while not sure(high + grown):
            last, before = self._find(high)
            high = before + self.chars[last]
        part = new[low:high + grown]
        for leaf in range(first + 1, last + 1):
            if self.chars[leaf]:
                self._put(leaf, 0, 0)
        self._put(first, len(part), len(bpe.plain(part)))
        return new, len(part)


def build_trees(docs: DataFrame, path: str) -> DataFrame:
    """Add the tree columns ``chars`` and ``tokens`` to the documents; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def run(batch):
        bpe = ByteBpe(shared.value)
        trees = [CountTree.build(t, bpe) for t in texts(batch)]
        return {"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]}

    return add_columns(docs, run, TREE, slice_bytes=8_000_000)


def apply_edits(trees: DataFrame, path: str) -> DataFrame:
    """Apply each document's ``edits`` in order and bring its tree up to date.

    ``trees`` has doc_id, text, the tree columns and ``edits`` (structs of start,
    removed and inserted; positions count characters of the text as edited so
    far, and those past its end mean the end).  Null edits or parts of them
    change nothing.  Returns doc_id, the new text and tree, n_tokens,
    tokens_before and encoded_chars (characters that had to be encoded again).
    """
    shared = trees.sparkSession.sparkContext.broadcast(vocabulary_text(path))

    def run(batch):
        bpe, rows = ByteBpe(shared.value), []
        parts = (batch.column(c).to_pylist() for c in ("doc_id", "chars", "tokens", "edits"))
        for text, doc, chars, tokens, edits in zip(texts(batch), *parts):
            tree, before, encoded = CountTree(chars, tokens), tokens[1], 0
            for e in edits or []:
                if e:
                    text, n = tree.edit(text, e["start"] or 0, e["removed"] or 0, e["inserted"] or "", bpe)
                    encoded += n
            rows.append((doc, text, tree.chars, tree.tokens, tree.tokens[1], before, encoded))
        names = ("doc_id", "text", "chars", "tokens", "n_tokens", "tokens_before", "encoded_chars")
        return dict(zip(names, zip(*rows)))

    df = trees.select(F.col("doc_id").cast("long"), "text", "chars", "tokens", F.col("edits").cast(EDITS))
    return map_slices(df, run, f"doc_id long, text string, {TREE}, n_tokens long, tokens_before long, encoded_chars long", "text", 8_000_000)
