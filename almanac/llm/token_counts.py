"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves at places where the tokenizer's split pattern always
parts words, so its count is the sum over its leaves.  A binary tree over the
leaves keeps the characters and tokens below every node.  An edit encodes the
leaves it touches, with a neighbour where it comes near a cut, and renews the
sums on the way up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.common import whole_text

LEAF_CHARS = 2048
#: Places that always part words: a single space between two characters that are not white space, and punctuation
#: after a letter or digit, which texts without spaces (Chinese, minified code) have too.
CUT = re.compile(r"(?<=\S) (?=\S)|(?<=[A-Za-z0-9\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])(?=[!-/:-@\[-`{-~，。、；：？！])")
#: The split pattern of the byte-level BPE vocabularies that these counts are for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(path: str) -> Callable[[str], int]:
    """Counts the tokens of a text by a file of BPE ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def leaves(text: str, size: int = LEAF_CHARS) -> list[str]:
    """The text in pieces of about ``size`` characters; longer where it has
    no safe cut."""
    out, at = [], 0
    while len(text) - at > size:
        cut = CUT.search(text, at + size)
        if not cut:
            break
        out.append(text[at : cut.start()])
        at = cut.start()
    return [*out, text[at:]]


class CountTree:
    """Sums of characters and tokens over the leaves; node i is above nodes
    2 i and 2 i + 1, and the leaves fill the second half."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums  # one row of (characters, tokens) per node

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> CountTree:
        return cls.over(np.array([(len(p), count(p)) for p in leaves(text)], np.int64))

    @classmethod
    def over(cls, counted: np.ndarray) -> CountTree:
        """The tree over leaves whose characters and tokens are known."""
        width = 1 << (len(counted) - 1).bit_length()
        sums = np.zeros((2 * width, 2), np.int64)
        sums[width : width + len(counted)] = counted
        for i in range(width - 1, 0, -1):
            sums[i] = sums[2 * i] + sums[2 * i + 1]
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where that leaf starts."""
        node, start = 1, 0
        while 2 * node < len(self.sums):
            node *= 2
            if place - start >= self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def edit(self, text: str, begin: int, end: int, new: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[begin:end]`` by ``new``.  Returns the new text and
        how many characters were encoded again."""
        # a cut depends on the characters on both sides of it
        first, start = self.leaf_at(max(begin - 2, 0))
        last, last_start = self.leaf_at(min(end + 2, max(len(text) - 1, 0)))
        stop = last_start + int(self.sums[last, 0])
        region = text[start:begin] + new + text[end:stop]
        text = text[:start] + region + text[stop:]
        parts = leaves(region)
        if len(parts) > 2 * (last - first + 1):  # grown beyond its place in the tree
            width = len(self.sums) // 2
            fresh = np.array([(len(p), count(p)) for p in parts], np.int64)
            counted = np.concatenate([self.sums[width:first], fresh, self.sums[last + 1 :]])
            self.sums = CountTree.over(counted[counted[:, 0] > 0]).sums
            return text, len(region)
        room = last - first + 1
        parts = parts[: room - 1] + ["".join(parts[room - 1 :])]
        self.sums[first : last + 1] = 0
        self.sums[first : first + len(parts)] = [(len(p), count(p)) for p in parts]
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]
            low, high = low // 2, high // 2
        return text, len(region)


def count_tokens(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, n_tokens, tree`` for every document.  NULL counts as the
    empty text, with no tokens.  Other columns are ignored."""

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_path)
        for part in parts:
            trees = [CountTree.of(t, counter) for t in part["text"]]
            yield pd.DataFrame({
                "doc_id": part["doc_id"], "n_tokens": [t.tokens for t in trees], "tree": [t.sums.astype("<i8").tobytes() for t in trees]
            })

    texts = documents.select("doc_id", whole_text().alias("text"))
    return texts.mapInPandas(count, "doc_id bigint, n_tokens bigint, tree binary")


def recount_edited(documents: DataFrame, counted: DataFrame, edits: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``edits`` (``doc_id, begin, end, new``) to the documents they
    name and bring their counts up to date.

    Returns ``doc_id, text, n_tokens, n_recounted, tree`` for the edited
    documents; ``n_recounted`` is the number of characters encoded again.
    Places refer to the text before any edit.  Edits apply from the last place
    to the first; where they overlap, or reach beyond the text, they are cut
    short.  A NULL ``new`` deletes.  Edits of unknown documents are left out.
    """
    listed = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("begin", "end", F.coalesce("new", F.lit("")).alias("new"))), asc=False).alias("edits")
    )
    rows = documents.select("doc_id", whole_text().alias("text")).join(listed, "doc_id").join(counted.select("doc_id", "tree"), "doc_id")

    def apply(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(ranks_path)
        for part in parts:
            out = []
            for doc_id, text, changes, tree in part.itertuples(index=False):
                tree, again, limit = CountTree(np.frombuffer(tree, "<i8").reshape(-1, 2).copy()), 0, len(text)
                for change in changes:
                    begin = min(max(change["begin"], 0), limit)
                    end = min(max(change["end"], begin), limit)
                    text, n = tree.edit(text, begin, end, change["new"], counter)
                    again, limit = again + n, begin
                out.append((doc_id, text, tree.tokens, again, tree.sums.astype("<i8").tobytes()))
            yield pd.DataFrame(out, columns=["doc_id", "text", "n_tokens", "n_recounted", "tree"])

    return rows.select("doc_id", "text", "edits", "tree").mapInPandas(
        apply, "doc_id bigint, text string, n_tokens bigint, n_recounted bigint, tree binary"
    )
