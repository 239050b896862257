"""Token counts that follow edits without encoding a text again.

A tokenizer first cuts a text into pre-tokens and encodes each by itself.  A document
keeps the sizes of its pre-tokens in a segment tree.  An edit cuts and encodes only the
words it touches and a little context: to the left as far as the pattern can
look ahead, to the right until a cut falls where one was before.  The sums on the
path to the root follow.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from proficio.session import ensure_importable

# The split pattern that belongs to byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LOOKAHEAD = 3  # characters beyond its end that can decide a pre-token
_CUT = regex.compile(PATTERN)


class TokenCounts(dict):
    """Number of tokens of a pre-token; remembers up to ``most`` of them."""

    def __init__(self, ranks: bytes, most: int = 500_000):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.most = most

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[piece] = n = len(self.encoding.encode_ordinary(piece))
        return n


@lru_cache(maxsize=1)
def _counts(ranks: bytes) -> TokenCounts:
    return TokenCounts(ranks)


class TokenTree:
    """A text as a segment tree over its pre-tokens; every node has the characters and tokens below it."""

    def __init__(self, text: str, counts: TokenCounts):
        self.counts = counts
        self.pieces = _CUT.findall(text)
        self.leaves = 1 << max(0, len(self.pieces) - 1).bit_length()
        pad = [0] * (self.leaves - len(self.pieces))
        self.chars = [0] * self.leaves + [*map(len, self.pieces), *pad]
        self.tokens = [0] * self.leaves + [*map(counts.__getitem__, self.pieces), *pad]
        self.pieces += [""] * len(pad)
        self.encoded = 0  # characters encoded for edits
        for node in range(self.leaves - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.pieces)

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds character ``at``, and the place of its first character."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node - self.leaves, start

    def _set(self, leaf: int, piece: str, tokens: int) -> None:
        node = leaf + self.leaves
        self.pieces[leaf], self.chars[node], self.tokens[node] = piece, len(piece), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``."""
        first, origin = self._leaf(max(0, start - _LOOKAHEAD))
        last, at = first, origin  # leaves from first to before last are in the old text up to at
        old: list[str] = []
        cuts: dict[int, int] = {}  # old cuts after the edit: place in the new text -> next leaf
        context = 32
        while True:
            while last < self.leaves and at < end + context:
                old.append(self.pieces[last])
                at += len(self.pieces[last])
                last += 1
                if at >= end:
                    cuts[at - origin + len(new) - (end - start)] = last
            before = "".join(old)
            after = before[:start - origin] + new + before[end - origin:]
            whole = last == self.leaves
            done = tokens = 0
            for match in _CUT.finditer(after):
                if not whole and match.end() > len(after) - _LOOKAHEAD:
                    break
                done, tokens = match.end(), tokens + self.counts[match[0]]
                if done in cuts:
                    break
            if done in cuts or whole:
                break
            context *= 4
        stop = cuts.get(done, self.leaves)
        self.encoded += done
        # one leaf takes over the region; those that it covered are empty
        self._set(first, after[:done], tokens)
        for leaf in range(first + 1, stop):
            if self.pieces[leaf]:
                self._set(leaf, "", 0)


def count_tokens(docs: DataFrame, edits: str, replacement: str, ranks_file: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each text before and after every match of the pattern ``edits`` is replaced.

    Returns ``(id, n_tokens, n_edits, n_tokens_after, n_encoded_again)`` per row, the
    last in characters.  ``ranks_file`` is a file of byte-level BPE ranks, by
    default ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; it is read
    once and sent to the executors.  Null and empty texts have no tokens.
    """
    spark = docs.sparkSession
    ensure_importable(spark)
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())  # as large as the vocabulary, whatever the corpus
    find = regex.compile(edits)
    names = ["n_tokens", "n_edits", "n_tokens_after", "n_encoded_again"]

    def count(text: str, counts: TokenCounts) -> tuple[int, int, int, int]:
        places = [m.span() for m in find.finditer(text)]
        if not places:
            n = sum(map(counts.__getitem__, _CUT.findall(text)))
            return n, 0, n, 0
        tree = TokenTree(text, counts)
        n = tree.total
        for start, end in reversed(places):
            tree.replace(start, end, replacement)
        return n, len(places), tree.total, tree.encoded

    @arrow_udf(", ".join(f"{name} long" for name in names))
    def token_counts(texts: pa.Array) -> pa.Array:
        counts = _counts(ranks.value)
        rows = [count(t.as_py() or "", counts) for t in texts]
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=names)
    return docs.select(F.col(id_col), token_counts(text_col).alias("_counts")).select(id_col, "_counts.*")
