"""Token counts by greedy longest match, in one pass over each word."""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.common import map_texts
from kestrel.sources.tables import read_table

ROOT = 0


class PieceCounter:
    """Counts the pieces that greedy longest match cuts a word into.

    The vocabulary forms a trie over bytes.  A node's failure link leads to
    where matching goes on once the longest piece (and any that must follow
    it) is cut off the front of what has been read, and ``popped`` is how
    many pieces that cuts off.  No byte is read twice and no piece is built.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.go: dict[int, int] = {}  # node * 256 + byte -> node
        ends, n = set(), 1
        for piece in pieces:
            node = ROOT
            for byte in piece:
                key = node << 8 | byte
                if key not in self.go:
                    self.go[key] = n
                    n += 1
                node = self.go[key]
            ends.add(node)
        ends.discard(ROOT)
        self.fail: list[int | None] = [None] * n
        self.popped = [0] * n
        self._link(ends, n)

    def _link(self, ends: set[int], n: int) -> None:
        below = [[] for _ in range(n)]
        for key, node in self.go.items():
            below[key >> 8].append((key & 255, node))
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in below[parent]:
                queue.append(node)
                if node in ends:
                    self.fail[node], self.popped[node] = ROOT, 1
                    continue
                popped, at = self.popped[parent], self.fail[parent]
                while at is not None and (at << 8 | byte) not in self.go:
                    popped += self.popped[at]
                    at = self.fail[at]
                if at is not None:
                    self.fail[node], self.popped[node] = self.go[at << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1, for one unknown token, if it can't be cut up."""
        go, fail, popped = self.go, self.fail, self.popped
        node, n = ROOT, 0
        for byte in word:
            while (to := go.get(node << 8 | byte)) is None:
                if fail[node] is None:
                    return 1
                n += popped[node]
                node = fail[node]
            node = to
        while node != ROOT:
            if fail[node] is None:
                return 1
            n += popped[node]
            node = fail[node]
        return n


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a vocabulary file with a base64 piece and a rank per line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def count_tokens(docs: DataFrame, pieces: Iterable[bytes], id_col: str = "doc_id",
                 text_col: str = "text", cached_words: int = 100_000) -> DataFrame:
    """Count every document's words and tokens.

    Words are runs of characters other than ASCII white space.  Each is
    matched with one space before it, as vocabularies of pieces with leading
    spaces expect.  Words of up to 64 bytes are remembered, ``cached_words``
    at a time in each worker.  The vocabulary is sent to every task.

    Null and empty texts have no words and no tokens.  Repeated rows are
    counted alike.  Only the id and text columns are read.

    Returns ``id_col``, n_words and n_tokens.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))
    known: dict[bytes, int] = {}

    def compute(texts):
        count = counter.value.count
        words_of, tokens_of = [], []
        for text in texts:
            words, total = (text or b"").split(), 0
            for word in words:
                n = known.get(word)
                if n is None:
                    n = count(b" " + word)
                    if len(word) <= 64:
                        if len(known) >= cached_words:
                            known.clear()
                        known[word] = n
                total += n
            words_of.append(len(words))
            tokens_of.append(total)
        return words_of, tokens_of

    return map_texts(docs, id_col, text_col, compute,
                     [("n_words", "bigint", pa.int64()), ("n_tokens", "bigint", pa.int64())])


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document, by the vocabulary file
    ``vocabulary`` (default: the byte-level one in the folder TOKENIZER_DIR)."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, folder, "documents"), read_ranks(path))
