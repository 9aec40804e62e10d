"""Pack tokenised documents into sequences of one length with hardly any padding.

A document is its tokens and one more that ends it. What fills whole sequences is cut off first. The rest goes whole into a
sequence that is still open, or opens one. Of all fill levels where it fits, it takes the one after which the squared numbers
of open sequences at each level have the smallest sum. That keeps few sequences open and the levels varied, so that later
documents find a gap of their size.

A task packs the documents that it reads; no rows move. When it has many open sequences, or no more documents, it cuts the
documents in the emptiest ones to fill the fullest. What remains at the end, less than one sequence, is cut into lengths that
are powers of two and need no padding.

Null and empty texts consist of the last token alone. Very long texts fill many sequences. Repeated rows are packed as often as
they occur, an empty table gives no rows, and further columns are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from docloom.llm import bpe

LENGTH = 1024
#: Open sequences of a task; about 4 MB of tokens.
OPEN = 1024
#: Bytes of a token.
WIDE = 4
PIECES = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"

#: Document (its row, whatever it is), first token, and the tokens, four bytes each.
Piece = tuple[tuple, int, bytes]


class Packer:
    """Places documents into sequences of ``length`` tokens; ``closed`` gets every finished sequence."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.level = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length + 1)]
        self.closed: list[list[Piece]] = []

    def best_level(self, size: int) -> int:
        """The fill level that gets ``size`` tokens; 0 opens a sequence."""
        fits = self.length - size
        before, after = self.level[: fits + 1], self.level[size:]
        change = 2 * (after - before) + 2  # of the sum of squares, if one sequence goes from one level to the other
        change[0] = 2 * after[0] + 1
        change[fits] -= 1  # a full sequence no longer counts
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return fits - int(change[::-1].argmin())

    def add(self, document: tuple, tokens: bytes) -> None:
        whole = len(tokens) // WIDE // self.length * self.length
        for start in range(0, whole, self.length):
            self.closed.append([(document, start, tokens[start * WIDE : (start + self.length) * WIDE])])
        if size := len(tokens) // WIDE - whole:
            at = self.best_level(size)
            pieces = self.open[at].pop() if at else []
            self.level[at] -= at > 0
            self._put([*pieces, (document, whole, tokens[whole * WIDE :])], at + size)
            if self.level.sum() > self.most_open:
                self.fill()

    def _put(self, pieces: list[Piece], size: int) -> None:
        if size == self.length:
            self.closed.append(pieces)
        elif size:
            self.open[size].append(pieces)
            self.level[size] += 1

    def fill(self) -> None:
        """Fill the fullest open sequences with what the emptiest hold, until one is left at most."""
        waiting = [(size, pieces) for size, some in enumerate(self.open) for pieces in some]
        self.open, self.level[:] = [[] for _ in range(self.length + 1)], 0
        low = 0
        while low < len(waiting):
            size, pieces = waiting.pop()
            while size < self.length and low < len(waiting):
                left, giver = waiting[low]
                moved = min(left, self.length - size)
                pieces, size = pieces + _cut(giver, moved), size + moved
                waiting[low] = left - moved, giver
                low += left == moved
            self._put(pieces, size)

    def finish(self) -> None:
        self.fill()
        for size, some in enumerate(self.open):
            for pieces in some:
                self.closed += [_cut(pieces, 1 << bit) for bit in range(size.bit_length()) if size >> bit & 1]


def _cut(pieces: list[Piece], size: int) -> list[Piece]:
    """Take ``size`` tokens from the end of ``pieces``."""
    taken = []
    while size:
        document, start, tokens = pieces.pop()
        left = max(0, len(tokens) // WIDE - size)
        taken.append((document, start + left, tokens[left * WIDE :]))
        size -= len(tokens) // WIDE - left
        if left:
            pieces.append((document, start, tokens[: left * WIDE]))
    return taken


@lru_cache(maxsize=1)
def _encoding(definition: str) -> tiktoken.Encoding:
    """A worker's encoder. The ids of a byte-level BPE vocabulary follow the order of its merges, so they serve as ranks."""
    vocabulary = bpe.Tokenizer(definition)
    special = {text: i for text, (i,) in vocabulary.special.items()}
    ranks = {token: i for token, i in vocabulary.ids.items() if i not in special.values()}
    return tiktoken.Encoding("packing", pat_str=bpe.WORDS, mergeable_ranks=ranks, special_tokens=special)


def pack(docs: DataFrame, path: str, length: int = LENGTH, last: int = 0) -> DataFrame:
    """Every piece of every document: doc_id, start, length, tokens, doc_tokens, sequence_id and offset.

    ``start`` counts the document's tokens before the piece, ``offset`` those of its sequence. ``tokens`` holds four bytes
    a token, the lowest first. ``path`` names the vocabulary file, ``last`` the token that ends a document.
    """
    definition = docs.sparkSession.sparkContext.broadcast(bpe.read_definition(path))

    kind = docs.schema["doc_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer, end = _encoding(definition.value), Packer(length), last.to_bytes(WIDE, "little")
        number = TaskContext.get().partitionId() << 40  # the same rows get the same numbers if a task runs again
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    tokens = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                    packer.add((doc_id, len(tokens) // WIDE), tokens)
                yield _rows(packer.closed, number, to_arrow_type(kind))
                number, packer.closed = number + len(packer.closed), []
        packer.finish()
        yield _rows(packer.closed, number, to_arrow_type(kind))

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.simpleString()}, {PIECES}")


def _rows(sequences: list[list[Piece]], number: int, kind: pa.DataType) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, number):
        offset = 0
        for (doc_id, doc_tokens), start, tokens in pieces:
            size = len(tokens) // WIDE
            rows.append((doc_id, start, size, tokens, doc_tokens, sequence_id, offset))
            offset += size
    columns = list(zip(*rows)) or [()] * 7
    kinds = (kind, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", *(piece.split()[0] for piece in PIECES.split(", "))])
