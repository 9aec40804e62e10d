"""Encode texts with a public byte-level BPE vocabulary, and decode them.

Merging pairs one by one is the slow part of BPE, so most words never get that far. A word is
first covered greedily with the longest known tokens. Such a cover is the BPE result exactly if
every two neighbouring tokens are, taken alone, encoded as themselves. Those pairs repeat all the
time, so all words that are new in a batch are checked with one vectorised look-up; only words with a
failing pair are merged exactly.

Null texts count as empty and have no tokens. Special tokens are found in the text, as the
vocabulary's own library does it. A long word, such as a run of a million letters, takes little more time for each
letter than a short one. Repeated rows are encoded as often as they occur, an empty table gives no rows, and further
columns are ignored, whatever their names.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORDS = r" ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose tokens a task remembers (and pairs of tokens that it has checked), and characters of text encoded at a time.
REMEMBERED, AT_A_TIME = 500_000, 1_000_000


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _bytes_of_signs() -> dict[str, int]:
    """The vocabulary file writes printable Latin-1 bytes as themselves and the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizer:
    """A byte-level BPE vocabulary, made from the text of its JSON file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        signs = _bytes_of_signs()
        raw = lambda token: bytes(map(signs.__getitem__, token))
        self.ids = {raw(token): i for token, i in parsed["model"]["vocab"].items()}
        special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.texts = {i: token for token, i in self.ids.items()} | {i: text.encode() for text, i in special.items()}
        merges = (pair if isinstance(pair, list) else pair.split(" ") for pair in parsed["model"]["merges"])
        self.ranks = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(merges)}
        self.longest = max(map(len, self.ids))
        self.special = {text: (i,) for text, i in special.items()}
        self.pattern = regex.compile(WORDS)
        self.splits = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words: dict[str, tuple[int, ...]] = dict(self.special)
        self.pairs: dict[int, bool] = {}

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word by merging its pairs in the order of their ranks, the first of equal ones before the others."""
        rank, size = self.ranks.get, len(word)
        parts: list[bytes | None] = [word[i : i + 1] for i in range(size)]
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(found, at) for at, pair in enumerate(zip(parts, parts[1:])) if (found := rank(pair)) is not None]
        heapify(waiting)
        while waiting:
            found, at = heappop(waiting)
            right = after[at]
            if parts[at] is None or right == size or rank((parts[at], parts[right])) != found:
                continue  # one of the two has been merged since
            parts[at] += parts[right]
            parts[right], after[at] = None, after[right]
            if after[at] < size:
                before[after[at]] = at
            for left, right in ((before[at], at), (at, after[at])):
                if left >= 0 and right < size and (found := rank((parts[left], parts[right]))) is not None:
                    heappush(waiting, (found, left))
        return [self.ids[part] for part in parts if part is not None]

    def propose(self, word: bytes) -> list[int]:
        """The tokens of a word by taking the longest one each time."""
        found, at = [], 0
        while at < len(word):
            end = min(len(word), at + self.longest)
            while word[at:end] not in self.ids:
                end -= 1
            found.append(self.ids[word[at:end]])
            at = end
        return found

    def _fits(self, pair: int) -> bool:
        left, right = pair >> 32, pair & 0xFFFFFFFF
        if pair not in self.pairs:
            self.pairs[pair] = self.merge(self.texts[left] + self.texts[right]) == [left, right]
        return self.pairs[pair]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word: propose, check every pair, merge where a pair fails."""
        if len(self.pairs) > REMEMBERED:
            self.pairs = {}
        raw = [word.encode() for word in words]
        proposed = [self.propose(word) for word in raw]
        tokens = np.fromiter(chain.from_iterable(proposed), np.int64)
        word_of = np.repeat(np.arange(len(words)), [len(p) for p in proposed])
        inside = word_of[1:] == word_of[:-1]
        pairs, at = np.unique((tokens[:-1] << 32 | tokens[1:])[inside], return_inverse=True)
        fits = np.fromiter(map(self._fits, pairs.tolist()), bool, len(pairs))
        for i in np.unique(word_of[1:][inside][~fits[at]]).tolist():
            proposed[i] = self.merge(raw[i])
        return proposed

    def split(self, text: str) -> list[str]:
        if self.splits is None or not any(special in text for special in self.special):
            return self.pattern.findall(text)
        parts = self.splits.split(text)
        return [word for part in parts for word in ([part] if part in self.special else self.pattern.findall(part))]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        at = 0
        while at < len(texts):
            end, size = at, 0
            while end < len(texts) and (size == 0 or size < AT_A_TIME):
                size, end = size + len(texts[end]), end + 1
            if len(self.words) > REMEMBERED:
                self.words = dict(self.special)
            split = [self.split(text) for text in texts[at:end]]
            known = [list(map(self.words.get, words)) for words in split]
            unknown = [i for i, tokens in enumerate(known) if None in tokens]
            if unknown:
                new = list({word for i in unknown for word, tokens in zip(split[i], known[i]) if tokens is None})
                self.words.update(zip(new, map(tuple, self.encode_words(new))))
            for i in unknown:
                known[i] = map(self.words.__getitem__, split[i])
            for tokens in known:
                yield list(chain.from_iterable(tokens))
            at = end

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> Tokenizer:
    """A worker's tokenizer, which remembers words from one task to the next."""
    return Tokenizer(definition)


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and ``ids`` (array of int) of every document."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = list(tokenizer.encode([text or "" for text in part["text"].to_pylist()]))
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every document, decode its tokens, and return digests of both: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        tokenizer = shared_tokenizer(definition.value)
        decimal = {i: str(i) for i in tokenizer.texts}
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for at in range(0, batch.num_rows, 256):
                for ids in tokenizer.encode([text or "" for text in batch["text"].slice(at, 256).to_pylist()]):
                    counts.append(len(ids))
                    ids_digests.append(sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                    text_digests.append(sha256(tokenizer.decode(ids).encode()).hexdigest())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
