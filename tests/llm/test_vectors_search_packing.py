"""Vector codes, ranked search and packing against plain models. All texts and vectors are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docloom.llm import bpe, lexical_search, packing, vector_codes

DOCUMENTS = "doc_id long, text string, score string, tokens string"


def _codebooks(vectors, parts, entries, rounds):
    """Lloyd's rounds, one part after the other, and the codes and errors after the last."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items()}
    size = len(next(iter(whole.values()))) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[cut(whole[i], p) for i in sorted(whole)[:entries]] for p in range(parts)]
    best = lambda part, book: min((far(part, entry), e) for e, entry in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in whole.values():
                members[best(cut(v, p), book)[1]].append(cut(v, p))
            for e, some in members.items():
                book[e] = [sum(column) // len(some) for column in zip(*some)]
    found = {i: [best(cut(v, p), books[p]) for p in range(parts)] for i, v in whole.items()}
    return books, {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_equal_plain_lloyd(spark):
    rng = random.Random(5)
    vectors = {i: [rng.gauss(i % 3, 0.5) for _ in range(8)] for i in range(300)}
    vectors |= {i: [0.5] * 8 for i in range(300, 450)}  # many equal ones
    broken = [(900, None), (901, []), (902, [0.1] * 7 + [None]), (903, [float("nan")] * 8), (904, [math.inf] * 8), (905, [0.1])]
    rows = [(i, v, "a" if i % 2 else None, "x") for i, v in [*vectors.items(), *broken]]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, code string").repartition(5)
    books = vector_codes.learn(table, entries=20)
    expected_books, expected = _codebooks(vectors, 4, 20, 4)
    assert [book.tolist() for book in books] == expected_books
    coded = vector_codes.with_group_error(vector_codes.encode(table, books, keep=("label",)), "label").collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in coded} == expected
    for r in coded:
        assert r["label_error"] == sum(error for i, (_, error) in expected.items() if i % 2 == (r["label"] == "a"))


def test_only_members_that_change_owner_are_shuffled(spark):
    owners = vector_codes.Owners({(0, 0): 900, (0, 1): 100}, 10)
    assert {owners.of(0, 0, salt) for salt in range(50)} == set(range(9)) and {owners.of(0, 1, salt) for salt in range(50)} == {9}
    books = [np.array([[0], [10]])]
    moved = dict(vector_codes._reassigned(books, owners)(3, iter([(3, (0, 0, np.array([[1], [2], [9]], np.int32)))])))
    assert moved[3][2].tolist() == [[1], [2]] and moved[9][2].tolist() == [[9]]


def test_a_table_without_vectors_has_no_codes(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert vector_codes.learn(table) == [] and vector_codes.encode(table, []).count() == 0


def _ranked(docs, items, best):
    find = lambda text: [t.translate({c: c + 32 for c in range(65, 91)}) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    bags = [(i, Counter(find(text))) for i, text in docs if find(text)]
    count, length = len(bags), sum(b.total() for _, b in bags)
    for item, text in items:
        own, scores = set(find(text)), []
        for i, bag in bags:
            m = 10 + 90 * bag.total() * count // length
            weight = lambda t: math.floor(1000 * math.log((2 * count + 2) / (2 * sum(t in b for _, b in bags) + 1)))
            scores.append((-sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in own if t in bag), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:best], 1):
            yield item, rank, i, -score


def test_rankings_equal_scoring_every_document(spark, monkeypatch):
    rng = random.Random(7)
    words = ["the", "The", "a1", "É", "é", "字", "x_y", "K", "٣", *(f"w{i}" for i in range(30))]
    make = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choices(words, [len(words) - i for i in range(len(words))], k=n))
    docs = [(i, make(rng.randint(1, 40))) for i in range(200)]
    docs += [(300 + i, "the w3 w3 é") for i in range(60)] + [(500, None), (501, ""), (502, "..."), (503, "w4 " * 30_000), (None, "w3 w5")]
    items = [(i, make(12)) for i in range(15)] + [(20, "the w3 é"), (21, None), (22, "unheard"), (23, "w29 " * 5)]
    rng.shuffle(docs)
    monkeypatch.setattr(lexical_search, "QUERIES", 7)
    monkeypatch.setattr(lexical_search, "PRODUCTS", 50)
    table = spark.createDataFrame([(*row, "1", "2") for row in docs], DOCUMENTS).repartition(6)
    queries = spark.createDataFrame([(*item, 1) for item in items], "item_id long, text string, rank int")
    got = sorted(tuple(row) for row in lexical_search.search(table, queries).collect())
    assert got == sorted(_ranked(docs, items, 10))
    assert lexical_search.search(table.limit(0), queries).count() == lexical_search.search(table, queries.limit(0)).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_packed_sequences_hold_every_token_once_and_need_no_padding(spark, parts):
    rng = random.Random(11)
    texts = [None, "", "one two " * 5_000, "a<|endoftext|>b"] + [" ".join(rng.choices("alpha beta gamma é 字 12".split(), k=rng.randint(1, 900))) for _ in range(300)]
    texts += ["the same text again " * 150] * 80  # copies that leave a gap which no whole one of them fits
    table = spark.createDataFrame([(i, text, "1", "2") for i, text in enumerate(texts)], DOCUMENTS).repartition(parts)
    path = bpe.tokenizer_file()
    theirs, documents, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in packing.pack(table, path).withColumn("size", F.octet_length("tokens")).collect():
        documents[r["doc_id"]].append((r["start"], np.frombuffer(r["tokens"], "<u4").tolist(), r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["size"] == 4 * r["length"] > 0
    for i, text in enumerate(texts):
        ids = theirs.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = sorted(documents[i])
        assert sum((p for _, p, _ in pieces), []) == ids and all(ids[start : start + len(p)] == p and n == len(ids) for start, p, n in pieces)
    for pieces in sequences.values():
        ends = [0, *(offset + size for offset, size in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1
    short = [pieces for i, pieces in documents.items() if 3 < i < 304 and pieces[0][2] <= 1024]
    assert sum(len(pieces) == 1 for pieces in short) > 0.8 * len(short)


def test_a_document_goes_where_the_squares_of_open_sequences_stay_smallest():
    packer = packing.Packer(length=10)
    for size, expected in ((6, 0), (6, 0), (3, 6), (3, 0), (1, 9)):
        assert packer.best_level(size) == expected
        packer.add((), bytes(4 * size))
    packer = packing.Packer(length=32, most_open=10_000)
    rng = random.Random(1)
    for _ in range(500):
        size, level = rng.randint(1, 31), packer.level.copy()
        squares = {}
        for at in range(0, 33 - size):
            if at == 0 or level[at]:
                after = level.copy()
                after[at] -= at > 0
                after[at + size] += at + size < 32
                squares[at] = int((after**2).sum())
        assert squares[packer.best_level(size)] == min(squares.values())
        packer.add((), bytes(4 * size))


def test_a_very_long_word_is_encoded_in_little_time():
    tokenizer = bpe.Tokenizer(open(bpe.tokenizer_file(), encoding="utf-8").read())
    word = "".join(random.Random(2).choices("acgt", k=300_000))
    assert next(tokenizer.encode([word])) == Tokenizer.from_file(bpe.tokenizer_file()).encode(word, add_special_tokens=False).ids
