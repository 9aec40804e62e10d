"""Exact copies, near-duplicates and repeated passages against brute force. All texts are made up."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docloom.llm import exact_dedup, jaccard_join, mixing, passages

SCHEMA = "doc_id long, text string, source string, hash string, key string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    base = [[word() for _ in range(n)] for n in (3, 8, 30, 60, 150, 400)]
    found = {1: None, 2: "", 3: " \n\t", 4: "one", 5: "One", 6: "one two\x1cthree four five"}
    for words in base:
        for edits in (0, 0, 1, 2, 5, 12):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            found[len(found) + 1] = " ".join(copy)
    passage = " ".join(word() for _ in range(20))
    for _ in range(6):
        found[len(found) + 1] = f"{word()} {word()} {passage}\n{' '.join(word() for _ in range(rng.randint(0, 40)))}"
    return found


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", "y") for i, t in texts.items()], SCHEMA)


@pytest.mark.parametrize("options", [{}, {"capacity": 2}, {"key": lambda text: F.length(text).cast("long")}])
def test_identical_texts(spark, texts, options):
    """The last case makes different texts share index keys, so that chains have to tell them apart."""
    expected = {}
    for i, t in texts.items():
        expected.setdefault(t or "", []).append(i)
    got = {r["doc_id"]: r for r in exact_dedup.groups(table(spark, texts), **options).collect()}
    assert len(got) == len(texts)
    for text, ids in expected.items():
        for i in ids:
            r = got[i]
            assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (max(ids), len(ids), i == max(ids), sha256(text.encode()).hexdigest())


def test_a_stored_index_finds_texts_and_reads_only_their_buckets(spark, texts, tmp_path):
    path = f"file://{tmp_path}/index"
    exact_dedup.build_index(table(spark, texts), capacity=2, path=path)
    asked = spark.createDataFrame([("known", texts[4]), ("empty", None), ("unknown", "not in there")], "key string, text string")
    found = exact_dedup.look_up(asked, path)
    assert {r["key"]: (r["keep_id"], r["group_size"]) for r in found.collect()} == {"known": (4, 1), "empty": (2, 2), "unknown": (None, None)}
    assert exact_dedup.look_up(asked.limit(0), path).count() == 0
    # Every other bucket is spoilt on purpose, so reading one would fail.
    own = exact_dedup.stored_entries(spark, path).filter(F.col("text_sha256") == sha256(texts[4].encode()).hexdigest()).first()["bucket"]
    others = [file for file in tmp_path.glob("index/entries/bucket=*/*.parquet") if file.parent.name != f"bucket={own}"]
    for file in others:
        file.write_bytes(b"spoilt")
        file.with_name(f".{file.name}.crc").write_bytes(b"")
    assert others and exact_dedup.look_up(asked.filter("key = 'known'"), path).first()["keep_id"] == 4


def test_directory_splits_only_overfull_buckets():
    buckets = exact_dedup.directory({0: 5, 1: 5, 2**15: 1}, 6)
    assert buckets[0] != buckets[1] and buckets[2**15] == buckets[-1] == max(buckets)
    assert buckets == sorted(buckets)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (2, 50)])
def test_similar_documents(spark, texts, words, percent):
    def shingles(text):
        found = (text or "").encode().lower().split()
        return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()

    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = jaccard_join.similar_documents(table(spark, texts), words, percent).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), component[i]) for i in sorted(texts)]


def test_a_cell_split_into_blocks_finds_the_same_groups(spark, texts, monkeypatch):
    whole = sorted(jaccard_join.similar_documents(table(spark, texts)).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    assert sorted(jaccard_join.similar_documents(table(spark, texts)).collect()) == whole


def test_links_do_not_depend_on_the_order_of_arrival(spark):
    """Without coalesced partitions, the sets of a cell arrive from several tasks."""
    cells = spark.range(40).select(F.lit(1).cast("long").alias("centre"), ((F.col("id") * 7 + 3) % 40).alias("set"))
    same = np.arange(30, dtype=np.uint64).tobytes()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = jaccard_join._link(cells, cells.select("set", F.lit(same).alias("content")), 80).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, links)) == [(i, 0) for i in range(1, 40)]


def test_links_that_turn_round_when_computed_again_lose_no_node(spark):
    def either_way(batches):
        for batch in batches:
            a = batch["id"].to_pylist()
            pairs = [(2 * i, 2 * i + 1)[:: random.SystemRandom().choice((1, -1))] for i in a]
            yield pa.record_batch([pa.array(column, pa.int64()) for column in zip(*pairs)], ["a", "b"])

    links = spark.range(200).mapInArrow(either_way, "a long, b long")
    assert sorted(map(tuple, jaccard_join.components(links).collect())) == [(i, i - i % 2) for i in range(400)]


def test_repeated_passages(spark, texts):
    first = {}
    split = {i: (t or "").encode().split() for i, t in texts.items()}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for r in passages.remove_repeated(table(spark, texts)).collect():
        words = split[r["doc_id"]]
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < r["doc_id"] for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        assert (r["n_words"], r["n_removed"], r["kept"]) == (len(words), len(gone), kept.decode())


def test_empty_tables(spark, texts):
    empty = table(spark, texts).limit(0)
    assert exact_dedup.groups(empty).count() == jaccard_join.similar_documents(empty).count() == passages.remove_repeated(empty).count() == 0


def test_rows_that_stay_keep_their_columns(spark, texts):
    docs = table(spark, texts)
    docs = docs.union(docs.limit(3))
    unique = exact_dedup.unique_documents(docs)
    assert unique.columns == docs.columns and unique.count() == len({t or "" for t in texts.values()})
    assert jaccard_join.one_of_each_group(unique).columns == docs.columns


def test_columns_of_any_name_keep_their_values(spark, texts):
    names = ["_text", "_row", "_id", "_times", "_keep", "set", "size"]
    docs = table(spark, texts).select("*", *[F.lit(name).alias(name) for name in names])
    for kept in (exact_dedup.unique_documents(docs), jaccard_join.one_of_each_group(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert [tuple(r) for r in kept.select(*names).distinct().collect()] == [tuple(names)]


@pytest.mark.parametrize("percent", [80, 85, 50])
def test_sets_meet_if_they_link_and_hardly_ever_by_chance(percent):
    rng, meeting = np.random.default_rng(3), jaccard_join.Meeting(percent)
    draw = lambda n: np.unique(rng.integers(0, 2**64, n, np.uint64))
    for n in rng.integers(1, 400, 1500).tolist():
        one = draw(n)
        kept = one[rng.permutation(len(one))[: -(-len(one) * percent // 100) + rng.integers(0, 3)]]
        other = np.union1d(kept, draw(max(0, len(kept) * 100 // percent - len(one))))
        common = len(np.intersect1d(one, other))
        if common * 100 >= percent * (len(one) + len(other) - common):
            assert len(np.intersect1d(meeting.keys(one), meeting.keys(other)))
    keys = np.concatenate([np.unique(meeting.keys(draw(n))) for n in rng.integers(30, 300, 5000).tolist()])
    assert len(keys) - len(np.unique(keys)) < 5
