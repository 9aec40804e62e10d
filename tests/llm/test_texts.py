"""Tokens, archives, conversations, fingerprints and mixes: exact round trips and models. All texts are made up."""

import random
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docloom.llm import bpe, chat, fingerprints, mixing, warc


def test_tokens_equal_the_vocabularys_own_library(spark):
    rng = random.Random(3)
    signs = "abc'sStre  \n\t\r\x1c\x85 　éß字１½²́​😀.,!#019_"
    texts = [None, "", "a<|endoftext|>b <|endoftext|>", "internationalisation's " * 50] + ["".join(rng.choices(signs, k=rng.randint(1, 50))) for _ in range(300)]
    path = bpe.tokenizer_file()
    theirs = Tokenizer.from_file(path)
    rows = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    own = bpe.Tokenizer(open(path, encoding="utf-8").read())
    assert len(rows) == len(texts)
    for r in rows:
        ids = theirs.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids
        assert r["ids"] == ids and own.decode(ids) == theirs.decode(ids, skip_special_tokens=False) == (texts[r["doc_id"]] or "")


def test_pages_survive_the_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    html = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: "", 5: "WARC/1.1\r\n\r\n" * 90, 6: "x"}
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://a/{i}\r\n", h) for i, h in html.items()], "page_id long, url string, html string")
    index = warc.write(pages, f"file://{tmp_path}")
    got = {r["page_id"]: r for r in warc.read(index).collect()}
    for i, h in html.items():
        payload, last = (h or "").encode(), max(j for j in html if (html[j] or "") == (h or ""))
        kind = ("response", None) if i == last else ("revisit", last)
        url = "" if i == 6 else f"http://a/{i}%0D%0A"
        expected = (i, url, payload if i == last else None, len(payload), b32encode(sha1(payload).digest()).decode(), *kind)
        assert tuple(got[i]) == expected
    assert warc.read(warc.write(pages.limit(0), f"file://{tmp_path}")).count() == 0


def test_reading_looks_at_the_payload_and_only_at_the_pages_asked_for(spark, tmp_path, monkeypatch):
    """One payload is damaged on purpose, after its headers were made."""
    whole = warc._record
    monkeypatch.setattr(warc, "_record", lambda *page: whole(*page).replace(b"good", b"evil"))
    pages = spark.createDataFrame([(i, f"http://a/{i}", text) for i, text in enumerate(("one", "good", "two"))], "page_id long, url string, html string").coalesce(1)
    bundle, index = warc.Bundle(f"file://{tmp_path}"), []
    for page_id, url, html in pages.collect():
        index.append((page_id, bundle.path, *bundle.add(warc._record(page_id, url, html.encode(), warc._digest(html.encode()), None))))
    bundle.close()
    rows = warc.read(spark.createDataFrame(index, warc.INDEX).filter("page_id = 1")).collect()
    assert [(r["page_id"], r["payload"], r["payload_digest"]) for r in rows] == [(1, b"evil", warc._digest(b"evil"))]


def test_pages_with_one_payload_are_written_by_several_tasks(spark, tmp_path):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        index = warc.write(spark.range(200).selectExpr("id as page_id", "'u' as url", "'same' as html"), f"file://{tmp_path}")
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert index.count() == 200 and index.select("bundle").distinct().count() > 4
    assert [r["page_id"] for r in warc.read(index).filter("record_type = 'response'").collect()] == [199]


def test_conversations_read_back_as_they_were(spark):
    rng = random.Random(4)
    parts = ["[INST]", "[/INST]", "<s>", "</s>", "<\\/s>", "[\\\\INST]", "\\", "<", "[", "\n", "a", " "]
    talk = [(c, t, rng.choice(["user", "assistant", "system", None, "[/INST]"]), "".join(rng.choices(parts, k=rng.randint(0, 9)))) for c in range(60) for t in range(rng.randint(1, 5))]
    talk += [(99, None, "user", None), (99, 1, "assistant", "same"), (99, 1, "assistant", "same"), (None, 1, "user", "x")]
    rows = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    back = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert len(back) == len({r[0] for r in talk})
    for conversation, r in back.items():
        own = [(role or "", text or "") for c, _, role, text in talk if c == conversation]
        assert [tuple(t) for t in r["turns"]] == own
        assert r["loss_text"] == "".join(text for role, text in own if role == "assistant")


def test_roles_with_line_breaks_read_back_as_they_were(spark):
    """The turns are made up for the test."""
    roles = ["a\nb", "\n", "<n>", "<\\n>\n", "<\n<n>", "\\\nn>", "assistant\n", "[INST]\n</s>", "a\r\nb", "user"]
    rows = spark.createDataFrame([(1, t, role, f"text\n{t}") for t, role in enumerate(roles)], "conv_id long, turn long, role string, text string")
    back = chat.read_conversations(chat.format_conversations(rows)).first()
    assert [tuple(t) for t in back["turns"]] == [(role, f"text\n{t}") for t, role in enumerate(roles)]
    assert back["formatted"].endswith("[INST]user\ntext\n9[/INST]") and back["loss_text"] == ""


@pytest.mark.parametrize("bits", [fingerprints.CELL_BITS, 2])
def test_fingerprints_recover_what_differs(spark, monkeypatch, bits):
    """With tables of four cells, most pairs are never told apart by peeling."""
    monkeypatch.setattr(fingerprints, "CELL_BITS", bits)
    rng = random.Random(6)
    line = lambda: "".join(rng.choices("abcdefgh ", k=rng.randint(1, 60)))
    texts = [(i, "\n".join(line() for _ in range(n)), n) for i, n in enumerate((0, 1, 3, 20, 300, 2000))]
    versions = [(i, t, "\n".join([*t.split("\n")[: n // 2], line()])) for i, t, n in texts] + [(90, None, ""), (91, "same", "same"), (92, "", "new")]
    rows = spark.createDataFrame(versions, "pair long, a string, b string")
    pairs = rows.select("pair", fingerprints.paragraph_digests(F.col("a")).alias("left"), fingerprints.paragraph_digests(F.col("b")).alias("right"))
    found = {r["pair"]: (set(r["removed"]), set(r["added"])) for r in fingerprints.differences(pairs).collect()}
    for r in pairs.collect():
        left, right = set(r["left"]), set(r["right"])
        assert found.get(r["pair"], (set(), set())) == (left - right, right - left)
    if bits == 2:
        return
    marks = {r["text"]: r["mark"] for r in rows.select(F.coalesce("a", F.lit("")).alias("text"), fingerprints.fingerprint(fingerprints.paragraph_digests(F.col("a"))).alias("mark")).collect()}
    assert len(set(marks.values())) == len(marks)


def test_stored_fingerprints_tell_small_differences_without_the_texts(spark):
    rng = random.Random(10)
    lines = ["".join(rng.choices("abcdefgh ", k=40)) for _ in range(400)]
    edits = [(0, "", ""), (1, "", "new"), *[(n + 2, "\n".join(lines), "\n".join(["new"] * bool(n) + lines[n:])) for n in (0, 1, 4, 300)]]
    digests = spark.createDataFrame(edits, "pair long, a string, b string").select("pair", *[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in "ab"])
    marks = digests.select("pair", fingerprints.fingerprint(F.col("a")).alias("left"), fingerprints.fingerprint(F.col("b")).alias("right"))
    found = {r["pair"]: r for r in fingerprints.stored_differences(marks).collect()}
    assert set(found) == {1, 3, 6, 302} and [found[i]["stuck"] for i in sorted(found)] == [False, False, False, True]
    for r in digests.filter("pair in (1, 3, 6)").collect():
        own = found[r["pair"]]
        assert (set(own["removed"]), set(own["added"])) == (set(r["a"]) - set(r["b"]), set(r["b"]) - set(r["a"]))


def test_quotas_go_to_the_highest_quotients(spark):
    rng = random.Random(7)
    wanted = {f"s{i}": rng.choice([0.0, 1.0, 37.5, 640.0, 5000.0]) * rng.random() for i in range(12)}
    seats = dict.fromkeys(wanted, 0)
    for _ in range(round(sum(wanted.values()) / 64)):
        best = min(wanted, key=lambda s: (-wanted[s] / (2 * seats[s] + 1), s))
        seats[best] += 1
    table = spark.createDataFrame(list(wanted.items()), "source string, target double")
    for shards in (1, 4):
        got = mixing.quotas(table, 64, shards).collect()
        assert all(r["blocks"] >= 0 for r in got)
        assert {s: sum(r["blocks"] for r in got if r["source"] == s) for s in wanted} == seats


def test_mix_meets_its_targets(spark):
    rng = random.Random(8)
    docs = [(i, rng.choice([None, "", "w " * rng.randint(1, 900)]), rng.choice(["a", "b", "c", "é", None]), 1) for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, size int")
    rows = mixing.mix(table).collect()
    assert len(rows) == 300 and sorted(mixing.mix(table.repartition(7)).collect(), key=repr) == sorted(rows, key=repr)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own) and own[0]["target"] <= 2 * own[0]["source_size"]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=128)
    assert mixing.mix(table.limit(0)).count() == 0
    assert mixing.mixed_documents(table).columns == table.columns


def test_every_shard_takes_its_quota_of_each_source(spark):
    """Documents of one block each, so that blocks can be counted."""
    sizes = {"a": 40, "b": 300, "c": 7, "d": 90}
    docs = [(i, "w " * 64, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mix(table, shards=5).collect()
    assert all(len(r["shards"]) * 64 == r["taken"] for r in rows)
    wanted = spark.createDataFrame(list({(r["source"], r["target"]) for r in rows}), "source string, target double")
    for quota in mixing.quotas(wanted, 64, 5).collect():
        assert sum(r["shards"].count(quota["shard"]) for r in rows if r["source"] == quota["source"]) == min(quota["blocks"], 2 * sizes[quota["source"]])
