"""Each stage of the corpus pipeline, and all in a row, on a small corpus that the test makes up."""

import random

import pytest

import corpus_pipeline
from docloom.llm import bpe

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 299, every fourth of them toxic, then two exact and two near copies, and odd rows."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randint(2, 7)))
    texts = {}
    for i in range(300):
        words = [word() for _ in range(80)]
        texts[i] = " ".join(words if i % 4 else [*words, "you", rng.choice(["blockhead", "nitwit"])])
    texts |= {1001: texts[1], 1002: texts[2], 1003: texts[3] + " end", 1005: "start " + texts[5], 2000: None, 2001: "", 2002: "naïve 男\n"}
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, rng.choice(["a", "b", None]), "x") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, key string").write.parquet(f"file://{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"file://{path}/labels.parquet")
    return f"file://{path}"


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_every_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = set(ids(docs))
    kept = {name: STAGES[name](spark, docs, folder) for name in ("toxicity", "exact dedup", "near-duplicates", "source mix")}
    assert all(df.columns == docs.columns for df in kept.values())
    assert every - set(ids(kept["toxicity"])) == {i for i in range(300) if i % 4 == 0}
    assert ids(kept["exact dedup"]) == sorted(every - {1, 2, 2000})
    assert ids(kept["near-duplicates"]) == sorted(every - {1001, 1002, 1003, 1005})
    mixed = ids(kept["source mix"])
    assert set(mixed) <= every and max(map(mixed.count, mixed)) == 2
    assert ids(STAGES["tokens"](spark, docs, folder)) == sorted(every)


def test_all_stages_in_a_row(spark, folder):
    tokens = corpus_pipeline.run(spark, folder)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    vocabulary = bpe.Tokenizer(open(bpe.tokenizer_file(), encoding="utf-8").read())
    rows = tokens.collect()
    assert len(rows) > 200 and not {r["doc_id"] for r in rows} & {*range(0, 300, 4), 1, 2, 1003, 1005}
    column = next(c for c in tokens.columns if c != "doc_id")
    assert all(vocabulary.decode(r[column]) == (texts[r["doc_id"]] or "") for r in rows[:20])
