"""Held-out accuracy of the classifiers on made-up texts, odd rows, and plain versions of what they compute."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from docloom.llm import quality, toxicity
from docloom.llm.labelled import held_out


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeiounrst", k=rng.randint(2, 7)))
    rows, labels = [], []
    for i in range(1200):
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        lines = [[word() for _ in range(rng.randint(4, 12))] for _ in range(rng.randint(1, 6))]
        if toxic:
            lines[0][1:1] = ["you", rng.choice(["blockhead", "nitwit"])]
        text = "\n".join(" ".join(line) if good else " ".join(w.upper() + "!!" for w in line) for line in lines)
        rows.append((i, text, "x", 0.5))
        labels.append((i, good, toxic))
    rows += [(5000, None, None, None), (5001, "", "x", None), (5001, "", "x", None), (None, "word " * 100_000, None, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_held_out_accuracy_and_odd_rows(corpus, module, label):
    docs, labels = corpus
    scores = module.score(docs, module.fit(docs, labels))
    rows = scores.collect()
    assert len(rows) == 1204 and all(0 <= r["score"] <= 1 for r in rows)
    unseen = scores.join(labels, "doc_id").filter(held_out(labels["doc_id"])).collect()
    assert sum((r["score"] >= 0.5) == r[label] for r in unseen) / len(unseen) > 0.95


@pytest.mark.parametrize("module", [toxicity, quality])
def test_without_labels_or_documents(corpus, module):
    docs, labels = corpus
    model = module.fit(docs, labels.limit(0))
    assert {r["score"] for r in module.score(docs.limit(5), model).collect()} == {0.5}
    assert module.score(docs.limit(0), model).count() == 0


def test_accepted_documents_keep_their_columns(corpus):
    docs, labels = corpus
    kept = toxicity.accepted(docs, toxicity.fit(docs, labels))
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_weights_equal_a_plain_update_of_one_coordinate_at_a_time(monkeypatch):
    penalty = 2.0  # enough to leave some of the twelve features without a weight
    monkeypatch.setattr(toxicity, "L1", penalty)
    rng = random.Random(3)
    constant = 2**toxicity.BITS
    examples = [([*sorted(rng.sample(range(12), 4)), constant], int(rng.random() < 0.4)) for _ in range(60)]
    z, n = Counter(), Counter()

    def weight(i):
        least = 0.0 if i == constant else penalty
        if abs(z[i]) <= least:
            return 0.0
        return -(z[i] - math.copysign(least, z[i])) / ((toxicity.BETA + math.sqrt(n[i])) / toxicity.ALPHA + toxicity.L2)

    for at, label in examples * toxicity.EPOCHS:
        weights = {i: weight(i) for i in at}
        slope = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in at:
            z[i] += slope - (math.sqrt(n[i] + slope**2) - math.sqrt(n[i])) / toxicity.ALPHA * weights[i]
            n[i] += slope**2
    learnt = dict(toxicity._learn([(np.array(at), label) for at, label in examples]))
    expected = {-1 if i == constant else i: weight(i) for i in z if i == constant or weight(i)}
    assert 1 < len(expected) < 13 and learnt == pytest.approx(expected)


@pytest.mark.parametrize("stay", [-1.0, 0.0, 2.5])
def test_chances_of_lines_equal_the_sum_over_all_ways_to_label_them(stay):
    rng = np.random.default_rng(4)
    counts = np.array([3, 1, 6, 2])
    odds = rng.normal(size=counts.sum()) * 2
    expected = []
    for own in np.split(odds, np.cumsum(counts)[:-1]):
        ways = list(itertools.product([0, 1], repeat=len(own)))
        heft = np.array([math.exp(own @ way + stay * sum(a == b for a, b in itertools.pairwise(way))) for way in ways])
        expected += [heft[[way[i] == 1 for way in ways]].sum() / heft.sum() for i in range(len(own))]
    assert 1 / (1 + np.exp(-quality.marginals(odds, counts, stay)[0])) == pytest.approx(expected)
