"""Quality and toxicity on held-out documents, made up for the test: symbols make junk, and a few words make toxicity."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import boosted_trees, quality_classifier, toxicity
from tests.llm.rows import no_documents, odd_documents, prose

BAD_WORDS = ["zorgle", "blarpit", "quonkish"]


def texts_and_labels(kind: str, n: int, seed: int) -> list[tuple[int, str, int]]:
    rows = []
    for i in range(n):
        words, bad = prose(seed + i, 40 + i % 150).split(), i % 3 == 0
        if bad and kind == "quality":
            words = [w + "%%%" for w in words]
        elif bad:
            words[i % len(words) :: 30] = [BAD_WORDS[i % 3]] * len(words[i % len(words) :: 30])
        rows.append((i, " ".join(words), int(bad != (kind == "quality"))))
    return rows


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_held_out_accuracy_and_odd_rows(spark, kind):
    module, schema = {"quality": quality_classifier, "toxic": toxicity}[kind], f"doc_id long, text string, {kind} int"
    known = spark.createDataFrame(texts_and_labels(kind, 400, 1000), schema)
    extra = spark.createDataFrame([(None, 1), (5, None), (99999, 1)], f"doc_id long, {kind} int")
    model = module.train(known.select("doc_id", "text"), known.select("doc_id", kind).union(extra))
    new = spark.createDataFrame(texts_and_labels(kind, 150, 9000), schema)
    rows = new.select(kind, module.score("text", model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.7) == r[kind] for r in rows]) > 0.95
    odd = odd_documents(spark).select(module.score("text", model)).collect()
    assert len(odd) == odd_documents(spark).count() and all(0 <= r[0] <= 1 for r in odd)
    assert no_documents(spark).select(module.score("text", model)).count() == 0
    untrained = module.train(no_documents(spark), known.select("doc_id", kind))
    assert len({r[0] for r in new.select(module.score("text", untrained)).collect()}) == 1


def test_statistics_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["one two\ntwo. THREE 4", "", "é", prose(3, 500)]
    together = quality_classifier.statistics(pa.array(texts))
    assert np.allclose(together, np.concatenate([quality_classifier.statistics(pa.array([text])) for text in texts]))


def test_trees_learn_an_interaction():
    x = np.random.default_rng(1).random((2000, 3))
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.3)).astype(float)
    trees = boosted_trees.fit(x[:1500], y[:1500])
    assert ((trees.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95


def test_gradients_match_differences():
    net = {k: v.astype(np.float64) for k, v in toxicity.new_network(3).items()}
    rng = np.random.default_rng(2)
    x, there, weight = rng.standard_normal((toxicity.WINDOW, 3, 2 * toxicity.WIDTH)), np.ones((toxicity.WINDOW, 3)), rng.standard_normal(3)
    there[20:, 1] = 0
    kept: dict = {}
    toxicity.forward(net, x, there, kept)
    grads, _ = toxicity.backward(net, x, there, kept, weight)
    for name, grad in grads.items():
        place, step = tuple(n // 2 for n in net[name].shape), 1e-4
        sides = []
        for sign in (1, -1):
            moved = net[name].copy()
            moved[place] += sign * step
            sides.append(weight @ toxicity.forward(net | {name: moved}, x, there))
        assert np.isclose((sides[0] - sides[1]) / (2 * step), grad[place], rtol=0.02, atol=1e-4), name
