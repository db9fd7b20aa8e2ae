"""Languages of held-out documents, made up for the test: each language has an alphabet of endings of its own."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quarry.llm import language
from tests.llm.rows import no_documents, odd_documents, prose

ENDINGS = {"aa": "ing", "bb": "oñ", "cc": "ский"}


def made_up(n: int, seed: int) -> list[tuple[int, str, str]]:
    names = sorted(ENDINGS)
    return [(i, " ".join(w + ENDINGS[names[i % 3]] for w in prose(seed + i, 5 + i % 120).split()), names[i % 3]) for i in range(n)]


def test_held_out_accuracy_and_odd_rows(spark):
    schema = "doc_id long, text string, lang string"
    known = spark.createDataFrame([*made_up(300, 1000), (None, "word", "aa"), (5000, None, "aa"), (5001, "word", None)], schema)
    net = language.train(known)
    assert net.languages == sorted(ENDINGS)
    rows = spark.createDataFrame(made_up(120, 9000), schema).select("lang", language.predict("text", net).alias("found")).collect()
    assert np.mean([r["lang"] == r["found"]["language"] for r in rows]) > 0.97
    odd = odd_documents(spark).select("text", language.predict("text", net).alias("found")).collect()
    assert len(odd) == odd_documents(spark).count()
    for text, (found, score) in odd:
        has_letter = any(c.isalpha() for c in text or "")
        assert found in ENDINGS and 0 < score <= 1 if has_letter else (found, score) == ("und", 0)
    assert no_documents(spark).select(language.predict("text", net)).count() == 0


def test_nothing_or_one_language_learned(spark):
    text = spark.createDataFrame([("word",)], "text string")
    assert text.select(language.predict("text", language.train(no_documents(spark)))).first()[0] == ("und", 0.0)
    one = spark.createDataFrame([(1, "word", "aa")], "doc_id long, text string, lang string")
    assert text.select(language.predict("text", language.train(one))).first()[0] == ("aa", 1.0)


def test_training_takes_as_many_rows_of_a_repeated_document_as_allowed(spark):
    rows = spark.createDataFrame([(1, "word", "aa")] * 50 + [(2, "wort", "bb")], "doc_id long, text string, lang string")
    assert language.train(rows, max_rows=5).languages == ["aa", "bb"]


def test_every_byte_is_read_once_and_neighbours_do_not_matter():
    texts = [prose(1, 400), "", "é", "x" * language.PASSAGE, prose(2, 3)]
    data, start, length, text = language.passages(pa.array(["skipped", *texts]).slice(1))
    parts = {i: b"".join(data[s : s + n].tobytes() for s, n, t in zip(start, length, text) if t == i) for i in range(len(texts))}
    assert [parts[i].decode() for i in range(len(texts))] == texts
    net = language.new_weights(3)
    together = language.text_chances(net, pa.array(texts))
    assert np.allclose(together, np.concatenate([language.text_chances(net, pa.array([t])) for t in texts]), atol=1e-5)
    assert np.allclose(together.sum(axis=1), [1, 0, 1, 1, 1], atol=1e-5)


def test_gradients_match_differences():
    net = {name: value.astype(np.float64) for name, value in language.new_weights(3).items()}
    codes, reach = np.random.default_rng(3).integers(0, 256, (9, 4)), np.array([4, 4, 4, 3, 3, 2, 2, 1, 1])
    labels = np.array([0, 1, 2, 1])
    _, grads = language.loss_and_gradients(net, codes, reach, labels)
    for name, grad in grads.items():
        place, step = np.unravel_index(np.abs(grad).argmax(), grad.shape), 1e-5
        sides = []
        for sign in (1, -1):
            moved = net[name].copy()
            moved[place] += sign * step
            sides.append(language.loss_and_gradients(net | {name: moved}, codes, reach, labels)[0])
        assert np.isclose((sides[0] - sides[1]) / (2 * step), grad[place], rtol=0.01, atol=1e-6), name
